"""The parsing and cleaning rules in DuckDB SQL, shared by the other `*_sql` modules."""

from reelmill.schemas import GENRES

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_TRIM_TEMPLATE = "trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

ROUNDED_MEAN = (
    "CAST((sum(CAST(round(rating * 1e12) AS HUGEINT)) + count(rating) * 50000000) "
    "// nullif(count(rating) * 100000000, 0) AS DOUBLE) / 10000"
)
PROFILE = "user_id, age, gender, occupation, zip"
MOVIE_RANKING_ORDER = "avg_rating DESC, rating_count DESC, title, movie_id"
IS_UNDER_20 = "age < 20"
IS_SCIENTIST = (
    "age BETWEEN 30 AND 40 AND translate(occupation, 'SCIENT', 'scient') = 'scientist'"
)


def try_cast_integer(field: str) -> str:
    """Return a SQL expression that casts `field` to BIGINT, or NULL if it is invalid."""
    is_integer = f"regexp_full_match({field}, '{_WHITESPACE_PATTERN}[+-]?[0-9]+{_WHITESPACE_PATTERN}')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({_TRIM_TEMPLATE.format(field)} AS BIGINT) END"


def number(field: str) -> str:
    """Return a SQL expression that casts `field` to DOUBLE, or NULL if it is invalid."""
    float_pattern = r"([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?"
    is_numeric = f"regexp_full_match({field}, '(?i){_WHITESPACE_PATTERN}[+-]?({float_pattern}|nan|inf|infinity){_WHITESPACE_PATTERN}')"
    return f"CASE WHEN {is_numeric} THEN TRY_CAST({_TRIM_TEMPLATE.format(field)} AS DOUBLE) END"


def cohorts(profiles_table: str) -> str:
    """Return a query that selects the members of each of the two cohorts from `profiles_table`."""
    return f"""
    SELECT 'users_under_20' AS cohort, {PROFILE} FROM {profiles_table} WHERE {IS_UNDER_20}
    UNION ALL
    SELECT 'scientists_30_40', {PROFILE} FROM {profiles_table} WHERE {IS_SCIENTIST}"""


def _build_star_schema_ctes(
    ratings_table: str,
    movies_table: str,
    users_table: str,
    genres_table: str,
    min_age: int = 1,
) -> str:
    return f"""
usable AS (
    SELECT * FROM {ratings_table}
    WHERE user_id > 0 AND movie_id > 0 AND rating BETWEEN 1 AND 5 AND ts IS NOT NULL
),
valid AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM usable),
users AS (
    SELECT {PROFILE} FROM {users_table}
    WHERE user_id > 0 AND age > 0 AND gender || occupation || zip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age, gender, occupation, zip) = 1
        AND age >= {min_age}
),
titles AS (
    SELECT movie_id, min(title) AS title FROM {movies_table}
    WHERE movie_id > 0 AND title IS NOT NULL GROUP BY movie_id
),
genres AS (
    SELECT DISTINCT movie_id, genre FROM {genres_table} WHERE movie_id > 0 AND title || genre IS NOT NULL
),
counted AS (SELECT valid.* FROM valid JOIN users USING (user_id) JOIN titles USING (movie_id)),
averages AS (
    SELECT movie_id, title, {ROUNDED_MEAN} AS avg_rating, CAST(count(*) AS INT) AS rating_count
    FROM counted JOIN titles USING (movie_id) GROUP BY movie_id, title
),
chart AS (SELECT CAST(row_number() OVER (ORDER BY {MOVIE_RANKING_ORDER}) AS INT) AS rank, * FROM averages),
favourites AS ({favourites("counted")})"""


def favourites(ratings_table: str, min_ratings: int = 50) -> str:
    """Return a query for the favourite genre of each user with at least `min_ratings` ratings."""
    return f"""
    SELECT user_id, CAST(total AS INT) AS total_ratings, genre AS favourite_genre,
           CAST(count(*) AS INT) AS genre_count
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS total FROM {ratings_table})
    JOIN genres USING (movie_id)
    WHERE total >= {min_ratings}
    GROUP BY user_id, total, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1"""


def with_export(delivery_filter: str = "true", min_age: int = 1) -> str:
    """Return a `WITH` clause that parses and cleans the raw lines, filtered by delivery and age."""
    return f"""
WITH rating_fields AS (
    SELECT line_no, line, string_split(line, chr(9)) AS f FROM rating_lines WHERE {delivery_filter}
),
user_fields AS (SELECT line_no, line, string_split(line, '|') AS f FROM user_lines),
movie_text AS (
    SELECT line_no, coalesce(array_to_string(
        [chr(CAST('0x' || byte AS INT)) FOR byte IN regexp_extract_all(hex(line), '..')], ''
    ), '') AS line
    FROM movie_lines
),
movie_fields AS (SELECT line_no, line, string_split(line, '|') AS f FROM movie_text),
typed_ratings AS (
    SELECT *, {try_cast_integer("f[1]")} AS user_id, {try_cast_integer("f[2]")} AS movie_id,
           {number("f[3]")} AS rating, {try_cast_integer("f[4]")} AS ts
    FROM rating_fields
),
typed_users AS (
    SELECT *, {try_cast_integer("f[1]")} AS user_id, {try_cast_integer("f[2]")} AS age,
           f[3] AS gender, f[4] AS occupation, f[5] AS zip
    FROM user_fields
),
typed_movies AS (SELECT *, {try_cast_integer("f[1]")} AS movie_id, f[2] AS title FROM movie_fields),
parsed_ratings AS (
    SELECT * FROM (SELECT user_id, movie_id, rating, ts FROM typed_ratings)
    WHERE COLUMNS(*) IS NOT NULL
),
parsed_users AS (SELECT * FROM (SELECT {PROFILE} FROM typed_users) WHERE COLUMNS(*) IS NOT NULL),
parsed_movies AS (SELECT * FROM typed_movies WHERE movie_id IS NOT NULL AND title IS NOT NULL),
flagged AS (
    SELECT *, [{list(GENRES)}[i] FOR i IN range(1, 20)
               IF regexp_full_match(f[5 + i], '{_WHITESPACE_PATTERN}1{_WHITESPACE_PATTERN}')] AS labels
    FROM parsed_movies
),
parsed_genres AS (
    SELECT movie_id, title, unnest(labels) AS genre FROM flagged
    UNION ALL
    SELECT movie_id, title, 'unknown' FROM flagged WHERE len(labels) = 0 AND len(f) >= 24
),{_build_star_schema_ctes("parsed_ratings", "parsed_movies", "parsed_users", "parsed_genres", min_age)}"""


WITH_EXPORT = with_export()

WITH_LANDING = f"""
WITH RECURSIVE {_build_star_schema_ctes("ratings", "movies", "user_profiles", "movie_genres")},
dated AS (
    SELECT *, DATE '1970-01-01' + CAST(ts // 86400 AS INT) AS day
    FROM valid WHERE ts BETWEEN 0 AND 4102444799
),
opinions AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
),
likes AS (SELECT DISTINCT user_id, movie_id FROM valid WHERE rating >= 4),
updates AS (
    SELECT DISTINCT * FROM user_updates
    WHERE user_id > 0 AND age > 0 AND gender || occupation || zip IS NOT NULL
),
last_updates AS (
    SELECT {PROFILE} FROM updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, update_id DESC) = 1
),
updated_users AS (
    SELECT * FROM last_updates UNION ALL SELECT * FROM users ANTI JOIN last_updates USING (user_id)
)"""
