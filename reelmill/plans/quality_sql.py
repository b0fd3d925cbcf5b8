"""DuckDB reference queries for the jobs in `quality`."""

from reelmill.plans.common_sql import WITH_LANDING

CLEAN_STAR_SCHEMA = f"{WITH_LANDING} SELECT * FROM counted"

CLEAN_USER_PROFILES = f"{WITH_LANDING} SELECT * FROM users"

_CATALOGUE = """
SELECT movie_id, title,
       coalesce(list(genre ORDER BY genre) FILTER (genre IS NOT NULL), []) AS genres
FROM titles LEFT JOIN genres USING (movie_id) GROUP BY movie_id, title
"""

CLEAN_MOVIE_CATALOGUE = WITH_LANDING + _CATALOGUE

LATEST_RATING_PER_PAIR = f"""{WITH_LANDING}
SELECT user_id, movie_id, last(rating ORDER BY ts, rating) AS rating, max(ts) AS ts,
       first(rating ORDER BY ts, rating) AS first_rating, count(*) AS times_rated
FROM valid GROUP BY user_id, movie_id
"""

ENRICHED_RATINGS = f"""{WITH_LANDING}
SELECT * FROM valid JOIN users USING (user_id) JOIN ({_CATALOGUE}) USING (movie_id)
"""

DATA_QUALITY_COUNTS = """
WITH figures AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (user_id = 0) AS user_id_zero,
           count(*) FILTER (user_id < 1) AS user_id_below_1,
           count(*) FILTER (movie_id < 1) AS movie_id_below_1,
           count(*) FILTER (
               user_id IS NULL OR movie_id IS NULL OR ts IS NULL OR rating IS NULL OR isnan(rating)
           ) AS missing_value,
           count(*) FILTER (NOT isnan(rating) AND rating NOT BETWEEN 1 AND 5)
               AS rating_out_of_range,
           (SELECT count(user_id) FROM ratings ANTI JOIN user_profiles USING (user_id))
               AS unknown_user,
           (SELECT count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)) AS unknown_movie,
           count(*) - (
               SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings)
           ) AS repeated_row
    FROM ratings
)
SELECT rule, violations, checked_rows
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule VALUE violations)
"""

REJECTED_RATINGS = f"""{WITH_LANDING},
screened AS (
    SELECT *, CASE
        WHEN user_id IS NULL OR movie_id IS NULL OR ts IS NULL OR rating IS NULL OR isnan(rating)
            THEN 'missing_value'
        WHEN user_id < 1 OR movie_id < 1 THEN 'invalid_id'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
        WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
        WHEN movie_id NOT IN (SELECT movie_id FROM titles) THEN 'unknown_movie'
        WHEN row_number() OVER (PARTITION BY user_id, movie_id, rating, ts ORDER BY load_date) > 1
            THEN 'duplicate'
    END AS reason
    FROM ratings
)
SELECT * FROM screened WHERE reason IS NOT NULL
"""


def _build_conflicts_query(entity: str, table: str, *columns: str) -> str:
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in columns
    )
    return f"""
    SELECT '{entity}' AS entity, {entity}_id AS entity_id, count(*) AS row_count,
           count(DISTINCT row({", ".join(columns)})) AS version_count,
           concat_ws(',', {conflict_exprs}) AS differing_columns
    FROM {table} WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id HAVING version_count > 1"""


CONFLICTING_KEYS = f"""
{_build_conflicts_query("user", "user_profiles", "age", "gender", "occupation", "zip")}
UNION ALL
{_build_conflicts_query("movie", "movies", "title")}
"""

UNMATCHED_KEYS = WITH_LANDING + " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {entity}_id AS entity_id, 'orphan' AS status,
           count(*) AS rating_count
    FROM valid ANTI JOIN {dim_table} USING ({entity}_id) GROUP BY {entity}_id
    UNION ALL
    SELECT '{entity}', {entity}_id, 'unused', 0 FROM {dim_table} ANTI JOIN valid USING ({entity}_id)"""
    for entity, dim_table in (("user", "users"), ("movie", "titles"))
)

DUPLICATE_TITLES = f"""{WITH_LANDING},
keyed AS (
    SELECT movie_id, trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS title_key
    FROM titles
),
pooled AS (
    SELECT title_key, min(movie_id) AS canonical_id, count(rating) AS pooled_count,
           avg(rating) AS pooled_avg
    FROM keyed LEFT JOIN valid USING (movie_id)
    WHERE title_key <> '' GROUP BY title_key HAVING count(DISTINCT movie_id) > 1
)
SELECT * FROM keyed JOIN pooled USING (title_key)
"""
