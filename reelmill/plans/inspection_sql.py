"""DuckDB reference queries for the jobs in `inspection`."""

from reelmill.plans.answers_sql import FULL_BATCH_RUN, RESULT_TABLES
from reelmill.plans.common_sql import WITH_LANDING
from reelmill.schemas import MOVIE, MOVIE_GENRE, RATING, USER

CLEANING_FUNNEL = f"""{WITH_LANDING},
complete AS (SELECT * FROM ratings WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(rating)),
steps (step, reason, rows_left) AS (
    SELECT 0, NULL, count(*) FROM ratings
    UNION ALL SELECT 1, 'missing_value', count(*) FROM complete
    UNION ALL SELECT 2, 'invalid_id', count(*) FROM complete WHERE user_id > 0 AND movie_id > 0
    UNION ALL SELECT 3, 'rating_out_of_range', count(*) FROM usable
    UNION ALL SELECT 4, 'unknown_user', count(*) FROM usable JOIN users USING (user_id)
    UNION ALL SELECT 5, 'unknown_movie', count(*)
              FROM usable JOIN users USING (user_id) JOIN titles USING (movie_id)
    UNION ALL SELECT 6, 'duplicate', count(*) FROM counted
)
SELECT step, reason, lag(rows_left) OVER (ORDER BY step) - rows_left AS rows_removed, rows_left
FROM steps QUALIFY step > 0
"""

CLEAN_MOVIE_GENRES = """
SELECT movie_id, min(title) AS title, genre FROM movie_genres
WHERE movie_id > 0 AND title IS NOT NULL AND genre IS NOT NULL GROUP BY movie_id, genre
"""

ACTIVE_USERS = f"""{WITH_LANDING}
SELECT users.*, count(*) AS total_ratings FROM users JOIN counted USING (user_id)
GROUP BY ALL HAVING count(*) >= 50
"""

_CLEAN_TABLES = (
    ("ratings", "counted", RATING, ("user_id", "movie_id", "rating", "ts")),
    ("movies", "titles", MOVIE, ("movie_id",)),
    ("users", "users", USER, ("user_id",)),
    ("movie_genres", f"({CLEAN_MOVIE_GENRES})", MOVIE_GENRE, ("movie_id", "genre")),
)

PREVIEW_ROWS = WITH_LANDING + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset,
           CAST(row_number() OVER (ORDER BY {", ".join(key_cols)}) AS INT) AS position,
           CAST(to_json(clean) AS TEXT) AS record
    FROM {relation} AS clean QUALIFY position <= 5"""
    for name, relation, _, key_cols in _CLEAN_TABLES
)

DESCRIBE_TABLES = WITH_LANDING + " UNION ALL ".join(
    f"""
    SELECT 'clean_{name}' AS result_table, '{column}' AS column_name, {position} AS position,
           '{data_type}' AS data_type, {column in key_cols} AS is_key, count(*) AS row_count
    FROM {relation}"""
    for name, relation, schema, key_cols in _CLEAN_TABLES
    for position, (column, data_type) in enumerate(schema.items(), start=1)
)

READ_BACK_RESULTS = f"""
SELECT result_table, count(row_id) AS row_count, min(row_id) AS first_key, max(row_id) AS last_key
FROM {RESULT_TABLES} LEFT JOIN ({FULL_BATCH_RUN}) USING (result_table)
GROUP BY result_table
"""
