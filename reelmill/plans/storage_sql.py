"""DuckDB reference queries for the expected output of the jobs in `storage`."""

from reelmill.plans.common_sql import (
    ROUNDED_MEAN,
    WITH_LANDING,
    cohorts,
    try_cast_integer,
)

CONFORM_TO_SINK_SCHEMA = f"""{WITH_LANDING}
SELECT user_id AS source_id, if(fits, 'stored', 'overflow') AS status,
       CAST(if(fits, user_id, NULL) AS INT) AS user_id, CAST(if(fits, age, NULL) AS INT) AS age,
       gender, occupation, zip
FROM (SELECT *, greatest(user_id, age) <= 2147483647 AS fits FROM users)
"""

UPSERT_USER_PROFILES = f"""{WITH_LANDING}
SELECT *, CASE WHEN user_id NOT IN (SELECT user_id FROM updates) THEN 'kept'
               WHEN user_id IN (SELECT user_id FROM users) THEN 'replaced'
               ELSE 'inserted' END AS outcome
FROM updated_users
"""

COHORT_RERUN_STALE_ROWS = f"""{WITH_LANDING},
members AS ({cohorts("updated_users")})
SELECT *, false AS stale FROM members
UNION ALL
SELECT *, true FROM ({cohorts("users")}) ANTI JOIN members USING (cohort, user_id)
"""

VERIFY_STORED_AVERAGES = f"""{WITH_LANDING},
early AS (SELECT DISTINCT * EXCLUDE load_date FROM usable WHERE load_date < DATE '2023-12-01'),
earlier AS (
    SELECT movie_id, CAST(count(*) AS INT) AS stored_count, {ROUNDED_MEAN} AS stored_avg
    FROM early GROUP BY movie_id
),
fresh AS (
    SELECT movie_id, CAST(count(*) AS INT) AS fresh_count, {ROUNDED_MEAN} AS fresh_avg
    FROM valid GROUP BY movie_id
)
SELECT movie_id, if(stored_count IS NULL, 'missing', 'changed') AS status,
       stored_count, stored_avg, fresh_count, fresh_avg
FROM fresh LEFT JOIN earlier USING (movie_id)
WHERE stored_count IS DISTINCT FROM fresh_count OR stored_avg <> fresh_avg
"""

PREVIEW_STORED_COLUMNS = f"""{WITH_LANDING}
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INT) AS position, *
FROM favourites ORDER BY user_id LIMIT 10
"""

INCREMENTAL_MOVIE_AVERAGES = f"""{WITH_LANDING},
arrivals AS (
    SELECT movie_id, min(load_date) AS arrived
    FROM usable SEMI JOIN users USING (user_id) GROUP BY user_id, movie_id, rating, ts
)
SELECT * FROM averages
JOIN (SELECT movie_id, max(arrived) AS last_changed FROM arrivals GROUP BY ALL) USING (movie_id)
"""

BACKFILL_MONTHLY_FOLDERS = f"""{WITH_LANDING},
arrivals AS (
    SELECT user_id, movie_id, rating, ts, min(load_date) < DATE '2023-07-01' AS early
    FROM usable GROUP BY ALL
)
SELECT coalesce(strftime(day, '%Y-%m'), 'undated') AS month, count(*) FILTER (early) AS rows_before,
       count(*) FILTER (NOT early) AS rows_added, count(*) AS rows_after
FROM arrivals LEFT JOIN dated USING (user_id, movie_id, rating, ts) GROUP BY ALL
"""

APPLY_CELL_PUTS = """
SELECT cell_table, row_key, col_family, qualifier,
       last(cell_value ORDER BY ts, put_id) AS cell_value, max(ts) AS ts, count(*) AS put_count
FROM cell_puts GROUP BY ALL
"""

SCAN_CELLS_LIMIT = f"""
SELECT * EXCLUDE (ts, put_count),
       CAST(dense_rank() OVER (PARTITION BY cell_table ORDER BY row_key) AS INT) AS key_position
FROM ({APPLY_CELL_PUTS}) QUALIFY key_position <= 5
"""

CELLS_TO_ROWS = f"""
WITH wide AS (
    SELECT row_key, max(cell_value) FILTER (qualifier = 'age') AS age_text,
           max(cell_value) FILTER (qualifier = 'gender') AS gender,
           max(cell_value) FILTER (qualifier = 'occupation') AS occupation,
           max(cell_value) FILTER (qualifier = 'zip') AS zip
    FROM ({APPLY_CELL_PUTS}) WHERE cell_table = 'profiles' AND col_family = 'info' GROUP BY row_key
)
SELECT row_key, {try_cast_integer("age_text")} AS age, gender, occupation, zip,
       age_text IS NOT NULL AND age IS NULL AS bad_age
FROM wide
"""
