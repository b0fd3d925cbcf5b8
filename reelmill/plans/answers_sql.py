"""DuckDB reference queries for the jobs in `answers`."""

from reelmill.plans.common_sql import (
    MOVIE_RANKING_ORDER,
    IS_SCIENTIST,
    IS_UNDER_20,
    WITH_EXPORT,
    cohorts,
    favourites,
    with_export,
)

AVERAGE_MOVIE_RATINGS = f"{WITH_EXPORT} SELECT * FROM averages"

TOP_TEN_MOVIES = f"{WITH_EXPORT} SELECT * FROM chart WHERE rank <= 10"

USER_FAVOURITE_GENRES = (
    f"{WITH_EXPORT} SELECT * FROM users JOIN favourites USING (user_id)"
)

USERS_UNDER_20 = f"{WITH_EXPORT} SELECT * FROM users WHERE {IS_UNDER_20}"

SCIENTISTS_30_40 = f"{WITH_EXPORT} SELECT * FROM users WHERE {IS_SCIENTIST}"

_MOVIE_CELLS = """
SELECT 'rank_' || rank AS row_key, 'info' AS col_family,
       unnest(['movie_id', 'title', 'avg_rating', 'rating_count']) AS qualifier,
       unnest([movie_id::TEXT, title, avg_rating::TEXT, rating_count::TEXT]) AS cell_value"""

_FAVOURITE_CELLS = """
SELECT 'user_' || user_id AS row_key, 'info' AS col_family,
       unnest(['age', 'occupation', 'total_ratings', 'favourite_genre', 'genre_count'])
           AS qualifier,
       unnest([age::TEXT, occupation, total_ratings::TEXT, favourite_genre, genre_count::TEXT])
           AS cell_value"""

EXPORT_TOP_MOVIE_CELLS = f"{WITH_EXPORT} {_MOVIE_CELLS} FROM chart WHERE rank <= 10"

EXPORT_FAVOURITE_GENRE_CELLS = (
    f"{WITH_EXPORT} {_FAVOURITE_CELLS} FROM users JOIN favourites USING (user_id)"
)

_FIRST_RUN_EXPORT = with_export("delivery <= 12")
_FIRST_RUN_MOVIE_CELLS = (
    f"{_FIRST_RUN_EXPORT} {_MOVIE_CELLS} FROM chart WHERE rank <= 10"
)
_FIRST_RUN_FAVOURITE_CELLS = (
    f"{_FIRST_RUN_EXPORT} {_FAVOURITE_CELLS} FROM users JOIN favourites USING (user_id)"
)

_SECOND_RUN_MOVIE_CELLS = f"""{WITH_EXPORT},
coarse AS (
    SELECT movie_id, title, count(*) AS rating_count,
           CAST((sum(CAST(round(rating * 1e12) AS HUGEINT)) + count(*) * 5000000000)
                // (count(*) * 10000000000) AS DOUBLE) / 100 AS avg_rating
    FROM counted JOIN titles USING (movie_id) GROUP BY movie_id, title
)
{_MOVIE_CELLS}
FROM (SELECT row_number() OVER (ORDER BY {MOVIE_RANKING_ORDER}) AS rank, * FROM coarse) WHERE rank <= 25
"""

_SECOND_RUN_FAVOURITE_CELLS = f"""{WITH_EXPORT} {_FAVOURITE_CELLS}
FROM users JOIN ({favourites("counted", min_ratings=20)}) USING (user_id)
"""

PUBLISH_ANSWER_CELLS = f"""
SELECT cell_table, row_key, col_family, qualifier, arg_max(cell_value, run) AS cell_value,
       max(published.cell_value) FILTER (run = 1) AS earlier_value
FROM (
    SELECT 1 AS run, 'top_ten_movies' AS cell_table, * FROM ({_FIRST_RUN_MOVIE_CELLS})
    UNION ALL SELECT 1, 'user_favourite_genres', * FROM ({_FIRST_RUN_FAVOURITE_CELLS})
    UNION ALL SELECT 2, 'top_ten_movies', * FROM ({_SECOND_RUN_MOVIE_CELLS})
    UNION ALL SELECT 2, 'user_favourite_genres', * FROM ({_SECOND_RUN_FAVOURITE_CELLS})
) AS published
GROUP BY cell_table, row_key, col_family, qualifier
"""

_ALL_RESULTS = f"""
SELECT 'average_movie_ratings' AS result_table, movie_id AS row_id, * FROM averages
UNION ALL BY NAME
SELECT 'top_ten_movies' AS result_table, * RENAME (rank AS row_id) FROM chart WHERE rank <= 10
UNION ALL BY NAME
SELECT 'user_favourite_genres' AS result_table, * RENAME (user_id AS row_id)
FROM (SELECT * FROM users JOIN favourites USING (user_id))
UNION ALL BY NAME
SELECT * RENAME (cohort AS result_table, user_id AS row_id) FROM ({cohorts("users")})
"""

FULL_BATCH_RUN = WITH_EXPORT + _ALL_RESULTS

FULL_BATCH_RERUN = f"""
SELECT * FROM (
    SELECT *, 1 AS written_by FROM ({with_export("delivery <= 12")} {_ALL_RESULTS})
    UNION ALL
    SELECT *, 2 AS written_by FROM ({with_export("delivery > 12")} {_ALL_RESULTS})
)
QUALIFY written_by = max(written_by) OVER (PARTITION BY result_table, row_id)
"""

RESULT_TABLES = """(
    VALUES (1, 'average_movie_ratings'), (2, 'top_ten_movies'), (3, 'user_favourite_genres'),
           (4, 'users_under_20'), (5, 'scientists_30_40')
) AS written (turn, result_table)"""

FULL_BATCH_RESUME = f"""
SELECT result_table, count(row_id) FILTER (turn <= 2) AS rows_at_stop, count(row_id) AS rows_at_end
FROM {RESULT_TABLES} LEFT JOIN ({FULL_BATCH_RUN}) USING (result_table)
GROUP BY result_table
"""

REMOVE_USERS = f"""
SELECT result_table, row_id,
       CASE WHEN later.row_id IS NULL THEN 'deleted'
            WHEN earlier IS NOT DISTINCT FROM later THEN 'kept' ELSE 'changed' END AS outcome,
       later.movie_id, later.avg_rating, later.rating_count
FROM ({FULL_BATCH_RUN}) AS earlier
LEFT JOIN ({with_export(min_age=16)} {_ALL_RESULTS}) AS later USING (result_table, row_id)
"""
