"""DuckDB reference queries for the output of the jobs in `streams` after all input is processed."""

from reelmill.plans.common_sql import WITH_EXPORT, WITH_LANDING, cohorts

STREAM_INGEST_RATINGS = f"{WITH_EXPORT} SELECT * FROM counted"

STREAM_MOVIE_AVERAGES = f"{WITH_LANDING} SELECT * FROM averages"

STREAM_TOP_TEN_MOVIES = f"{WITH_LANDING} SELECT * FROM chart WHERE rank <= 10"

STREAM_FAVOURITE_GENRES = f"{WITH_LANDING} SELECT * FROM favourites"

STREAM_USER_COHORTS = WITH_LANDING + cohorts("updated_users")

STREAM_DAILY_RATINGS = f"""{WITH_LANDING},
arrivals AS (
    SELECT day, rating, min(load_date) - day > 7 AS late
    FROM dated JOIN usable USING (user_id, movie_id, rating, ts)
    GROUP BY user_id, movie_id, rating, ts, day
)
SELECT day, count(*) FILTER (NOT late) AS rating_count, avg(rating) FILTER (NOT late) AS avg_rating,
       count(*) FILTER (late) AS late_count
FROM arrivals GROUP BY day
"""

STREAM_RATING_SESSIONS = f"""{WITH_LANDING},
pauses AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM dated),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM pauses
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS rating_count,
       avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, sitting
"""
