"""DuckDB reference queries for the expected output of the jobs in `reports`."""

from reelmill.plans.common_sql import (
    MOVIE_RANKING_ORDER,
    ROUNDED_MEAN,
    WITH_LANDING,
    cohorts,
    favourites,
)

SQL_OVER_VIEWS = f"""{WITH_LANDING}
SELECT genre, count(DISTINCT movie_id) AS movie_count, count(rating) AS rating_count,
       count(DISTINCT user_id) AS rater_count, {ROUNDED_MEAN} AS avg_rating
FROM genres JOIN titles USING (movie_id) LEFT JOIN counted USING (movie_id) GROUP BY genre
"""

RANK_ALL_MOVIES = f"{WITH_LANDING} SELECT * FROM chart"

TOP_MOVIES_WEIGHTED = f"""{WITH_LANDING},
totals AS (
    SELECT movie_id, title, avg(rating) AS avg_rating, count(*) AS rating_count,
           sum(CAST(round(rating * 1e12) AS HUGEINT)) AS stars
    FROM valid JOIN titles USING (movie_id) GROUP BY ALL
),
fractions AS (
    SELECT *, stars * sum(rating_count) OVER () + 25 * sum(stars) OVER () AS above,
           (rating_count + 25) * sum(rating_count) OVER () * 100000000 AS below
    FROM totals
),
scored AS (
    SELECT movie_id, title, CAST((2 * above + below) // (2 * below) AS DOUBLE) / 10000 AS score,
           avg_rating, rating_count
    FROM fractions
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, rating_count DESC, movie_id) AS INT) AS rank, *
FROM scored QUALIFY rank <= 100
"""

TOP_MOVIES_PER_GENRE = f"""{WITH_LANDING},
entrants AS (
    SELECT movie_id, title, {ROUNDED_MEAN} AS avg_rating, count(*) AS rating_count
    FROM valid JOIN titles USING (movie_id) GROUP BY movie_id, title HAVING count(*) >= 20
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY {MOVIE_RANKING_ORDER}) AS INT) AS rank,
       entrants.*
FROM entrants JOIN genres USING (movie_id) QUALIFY rank <= 10
"""

MOVIE_RATING_DISTRIBUTION = f"""{WITH_LANDING}
SELECT movie_id, count(*) AS rating_count,
       {", ".join(f"count(*) FILTER (floor(rating) = {n}) AS stars_{n}" for n in range(1, 6))},
       median(rating) AS median_rating, stddev_samp(rating) AS stddev_rating
FROM valid GROUP BY movie_id
"""

COHORT_TOP_MOVIES = f"""{WITH_LANDING},
audiences AS (
    SELECT cohort, movie_id, count(DISTINCT user_id) AS rater_count, avg(rating) AS cohort_avg
    FROM valid JOIN ({cohorts("users")}) USING (user_id) GROUP BY ALL
)
SELECT cohort,
       CAST(row_number() OVER (PARTITION BY cohort ORDER BY rater_count DESC, movie_id) AS INT)
           AS rank,
       movie_id, rater_count, cohort_avg, overall_avg
FROM audiences
JOIN (SELECT movie_id, avg(rating) AS overall_avg FROM valid GROUP BY ALL) USING (movie_id)
QUALIFY rank <= 10
"""

_WITH_USER_GENRE_STATS = f"""{WITH_LANDING},
tastes AS (
    SELECT user_id, total, genre, count(*) AS genre_count, {ROUNDED_MEAN} AS avg_rating,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) AS place
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS total FROM valid)
    JOIN genres USING (movie_id) GROUP BY user_id, total, genre
)"""

USER_GENRE_RANKING = f"""{_WITH_USER_GENRE_STATS}
SELECT user_id, genre, genre_count, genre_count / total AS share, CAST(place AS INT) AS genre_rank
FROM tastes
"""

BEST_RATED_GENRE_PER_USER = f"""{_WITH_USER_GENRE_STATS}
SELECT user_id, genre AS best_genre, avg_rating AS best_avg, genre_count AS best_count,
       favourite_genre
FROM tastes
JOIN (SELECT user_id, genre AS favourite_genre FROM tastes WHERE place = 1) USING (user_id)
WHERE total >= 50 AND genre_count >= 5
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, place) = 1
"""

FAVOURITE_GENRES_BY_OCCUPATION = f"""{WITH_LANDING},
spread AS (
    SELECT lower(occupation) AS occupation, favourite_genre, count(*) AS user_count
    FROM ({favourites("valid")}) JOIN users USING (user_id) GROUP BY ALL
)
SELECT *, user_count / sum(user_count) OVER (PARTITION BY occupation) AS share FROM spread
"""

DEMOGRAPHIC_RATING_CUBE = f"""{WITH_LANDING},
described AS (
    SELECT user_id, rating, gender AS g, lower(occupation) AS o,
           CASE WHEN age <= 19 THEN '1-19' WHEN age <= 29 THEN '20-29' WHEN age <= 40 THEN '30-40'
                ELSE '41+' END AS a
    FROM valid JOIN users USING (user_id)
)
SELECT if(a IS NULL, '-', 'a') || if(g IS NULL, '-', 'g') || if(o IS NULL, '-', 'o') AS grouped_by,
       coalesce(a, 'all') AS age_band, coalesce(g, 'all') AS gender,
       coalesce(o, 'all') AS occupation, count(*) AS rating_count,
       count(DISTINCT user_id) AS rater_count, avg(rating) AS avg_rating
FROM described GROUP BY CUBE (a, g, o) HAVING count(*) > 0
"""

USER_ACTIVITY_SUMMARY = f"""{WITH_LANDING}
SELECT user_id, count(rating) AS total_ratings, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       list(ts ORDER BY ts)[50] AS active_since
FROM users LEFT JOIN counted USING (user_id) GROUP BY user_id
"""

RATINGS_BY_PROFILE_AT_THE_TIME = f"""{WITH_LANDING},
effective AS (FROM updates QUALIFY update_id = max(update_id) OVER (PARTITION BY user_id, ts))
SELECT r.*, update_id, coalesce(u.age, p.age) AS age,
       coalesce(u.occupation, p.occupation) AS occupation
FROM valid AS r
ASOF LEFT JOIN effective AS u ON u.user_id = r.user_id AND r.ts >= u.ts
LEFT JOIN users AS p ON p.user_id = r.user_id
"""

MONTHLY_GENRE_TREND = f"""{WITH_LANDING},
monthly AS (
    SELECT *, date_trunc('month', day) AS start, count(*) OVER (PARTITION BY start) AS total
    FROM dated
),
cells AS (
    SELECT genre, start, total, count(*) AS n, sum(rating) AS stars
    FROM monthly JOIN genres USING (movie_id) GROUP BY ALL
)
SELECT c.genre, strftime(c.start, '%Y-%m') AS month, c.n AS rating_count,
       c.stars / c.n AS avg_rating, c.n / c.total AS share,
       c.n - coalesce(p.n, 0) AS count_change,
       (c.stars + coalesce(p.stars, 0) + coalesce(q.stars, 0))
           / (c.n + coalesce(p.n, 0) + coalesce(q.n, 0)) AS avg_3_months
FROM cells AS c
LEFT JOIN cells AS p ON p.genre = c.genre AND p.start = c.start - INTERVAL 1 MONTH
LEFT JOIN cells AS q ON q.genre = c.genre AND q.start = c.start - INTERVAL 2 MONTH
"""

MOVIE_AVERAGE_HISTORY = f"""{WITH_LANDING}
SELECT movie_id, day, count(*) AS day_count,
       CAST(sum(count(*)) OVER so_far AS BIGINT) AS total_count,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_avg
FROM dated GROUP BY movie_id, day WINDOW so_far AS (PARTITION BY movie_id ORDER BY day)
"""

RATING_BURSTS = f"""{WITH_LANDING},
days AS (
    SELECT movie_id, day, count(DISTINCT user_id) AS raters, count(*) AS n, sum(rating) AS stars
    FROM dated GROUP BY ALL
)
SELECT d.movie_id, d.day, d.raters AS rater_count,
       CAST(coalesce(sum(p.raters), 0) AS BIGINT) AS prior_raters,
       d.stars / d.n AS day_avg, sum(p.stars) / sum(p.n) AS prior_avg
FROM days AS d
LEFT JOIN days AS p ON p.movie_id = d.movie_id AND p.day BETWEEN d.day - 28 AND d.day - 1
WHERE d.raters >= 15
GROUP BY d.movie_id, d.day, d.raters, d.stars, d.n HAVING 28 * rater_count > 5 * prior_raters
"""

USER_RETENTION = f"""{WITH_LANDING},
starts AS (
    SELECT user_id, date_trunc('month', min(day)) AS start FROM dated GROUP BY user_id
),
sizes AS (SELECT start, count(*) AS cohort_size FROM starts GROUP BY start)
SELECT strftime(start, '%Y-%m') AS first_month,
       CAST(date_diff('month', start, day) AS INT) AS months_later,
       count(DISTINCT user_id) AS returning_users, cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention
FROM dated JOIN starts USING (user_id) JOIN sizes USING (start)
GROUP BY first_month, months_later, cohort_size
"""
