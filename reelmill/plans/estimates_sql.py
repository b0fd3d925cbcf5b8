"""DuckDB reference queries for the exact values that the jobs in `estimates` approximate."""

from reelmill.plans.common_sql import WITH_LANDING

EXACT_DISTINCT_RATERS = f"""{WITH_LANDING}
SELECT genre, period, count(DISTINCT user_id) AS raters
FROM (SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period FROM dated)
JOIN genres USING (movie_id) GROUP BY ALL
"""

RATINGS_PER_USER_BY_OCCUPATION = f"""{WITH_LANDING}
SELECT lower(occupation) AS occupation, list(ratings) AS ratings_per_user
FROM (
    SELECT user_id, occupation, count(rating) AS ratings
    FROM users LEFT JOIN valid USING (user_id) GROUP BY ALL
)
GROUP BY ALL
"""

EXACT_ROWS_PER_MOVIE = (
    f"{WITH_LANDING} SELECT movie_id, count(*) AS n FROM usable GROUP BY ALL"
)

EXACT_GENRE_AUDIENCE_OVERLAP = f"""{WITH_LANDING},
fans AS (
    SELECT genre, list(DISTINCT user_id) AS ids FROM likes JOIN genres USING (movie_id) GROUP BY ALL
)
SELECT a.genre AS genre_a, b.genre AS genre_b, len(list_intersect(a.ids, b.ids)) AS both_count,
       len(a.ids) + len(b.ids) - both_count AS either_count
FROM fans AS a JOIN fans AS b ON a.genre < b.genre
"""

EXACT_SIMILAR_USERS = f"""{WITH_LANDING},
active AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM opinions QUALIFY size >= 50)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_movies,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM active AS a JOIN active AS b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""
