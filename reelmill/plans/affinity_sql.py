"""Brute-force DuckDB reference queries for the jobs in `affinity`."""

from reelmill.plans.common_sql import ROUNDED_MEAN, WITH_LANDING, favourites

_WITH_PAIRS = f"""{WITH_LANDING},
audiences AS (
    SELECT movie_id, count(*) AS size, sum(rating * rating) AS squares FROM opinions GROUP BY ALL
),
overlap AS (
    SELECT x.movie_id AS a, y.movie_id AS b, count(*) AS common, sum(x.rating * y.rating) AS dot
    FROM opinions AS x JOIN opinions AS y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
    GROUP BY x.movie_id, y.movie_id HAVING count(*) >= 3
),
pairs AS (
    SELECT a, b, common, x.size + y.size - common AS either,
           round(dot / sqrt(x.squares * y.squares), 6) AS similarity
    FROM overlap JOIN audiences AS x ON x.movie_id = a JOIN audiences AS y ON y.movie_id = b
)"""

SIMILAR_MOVIES = f"""{_WITH_PAIRS}
SELECT a AS movie_id,
       CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INT) AS rank,
       b AS similar_id, similarity, common AS common_raters
FROM pairs QUALIFY rank <= 10
"""

CO_RATING_COMPONENTS = f"""{_WITH_PAIRS},
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE common >= 4 AND 5 * common >= either),
reach (origin, movie_id) AS (
    SELECT movie_id, movie_id FROM audiences
    UNION
    SELECT origin, b FROM reach JOIN links ON a = movie_id WHERE b > origin
),
members AS (SELECT movie_id, min(origin) AS component_id FROM reach GROUP BY movie_id)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM members
"""

LIKED_MOVIE_RULES = f"""{WITH_LANDING},
fans AS (SELECT movie_id, count(*) AS fan_count FROM likes GROUP BY movie_id),
held AS (
    SELECT x.user_id, x.movie_id AS a, y.movie_id AS b,
           count(*) OVER (PARTITION BY x.movie_id, y.movie_id) AS holders
    FROM likes AS x JOIN likes AS y ON x.user_id = y.user_id AND x.movie_id <= y.movie_id
    QUALIFY holders >= 10
),
supported AS (
    SELECT a, b, holders, movie_id, count(*) AS support
    FROM held JOIN likes USING (user_id) WHERE movie_id NOT IN (a, b) GROUP BY ALL
)
SELECT if(a = b, a::TEXT, a || ',' || b) AS if_movies, movie_id AS then_movie, support,
       support / holders AS confidence,
       support / holders / (fan_count / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
FROM supported JOIN fans USING (movie_id) WHERE support >= 10 AND 2 * support >= holders
"""

RECOMMEND_IN_FAVOURITE_GENRE = f"""{WITH_LANDING},
entrants AS (
    SELECT genre AS favourite_genre, movie_id, {ROUNDED_MEAN} AS avg_rating,
           count(*) AS rating_count
    FROM valid JOIN genres USING (movie_id) GROUP BY genre, movie_id HAVING count(*) >= 20
)
SELECT user_id,
       CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY avg_rating DESC, rating_count DESC, movie_id
       ) AS INT) AS rank,
       favourite_genre, movie_id, avg_rating, rating_count
FROM ({favourites("valid")})
JOIN entrants USING (favourite_genre) ANTI JOIN valid USING (user_id, movie_id)
QUALIFY rank <= 5
"""


def _build_iteration_ctes(edge_table: str, movie_expr: str, user_expr: str) -> str:
    """Build the `movies_n` and `users_n` CTEs for iterations 1 to 10. Requires a `users_0` CTE."""
    return ",".join(f"""
        movies_{n} AS MATERIALIZED (
            SELECT movie_id, {movie_expr} AS value
            FROM {edge_table} JOIN users_{n - 1} USING (user_id) GROUP BY movie_id
        ),
        users_{n} AS MATERIALIZED (
            SELECT user_id, {user_expr} AS value
            FROM {edge_table} JOIN movies_{n} USING (movie_id) GROUP BY user_id
        )""" for n in range(1, 11))


_RAW_MEANS = (
    "SELECT movie_id, count(*) AS rater_count, avg(rating) AS raw_avg FROM opinions"
)
_BIAS_EXPR = "sum(residual - value) / (count(*) + 10)"

BIAS_ADJUSTED_MOVIE_RATINGS = f"""{WITH_LANDING},
centred AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS residual FROM opinions),
users_0 AS (SELECT DISTINCT user_id, 0e0 AS value FROM opinions),
{_build_iteration_ctes("centred", _BIAS_EXPR, _BIAS_EXPR)}
SELECT plain.*, (SELECT avg(rating) FROM opinions) + value AS adjusted_rating
FROM ({_RAW_MEANS} GROUP BY movie_id) AS plain JOIN movies_10 USING (movie_id)
"""

_MOVIE_SCORE_EXPR = "sum(rating * value) / sum(value)"
_USER_WEIGHT_EXPR = "1 / (0.5 + avg((rating - value) ^ 2))"

REPUTATION_WEIGHTED_RATINGS = f"""{WITH_LANDING},
users_0 AS (SELECT DISTINCT user_id, 1e0 AS value FROM opinions),
{_build_iteration_ctes("opinions", _MOVIE_SCORE_EXPR, _USER_WEIGHT_EXPR)}
SELECT plain.*, value AS weighted_avg
FROM ({_RAW_MEANS} GROUP BY movie_id) AS plain JOIN movies_10 USING (movie_id)
"""

_WALK_TO_MOVIES_EXPR = "sum(value / user_links)"
_WALK_TO_USERS_EXPR = "0.85 * sum(value / movie_links) + 0.15 * any_value(start)"

MOVIE_WALK_SCORES = f"""{WITH_LANDING},
starters AS (
    SELECT DISTINCT user_id FROM user_profiles SEMI JOIN likes USING (user_id)
    WHERE age BETWEEN 1 AND 19 AND gender || occupation || zip IS NOT NULL
),
links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_links,
           count(*) OVER (PARTITION BY movie_id) AS movie_links,
           if(user_id IN (FROM starters), 1 / (SELECT count(*) FROM starters), 0) AS start
    FROM likes
),
users_0 AS (SELECT DISTINCT user_id, start AS value FROM links),
{_build_iteration_ctes("links", _WALK_TO_MOVIES_EXPR, _WALK_TO_USERS_EXPR)}
SELECT movie_id, value AS score FROM movies_10
"""
