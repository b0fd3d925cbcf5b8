"""Movie ranking, user preference and trend reports built from the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import genres, movies, timeline, users
from reelmill.operators.cleaning import (
    clean_genres,
    clean_movies,
    clean_star_schema,
    clean_users,
    filter_dated_ratings,
    keep_known,
    filter_valid_ratings,
    valid_ratings,
)
from reelmill.schemas import RATING
from reelmill.sinks.results import TOP_TEN_MOVIES
from reelmill.sources.landing import Landing
from reelmill.views import run_sql

GENRE_OVERVIEW = """
WITH sizes AS (
    SELECT genre, count(*) AS movie_count
    FROM clean_movie_genres JOIN clean_movies USING (movie_id)
    GROUP BY genre
), raters AS (
    SELECT genre, count(*) AS ratings, sum(CAST(rating AS DECIMAL(20, 15))) AS stars
    FROM genre_ratings
    GROUP BY genre, user_id
), reach AS (
    SELECT genre, sum(ratings) AS ratings, count(*) AS raters,
           CAST(sum(stars) AS DECIMAL(30, 15)) AS stars
    FROM raters
    GROUP BY genre
)
SELECT genre, movie_count, zeroifnull(ratings) AS rating_count, zeroifnull(raters) AS rater_count,
       (stars * 20000 + ratings) DIV (2 * ratings) / 1e4 AS avg_rating
FROM sizes LEFT JOIN reach USING (genre)
"""


def _genre_counts(landing: Landing) -> DataFrame:
    return genres.genre_counts(
        valid_ratings(landing.ratings), clean_genres(landing.movie_genres)
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, *, text: str = GENRE_OVERVIEW
) -> DataFrame:
    """Run SQL on the clean tables. Defaults to counts and average rating per genre."""
    return run_sql(clean_star_schema(Landing(spark, data_dir).star), text)


def rank_all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rated movie using the same ordering as the top ten."""
    landing = Landing(spark, data_dir)
    ratings = keep_known(
        valid_ratings(landing.ratings), users=clean_users(landing.user_profiles)
    )
    averages = movies.movie_averages(ratings, clean_movies(landing.movies))
    return TOP_TEN_MOVIES.conform(movies.rank_movies(averages))


def top_movies_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 movies by Bayesian average, so small samples do not dominate."""
    landing = Landing(spark, data_dir)
    return movies.rank_movies_by_bayesian_average(
        valid_ratings(landing.ratings), clean_movies(landing.movies)
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre among those with at least 20 ratings."""
    landing = Landing(spark, data_dir)
    averages = movies.movie_averages(
        valid_ratings(landing.ratings), clean_movies(landing.movies)
    )
    return movies.rank_movies_per_genre(averages, clean_genres(landing.movie_genres))


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating histogram, median and standard deviation."""
    return movies.compute_rating_distribution(
        valid_ratings(Landing(spark, data_dir).ratings)
    )


def cohort_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's top ten movies by rater count, with cohort and overall averages."""
    landing = Landing(spark, data_dir)
    return users.rank_movies_per_cohort(
        valid_ratings(landing.ratings), clean_users(landing.user_profiles)
    )


def user_genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, share and rank of every genre each user has rated."""
    return genres.genre_ranking(_genre_counts(Landing(spark, data_dir)))


def best_rated_genre_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's highest-rated genre and most frequently rated genre."""
    return genres.best_rated_genres(_genre_counts(Landing(spark, data_dir)))


def favourite_genres_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of active users' favourite genres within each occupation."""
    landing = Landing(spark, data_dir)
    favourites = genres.favourite_genres(_genre_counts(landing))
    return genres.favourites_by_occupation(
        favourites, clean_users(landing.user_profiles)
    )


def demographic_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by age band, gender and occupation, including all subtotals."""
    landing = Landing(spark, data_dir)
    return users.build_demographic_cube(
        valid_ratings(landing.ratings), clean_users(landing.user_profiles)
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each valid user's ratings, including the timestamp of their 50th rating."""
    landing = Landing(spark, data_dir)
    ratings = keep_known(
        valid_ratings(landing.ratings), movies=clean_movies(landing.movies)
    )
    return users.summarise_user_activity(ratings, clean_users(landing.user_profiles))


def ratings_by_profile_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to the user's age and occupation as of the rating timestamp."""
    landing = Landing(spark, data_dir)
    enriched_ratings = users.join_profiles_as_of(
        valid_ratings(landing.ratings),
        clean_users(landing.user_profiles),
        landing.user_updates,
    )
    return enriched_ratings.select(*RATING, "update_id", "age", "occupation")


def monthly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's monthly rating count, share and average rating."""
    landing = Landing(spark, data_dir)
    return timeline.compute_genre_trend(
        filter_dated_ratings(valid_ratings(landing.ratings)),
        clean_genres(landing.movie_genres),
    )


def movie_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's cumulative average and rating count for every day it was rated."""
    return timeline.compute_cumulative_averages(
        filter_dated_ratings(valid_ratings(Landing(spark, data_dir).ratings))
    )


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rater count, which can distort its average rating."""
    return timeline.detect_rating_bursts(
        filter_dated_ratings(valid_ratings(Landing(spark, data_dir).ratings))
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention, grouped by the month of each user's first rating."""
    return timeline.retention(
        filter_dated_ratings(filter_valid_ratings(Landing(spark, data_dir).ratings))
    )
