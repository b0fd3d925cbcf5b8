"""Approximate queries with stated error bounds, at a fraction of the cost of exact queries."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import sketches
from reelmill.operators.cleaning import (
    clean_genres,
    clean_users,
    filter_dated_ratings,
    likes,
    get_rated_pairs,
    filter_valid_ratings,
    valid_ratings,
)
from reelmill.operators.similarity import look_alike_users
from reelmill.sinks.store import Store
from reelmill.sources.landing import Landing


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store monthly rater sketches per genre and merge them into yearly and all-time estimates."""
    landing = Landing(spark, data_dir)
    monthly_df = sketches.build_monthly_rater_sketches(
        filter_dated_ratings(filter_valid_ratings(landing.ratings)),
        clean_genres(landing.movie_genres),
    )
    stored_df = Store(spark, output_dir).save(
        "audience_sketches", monthly_df, key=["genre", "month"]
    )
    return sketches.estimate_distinct_raters(stored_df)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ratings per user by occupation, to tune the activity threshold."""
    landing = Landing(spark, data_dir)
    return sketches.estimate_activity_percentiles(
        valid_ratings(landing.ratings), clean_users(landing.user_profiles)
    )


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter movies (over 0.1% of rating rows) using constant memory."""
    return sketches.find_heavy_hitter_movies(
        filter_valid_ratings(Landing(spark, data_dir).ratings)
    )


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of genres, estimate how many users like both and how many like either."""
    landing = Landing(spark, data_dir)
    return sketches.estimate_genre_overlap(
        likes(landing.ratings), clean_genres(landing.movie_genres)
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active users who rated nearly the same movies, such as coordinated accounts."""
    return look_alike_users(get_rated_pairs(Landing(spark, data_dir).ratings))
