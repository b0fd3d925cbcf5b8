"""Jobs that clean the landing tables and report data quality issues."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmill.batch import store_clean_tables
from reelmill.operators import quality
from reelmill.operators.cleaning import (
    clean_genres,
    clean_movies,
    clean_users,
    summarise_rating_revisions,
    filter_valid_ratings,
    valid_ratings,
)
from reelmill.operators.frames import count_rows, union_labelled
from reelmill.operators.genres import catalogue
from reelmill.operators.joins import lookup_join
from reelmill.schemas import RATING
from reelmill.sinks.store import Store
from reelmill.sources.landing import Landing
from reelmill.workspace import materialize

log = logging.getLogger(__name__)


def clean_star_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the four tables without null, duplicate, invalid or orphan records; return ratings."""
    star = store_clean_tables(Landing(spark, data_dir).star, Store(spark, output_dir))
    log.info("clean rows: %s", count_rows(star._asdict()))
    return star.ratings


def clean_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid profiles and deduplicate by user."""
    return clean_users(Landing(spark, data_dir).user_profiles)


def clean_movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid movie, with its title and a sorted array of genres."""
    landing = Landing(spark, data_dir)
    return catalogue(clean_movies(landing.movies), clean_genres(landing.movie_genres))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user-movie pair, along with the first rating."""
    return summarise_rating_revisions(valid_ratings(Landing(spark, data_dir).ratings))


def enriched_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store a denormalised table of clean ratings with user profile, movie title and genres."""
    raw_df = Landing(spark, data_dir).ratings
    ratings_df = valid_ratings(raw_df)
    rating_events_df = filter_valid_ratings(raw_df)
    # Materialize the catalogue so Spark estimates its size from its files, not its larger inputs.
    movies_df = materialize(clean_movie_catalogue(spark, data_dir), "catalogue")
    users_df = clean_user_profiles(spark, data_dir)
    with_profile_df = lookup_join(
        ratings_df, users_df, "user_id", traffic=rating_events_df
    )
    enriched_df = lookup_join(
        with_profile_df, movies_df, "movie_id", traffic=rating_events_df
    ).select(*RATING, "age", "gender", "occupation", "zip", "title", "genres")
    return Store(spark, output_dir).save(
        "enriched_ratings", enriched_df, key=list(RATING)
    )


def data_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ratings that violate each of the eight data quality rules."""
    landing = Landing(spark, data_dir)
    return quality.count_rule_violations(
        landing.ratings, landing.user_profiles, landing.movies
    )


def rejected_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store every rating row dropped during cleaning, with its rejection reason."""
    landing = Landing(spark, data_dir)
    rejected_df = quality.get_rejected_rows(
        landing.ratings,
        clean_users(landing.user_profiles),
        clean_movies(landing.movies),
    )
    return Store(spark, output_dir).save("rejected_ratings", rejected_df)


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user and movie IDs with conflicting records that deduplication must resolve."""
    landing = Landing(spark, data_dir)
    conflicts = {
        "user": quality.find_key_conflicts(landing.user_profiles, "user_id"),
        "movie": quality.find_key_conflicts(landing.movies, "movie_id"),
    }
    return union_labelled(conflicts, "entity")


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys in the ratings, and valid users and movies with no ratings."""
    landing = Landing(spark, data_dir)
    return quality.find_unmatched_ids(
        valid_ratings(landing.ratings),
        clean_users(landing.user_profiles),
        clean_movies(landing.movies),
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles listed under multiple movie IDs and compute their combined rating statistics."""
    landing = Landing(spark, data_dir)
    return quality.find_duplicate_titles(
        clean_movies(landing.movies), valid_ratings(landing.ratings)
    )
