"""Cleaning rules that turn typed raw tables into a consistent star schema.

Records are validated before deduplication, so an invalid record never replaces a valid one.
Conflicting records for a key resolve to the smallest, so results do not depend on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.dates import is_dated
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import latest_per_key, min_row_per_key
from reelmill.schemas import (
    LIKE_THRESHOLD,
    MAX_RATING_VALUE,
    MIN_RATING_VALUE,
    MOVIE,
    MOVIE_GENRE,
    RATING,
    USER,
    StarSchema,
)
from reelmill.session import repartition_if_large

RATING_KEY = ("user_id", "movie_id")


def has_missing_value() -> Column:
    """Check whether any of the four rating columns is null, or the rating value is NaN."""
    has_null_id = F.isnull("user_id") | F.isnull("movie_id")
    return has_null_id | F.isnull("ts") | F.isnull("rating") | F.isnan("rating")


def has_positive_ids() -> Column:
    """Check whether `user_id` and `movie_id` are both positive."""
    return (F.col("user_id") >= 1) & (F.col("movie_id") >= 1)


def is_rating_in_range() -> Column:
    """Check whether the rating is within the valid range. Fractional values are allowed."""
    return F.col("rating").between(MIN_RATING_VALUE, MAX_RATING_VALUE)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings that pass row-level validation, keeping duplicates and extra columns."""
    return ratings.filter(
        has_positive_ids() & is_rating_in_range() & F.col("ts").isNotNull()
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return distinct valid ratings. Re-ratings with a different timestamp or value are kept."""
    return repartition_if_large(
        filter_valid_ratings(ratings).select(*RATING), *RATING
    ).distinct()


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings whose timestamp maps to a valid calendar date."""
    return ratings.filter(is_dated(F.col("ts")))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by the higher rating."""
    partitioned = repartition_if_large(
        filter_valid_ratings(ratings).select(*RATING), *RATING_KEY
    )
    return latest_per_key(partitioned, RATING_KEY, by=["ts", "rating"])


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct `(user_id, movie_id)` pairs that have a valid rating."""
    return filter_valid_ratings(ratings).select(*RATING_KEY).distinct()


def likes(ratings: DataFrame) -> DataFrame:
    """Return valid ratings at or above `LIKE_THRESHOLD`, keeping duplicates."""
    return filter_valid_ratings(ratings).filter(F.col("rating") >= LIKE_THRESHOLD)


def filter_valid_profiles(profiles: DataFrame) -> DataFrame:
    """Return profiles or profile updates that are complete and have a positive id and age."""
    return profiles.dropna(subset=list(USER)).filter(
        (F.col("user_id") >= 1) & (F.col("age") >= 1)
    )


def clean_users(profiles: DataFrame) -> DataFrame:
    """Drop invalid profiles and deduplicate by `user_id`."""
    return min_row_per_key(filter_valid_profiles(profiles).select(*USER), ["user_id"])


def clean_movies(movies: DataFrame) -> DataFrame:
    """Drop nulls and non-positive ids, then deduplicate by `movie_id`. Empty titles are valid."""
    valid_movies = movies.select(*MOVIE).dropna().filter(F.col("movie_id") >= 1)
    return min_row_per_key(valid_movies, ["movie_id"])


def clean_genres(movie_genres: DataFrame) -> DataFrame:
    """Drop nulls and non-positive ids, then deduplicate by `(movie_id, genre)`."""
    valid_genres = (
        movie_genres.select(*MOVIE_GENRE).dropna().filter(F.col("movie_id") >= 1)
    )
    return min_row_per_key(valid_genres, ["movie_id", "genre"])


def keep_known(
    ratings: DataFrame,
    *,
    users: DataFrame | None = None,
    movies: DataFrame | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Drop orphan ratings by semi-joining to `users` and `movies`, where provided.

    Omit a dimension if a later inner join to it applies the same filter to fewer rows. See
    `lookup_join` for `traffic`.
    """
    matched = ratings
    traffic = ratings if traffic is None else traffic
    for key, dimension in (("user_id", users), ("movie_id", movies)):
        if dimension is not None:
            matched = lookup_join(
                matched, dimension.select(key), key, "left_semi", traffic=traffic
            )
    return matched.select(*ratings.columns)


def clean_records(raw: StarSchema) -> StarSchema:
    """Remove nulls, invalid values and duplicates from each table. Orphan records are kept."""
    return StarSchema(
        valid_ratings(raw.ratings),
        clean_movies(raw.movies),
        clean_users(raw.users),
        clean_genres(raw.movie_genres),
    )


def clean_star_schema(raw: StarSchema) -> StarSchema:
    """Apply `clean_records`, then drop ratings that reference unknown users or movies."""
    star = clean_records(raw)
    traffic = filter_valid_ratings(raw.ratings)
    matched = keep_known(
        star.ratings, users=star.users, movies=star.movies, traffic=traffic
    )
    return star._replace(ratings=matched)


def summarise_rating_revisions(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings per user and movie into the latest rating, first value and count."""
    record = F.struct("ts", "rating")
    summary = ratings.groupBy(*RATING_KEY).agg(
        F.max(record).alias("last"),
        F.min(record).alias("first"),
        F.count("*").alias("times_rated"),
    )
    return summary.select(
        *RATING_KEY,
        "last.rating",
        "last.ts",
        F.col("first.rating").alias("first_rating"),
        "times_rated",
    )
