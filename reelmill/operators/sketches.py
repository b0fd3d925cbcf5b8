"""Approximate aggregations using fixed-size sketches, built before the shuffle and merged after.

Duplicates do not affect distinct counts, so those operators read ratings without deduplication.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.dates import month_label, month_number
from reelmill.operators.joins import lookup_join, with_row_id

_LOG2_SKETCH_SIZE = 14
"""2^14 registers or samples give a standard error of about 0.8%."""


def _with_genre(df: DataFrame, genres: DataFrame) -> DataFrame:
    return lookup_join(with_row_id(df), genres.select("movie_id", "genre"), "movie_id")


def build_monthly_rater_sketches(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of raters per genre and month from timestamped `ratings`."""
    ratings_with_month = ratings.select(
        "user_id", "movie_id", month_number(F.col("ts")).alias("month")
    )
    return (
        _with_genre(ratings_with_month, genres)
        .groupBy("genre", "month")
        .agg(F.hll_sketch_agg("user_id", _LOG2_SKETCH_SIZE).alias("sketch"))
        .withColumn("month", month_label(F.col("month")))
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre by month, year and `all` by merging monthly sketches."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("genre", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("rater_estimate"))
    )


def estimate_genre_overlap(likes: DataFrame, genres: DataFrame) -> DataFrame:
    """Estimate, for each pair of genres, how many users like both and how many like either.

    Each genre's users are aggregated into one Theta sketch, so pairs are generated only from the
    short list of genres.
    """
    genre_sketches = (
        _with_genre(likes.select("user_id", "movie_id"), genres)
        .groupBy("genre")
        .agg(F.theta_sketch_agg("user_id", _LOG2_SKETCH_SIZE).alias("sketch"))
    )
    pairs = (
        genre_sketches.agg(
            F.sort_array(F.collect_list(F.struct("genre", "sketch"))).alias("genres")
        )
        .select("genres", F.posexplode("genres").alias("earlier", "b"))
        .select(F.explode(F.slice("genres", 1, F.col("earlier"))).alias("a"), "b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", _LOG2_SKETCH_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return pairs.select(
        F.col("a.genre").alias("genre_a"),
        F.col("b.genre").alias("genre_b"),
        F.least(intersection_size, union_size).alias("both_estimate"),
        union_size.alias("either_estimate"),
    )


def estimate_activity_percentiles(
    ratings: DataFrame,
    users: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of ratings per user by occupation, with at most 0.01% rank error."""
    activity = users.join(ratings.groupBy("user_id").count(), "user_id", "left")
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = activity.groupBy(F.lower("occupation").alias("occupation")).agg(
        F.lit(list(percentiles)).alias("percentile"),
        F.count("*").alias("user_count"),
        F.percentile_approx(F.zeroifnull("count"), fractions, 10_000).alias(
            "ratings_per_user"
        ),
    )
    percentile_rows = F.inline(F.arrays_zip("percentile", "ratings_per_user"))
    return summaries.select("occupation", "user_count", percentile_rows).select(
        *summaries.columns
    )


def find_heavy_hitter_movies(
    ratings: DataFrame, min_share: float = 0.001, shards: int = 16
) -> DataFrame:
    """Return every movie with more than `min_share` of the rows, and none with under half of that.

    The frequent-items sketches have an error of at most 1/4 of `min_share`, and the threshold is
    3/4 of it. Movies are hash-partitioned across `shards` sketches, which are merged in parallel.
    """
    max_error = min_share / 4
    threshold = min_share * 3 / 4
    # A sketch with m counters has an error of at most 3.5 / m of its row count.
    num_counters = ceil(3.5 / max_error)
    max_candidates = ceil(1 / (threshold - max_error))
    top_movies = F.call_function(
        "approx_top_k", F.col("movie_id"), F.lit(max_candidates), F.lit(num_counters)
    )
    per_shard = ratings.groupBy(F.pmod(F.xxhash64("movie_id"), F.lit(shards))).agg(
        top_movies.alias("leaders"), F.count("*").alias("rows")
    )
    overall = per_shard.agg(
        F.flatten(F.collect_list("leaders")).alias("leaders"),
        F.sum("rows").alias("total_rows"),
    )
    candidates = overall.select(
        F.inline("leaders").alias("movie_id", "row_estimate"), "total_rows"
    )
    return candidates.filter(F.col("row_estimate") >= threshold * F.col("total_rows"))
