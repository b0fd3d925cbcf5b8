"""Movie statistics and rankings. Inputs are valid ratings and cleaned dimensions.

Ratings are aggregated per movie before any join, so popular movies do not cause join skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.stars import (
    MEAN_DECIMALS,
    TOTAL_TYPE,
    mean,
    rounded_mean,
    star_total,
)
from reelmill.operators.ordering import (
    SortOrder,
    add_global_row_number,
    top_k,
    top_k_per_group,
)
from reelmill.schemas import MAX_RATING_VALUE, MIN_RATING_VALUE

MIN_MOVIE_RATINGS = 20
"""Minimum rating count for a movie's mean to be used in genre rankings and recommendations."""

_BUCKETS_PER_STAR = 4096


def compute_rating_statistics(
    ratings: DataFrame, decimals: int = MEAN_DECIMALS
) -> DataFrame:
    """Compute `rating_count`, exact `star_total` and rounded `avg_rating` per rated movie."""
    totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"), star_total().alias("star_total")
    )
    average = rounded_mean(F.col("star_total"), F.col("rating_count"), decimals)
    return totals.withColumn("avg_rating", average)


def movie_averages(
    ratings: DataFrame, movies: DataFrame, decimals: int = MEAN_DECIMALS
) -> DataFrame:
    """Return the title, rounded mean rating and rating count of each rated movie in `movies`."""
    movie_stats = compute_rating_statistics(ratings, decimals).join(movies, "movie_id")
    return movie_stats.select("movie_id", "title", "avg_rating", "rating_count")


def find_stale_statistics(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return the movies in `fresh` whose `stored` count or mean is `missing` or has `changed`."""

    def select_prefixed_stats(df: DataFrame, prefix: str) -> DataFrame:
        stats = df.select("movie_id", "rating_count", "avg_rating")
        return stats.toDF("movie_id", f"{prefix}_count", f"{prefix}_avg")

    has_changed = (F.col("stored_count") != F.col("fresh_count")) | (
        F.col("stored_avg") != F.col("fresh_avg")
    )
    status = F.when(F.isnull("stored_count"), "missing").when(has_changed, "changed")
    joined = select_prefixed_stats(stored, "stored").join(
        select_prefixed_stats(fresh, "fresh"), "movie_id", "right"
    )
    compared = joined.select("movie_id", status.alias("status"), *joined.columns[1:])
    return compared.filter(F.isnotnull("status"))


def movie_ranking_order() -> SortOrder:
    """Return the sort order: rounded mean and rating count descending, then title and id."""
    return [F.desc("avg_rating"), F.desc("rating_count"), "title", "movie_id"]


def get_top_movies(averages: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rows of `movie_averages` output, with no minimum rating count."""
    return top_k(averages, movie_ranking_order(), k)


def rank_movies(averages: DataFrame) -> DataFrame:
    """Add a global `rank` to `movie_averages` output, using `movie_ranking_order`."""
    return add_global_row_number(averages, movie_ranking_order(), "rank").select(
        "rank", *averages.columns
    )


def rank_movies_per_genre(
    averages: DataFrame,
    genres: DataFrame,
    k: int = 10,
    min_ratings: int = MIN_MOVIE_RATINGS,
) -> DataFrame:
    """Return the top `k` movies per genre. A movie is ranked in each of its genres."""
    eligible = averages.filter(F.col("rating_count") >= min_ratings).join(
        genres.select("movie_id", "genre"), "movie_id"
    )
    ranked = top_k_per_group(eligible, "genre", movie_ranking_order(), k)
    return ranked.select("genre", "rank", *averages.columns)


def rank_movies_by_bayesian_average(
    ratings: DataFrame, movies: DataFrame, k: int = 100, prior_ratings: int = 25
) -> DataFrame:
    """Return the top `k` movies, each smoothed with `prior_ratings` ratings at the global mean."""
    total = F.col("star_total")
    count = F.col("rating_count")
    movie_stats = compute_rating_statistics(ratings).join(movies, "movie_id")
    prior_total = movie_stats.agg(
        mean(F.sum(total).cast("double") * prior_ratings, F.sum(count)).cast(TOTAL_TYPE)
    ).scalar()
    scored = movie_stats.select(
        "movie_id",
        "title",
        rounded_mean(total + prior_total, count + prior_ratings).alias("score"),
        mean(total, count).alias("avg_rating"),
        count,
    )
    return top_k(scored, [F.desc("score"), F.desc("rating_count"), "movie_id"], k)


def _value_counts(ratings: DataFrame) -> DataFrame:
    """Compute the `count` and cumulative count (`up_to`) per movie and rating value.

    Each row also has the movie's `total` count and `mean`. Ratings may be any fraction, so one
    movie can have millions of distinct values. The cumulative count is therefore computed in two
    stages: across narrow rating buckets first, and then within each bucket.
    """
    rating, count = F.col("rating"), F.col("count")
    bucket_key = ["movie_id", "band"]
    value_counts = ratings.groupBy("movie_id", "rating").count()
    value_counts = value_counts.withColumn("band", F.floor(rating * _BUCKETS_PER_STAR))

    movie_window = Window.partitionBy("movie_id")
    buckets = value_counts.groupBy(*bucket_key).agg(
        F.sum(count).alias("n"), F.sum(rating * count).alias("stars")
    )
    buckets = buckets.select(
        *bucket_key,
        (F.sum("n").over(movie_window.orderBy("band")) - F.col("n")).alias(
            "below_band"
        ),
        F.sum("n").over(movie_window).alias("total"),
        (F.sum("stars").over(movie_window) / F.sum("n").over(movie_window)).alias(
            "mean"
        ),
    )
    bucket_running_count = F.sum(count).over(
        Window.partitionBy(*bucket_key).orderBy("rating")
    )
    return value_counts.join(buckets, bucket_key).withColumn(
        "up_to", F.col("below_band") + bucket_running_count
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating histogram, exact median and sample standard deviation.

    All three are derived from value counts, without collecting the ratings into a list.
    """
    rating = F.col("rating")
    count = F.col("count")
    total = F.col("total")
    value_counts = _value_counts(ratings)
    is_median_value = (2 * F.col("up_to") >= total) & (
        2 * (F.col("up_to") - count) <= total
    )
    sum_squared_deviations = F.sum(count * (rating - F.col("mean")) ** 2)
    return value_counts.groupBy("movie_id").agg(
        F.sum(count).alias("rating_count"),
        *(
            F.sum(F.when(F.floor(rating) == stars, count).otherwise(0)).alias(
                f"stars_{stars}"
            )
            for stars in range(int(MIN_RATING_VALUE), int(MAX_RATING_VALUE) + 1)
        ),
        F.avg(F.when(is_median_value, rating)).alias("median_rating"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.sum(count) - 1)).alias(
            "stddev_rating"
        ),
    )
