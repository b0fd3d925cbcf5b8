"""Rating time series. Inputs are timestamped ratings; days and months derive from `ts` in UTC.

Ratings are pre-aggregated by day or month, so window sizes are bounded by the number of periods.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmill.functions.dates import day_number, month_label, month_number
from reelmill.functions.stars import mean
from reelmill.operators.genres import explode_genres, with_genres


def _count_and_sum_aggs() -> list[Column]:
    return [F.count("*").alias("rating_count"), F.sum("rating").alias("stars")]


def _mean_from_totals() -> Column:
    return mean(F.col("stars"), F.col("rating_count"))


def _mean_over_window(window: WindowSpec) -> Column:
    return mean(F.sum("stars").over(window), F.sum("rating_count").over(window))


def _aggregate_by_movie_and_day(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    day = day_number(F.col("ts")).alias("day_number")
    return ratings.groupBy("movie_id", day).agg(*_count_and_sum_aggs(), *extra_aggs)


def compute_cumulative_averages(ratings: DataFrame) -> DataFrame:
    """Compute each movie's cumulative rating count and mean at the end of each day it was rated."""
    cumulative_window = Window.partitionBy("movie_id").orderBy("day_number")
    return _aggregate_by_movie_and_day(ratings).select(
        "movie_id",
        F.date_from_unix_date("day_number").alias("day"),
        F.col("rating_count").alias("day_count"),
        F.sum("rating_count").over(cumulative_window).alias("total_count"),
        _mean_over_window(cumulative_window).alias("running_avg"),
    )


def detect_rating_bursts(
    ratings: DataFrame, min_raters: int = 15, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Return the days when a movie's rater count exceeds `factor` times its trailing daily mean."""
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    rater_count = F.col("rater_count")
    daily_stats = _aggregate_by_movie_and_day(
        ratings, F.count_distinct("user_id").alias("rater_count")
    ).select(
        "movie_id",
        F.date_from_unix_date("day_number").alias("day"),
        rater_count,
        F.coalesce(F.sum(rater_count).over(lookback_window), F.lit(0)).alias(
            "prior_raters"
        ),
        _mean_from_totals().alias("day_avg"),
        _mean_over_window(lookback_window).alias("prior_avg"),
    )
    is_burst = rater_count * lookback_days > F.col("prior_raters") * factor
    return daily_stats.filter((rater_count >= min_raters) & is_burst)


def compute_genre_trend(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute each genre's monthly count, share, mean, count change and 3-month rolling mean."""
    count = F.col("rating_count")
    month = month_number(F.col("ts")).alias("month_number")
    movie_months = ratings.groupBy("movie_id", month).agg(*_count_and_sum_aggs())
    genre_months = (
        explode_genres(with_genres(movie_months, genres))
        .groupBy("genre", "month_number")
        .agg(
            F.sum(count).alias("rating_count"),
            F.sum("stars").alias("stars"),
            F.sum(F.when(F.col("is_first"), count)).alias("first_count"),
        )
        .withColumn(
            "month_total", F.sum("first_count").over(Window.partitionBy("month_number"))
        )
        .filter(F.isnotnull("genre"))
    )
    genre_window = Window.partitionBy("genre").orderBy("month_number")
    previous_count = F.coalesce(
        F.sum(count).over(genre_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return genre_months.select(
        "genre",
        month_label(F.col("month_number")).alias("month"),
        count,
        _mean_from_totals().alias("avg_rating"),
        (count / F.col("month_total")).alias("share"),
        (count - previous_count).alias("count_change"),
        _mean_over_window(genre_window.rangeBetween(-2, 0)).alias("avg_3_months"),
    )


def retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating.

    Duplicate rows do not affect the result, so the input need not be deduplicated.
    """
    user_months = (
        ratings.groupBy("user_id")
        .agg(F.collect_set(month_number(F.col("ts"))).alias("months"))
        .select(
            F.array_min("months").alias("first"), F.explode("months").alias("month")
        )
    )
    cohort_counts = user_months.groupBy("first", "month").agg(
        F.count("*").alias("returning_users")
    )
    cohort_size = F.max("returning_users").over(Window.partitionBy("first"))
    return cohort_counts.select(
        month_label(F.col("first")).alias("first_month"),
        (F.col("month") - F.col("first")).alias("months_later"),
        "returning_users",
        cohort_size.alias("cohort_size"),
        (F.col("returning_users") / cohort_size).alias("retention"),
    )
