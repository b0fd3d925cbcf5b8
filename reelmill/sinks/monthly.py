"""Deduplicated rating tables, partitioned by the month of `ts`.

A redelivered rating has the same `ts`, so incoming rows are deduplicated only against their own
month partitions. The tables are append-only, and partitions with no new rows are not modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import filesystem
from reelmill.functions.dates import (
    UNDATED,
    is_dated,
    month_label,
    month_number,
    month_or_undated,
)
from reelmill.operators.cleaning import valid_ratings
from reelmill.operators.joins import fits_broadcast, bloom_prefilter
from reelmill.schemas import RATING, ColumnTypes, to_ddl
from reelmill.sinks.batches import BatchStore


def get_month_partitions(ratings: DataFrame) -> list[str]:
    """Return the distinct month partitions of `ratings`. The 1970-2099 range bounds the list size."""
    ts = F.col("ts")
    month_numbers = ratings.select(
        F.when(is_dated(ts), month_number(ts)).alias("number")
    ).distinct()
    months = month_numbers.select(
        F.coalesce(month_label(F.col("number")), F.lit(UNDATED))
    )
    return [month for (month,) in months.collect()]


def _prepare_new_ratings(
    ratings: DataFrame, existing_df: DataFrame, months: list[str]
) -> DataFrame:
    """Drop already stored rows from the deduplicated `ratings` and rebalance the rest by month."""
    candidates_df = existing_df.filter(F.col("month").isin(months))
    if not fits_broadcast(candidates_df):
        # A few late ratings can span most months. Prefilter to avoid shuffling the full history.
        existing_months = [
            month for (month,) in candidates_df.select("month").distinct().collect()
        ]
        late_ratings = ratings.filter(
            month_or_undated(F.col("ts")).isin(existing_months)
        )
        candidates_df = bloom_prefilter(candidates_df, late_ratings, list(RATING))
    new_ratings = ratings.join(candidates_df, list(RATING), "left_anti")
    # Unlike repartitioning by month, rebalancing splits a large month over many tasks.
    return new_ratings.withColumn("month", month_or_undated(F.col("ts"))).hint(
        "rebalance", "month"
    )


class MonthlyPartitionedTable:
    """A plain Parquet table of valid ratings, partitioned as `<path>/month=YYYY-MM`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        filesystem.make_folder(spark, path)

    def read(self) -> DataFrame:
        """Read the stored ratings, including the `month` partition column."""
        return self._spark.read.schema(to_ddl({**RATING, "month": "string"})).parquet(
            self._path
        )

    def merge(self, raw_ratings: DataFrame) -> None:
        """Append the valid ratings that are not yet stored. Safe to retry after a failure."""
        new_ratings = _prepare_new_ratings(
            valid_ratings(raw_ratings), self.read(), get_month_partitions(raw_ratings)
        )
        new_ratings.write.mode("append").partitionBy("month").parquet(self._path)


class RatingLedger:
    """A month-partitioned rating store that tracks which batch first ingested each rating."""

    def __init__(self, spark: SparkSession, path: str, columns: ColumnTypes = RATING):
        self._batches = BatchStore(
            spark, path, {**columns, "month": "string"}, ["month"]
        )

    def read(self) -> DataFrame:
        """Read all stored ratings."""
        return self._batches.read().drop("month")

    def append(self, batch_id: int, ratings: DataFrame, months: list[str]) -> DataFrame:
        """Append and return the new rows in `ratings`, which must already be deduplicated.

        `months` must cover all the ratings; calling `get_month_partitions` on the raw rows is the
        cheapest way to compute it. Replaying a batch writes nothing and returns its original rows.
        """
        self._batches.write(
            batch_id, _prepare_new_ratings(ratings, self._batches.read(), months)
        )
        return self._batches.read([batch_id]).drop("month")
