"""Event-time rating activity: daily metrics and user sessions.

Neither job uses a watermark. A watermark would drop late ratings, and what counts as late would
depend on micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.functions.dates import utc_date
from reelmill.functions.stars import mean
from reelmill.operators.cleaning import filter_dated_ratings
from reelmill.operators.frames import union_all
from reelmill.schemas import LOADED_RATING
from reelmill.sinks.batches import BatchStore
from reelmill.sinks.spec import TableSpec
from reelmill.streaming.job import DeduplicatedRatingsJob
from reelmill.workspace import stored_briefly

_METRIC_COLUMNS = {"rating_count": "bigint", "avg_rating": "double", "stars": "double"}
DAILY_RATINGS = TableSpec(
    "daily_ratings",
    {"day": "date", **_METRIC_COLUMNS, "late_count": "bigint"},
    key=("day",),
)
SESSIONS = TableSpec(
    "rating_sessions",
    {"user_id": "bigint", "start_ts": "bigint", "end_ts": "bigint", **_METRIC_COLUMNS},
    key=("user_id", "start_ts"),
)


def _metric_aggs() -> list[Column]:
    rating_count = F.sum("rating_count")
    rating_sum = F.sum("stars")
    avg_rating = mean(rating_sum, rating_count)
    return [
        rating_count.alias("rating_count"),
        avg_rating.alias("avg_rating"),
        rating_sum.alias("stars"),
    ]


class DailyRatings(DeduplicatedRatingsJob):
    """Daily rating count and mean, excluding ratings more than `allowed_lateness_days` late."""

    name = "days"

    def __init__(
        self, spark: SparkSession, location: str | None, allowed_lateness_days: int = 7
    ):
        super().__init__(spark, location)
        self._open_days = allowed_lateness_days
        self._days = self._table(DAILY_RATINGS)
        self.late_ratings = BatchStore(
            spark, f"{self.folder}/late_ratings", LOADED_RATING
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write late ratings to `late_ratings` and update the aggregates of the affected days."""
        ratings = filter_dated_ratings(batch_df).withColumn(
            "day", utc_date(F.col("ts"))
        )
        is_late = F.datediff("load_date", "day") > self._open_days
        self.late_ratings.write(batch_id, ratings.filter(is_late))

        increments_df = ratings.select(
            "day",
            (~is_late).cast("bigint").alias("rating_count"),
            F.when(~is_late, F.col("rating")).alias("stars"),
            is_late.cast("bigint").alias("late_count"),
        )
        existing_df = self._days.read(
            before=batch_id, only=ratings.select("day").distinct()
        )
        aggs = [*_metric_aggs(), F.sum("late_count").alias("late_count")]
        self._days.write(
            batch_id, union_all([existing_df, increments_df]).groupBy("day").agg(*aggs)
        )

    def read(self) -> DataFrame:
        """Return each day's count and mean of on-time ratings, and its count of late ratings."""
        return self._days.read().drop("stars")


class RatingSessions(DeduplicatedRatingsJob):
    """Sessionize each user's ratings, splitting on inactivity longer than `gap_seconds`."""

    name = "sessions"

    def __init__(
        self, spark: SparkSession, location: str | None, gap_seconds: int = 1800
    ):
        super().__init__(spark, location)
        self._gap = gap_seconds
        self._sessions = self._table(SESSIONS)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge the batch with existing sessions within the gap, and delete superseded sessions."""
        ratings = filter_dated_ratings(batch_df)
        existing_sessions = self._sessions.read(
            before=batch_id,
            only=ratings.groupBy("user_id").agg(F.min("ts").alias("earliest")),
            provided=F.col("end_ts") + self._gap >= F.col("earliest"),
        )
        intervals = union_all(
            [existing_sessions.withColumn("is_new", F.lit(False)), self._spans(ratings)]
        )
        with stored_briefly(
            self.spark, self._with_session_start(intervals)
        ) as sessionized_df:
            upserts = (
                sessionized_df.groupBy(
                    "user_id", F.col("session_start").alias("start_ts")
                )
                .agg(
                    F.max("end_ts").alias("end_ts"),
                    *_metric_aggs(),
                    F.bool_or("is_new").alias("has_new"),
                )
                .filter("has_new")
            )
            superseded_sessions = sessionized_df.filter(
                ~F.col("is_new") & (F.col("start_ts") > F.col("session_start"))
            )
            self._sessions.write(batch_id, upserts, deletes=superseded_sessions)

    def _spans(self, ratings: DataFrame) -> DataFrame:
        """Pre-aggregate ratings per user into tumbling windows as long as the session gap.

        No session boundary can fall within a window. This bounds the rows per user by the time
        range, regardless of rating volume.
        """
        grouped_ratings = ratings.groupBy(
            "user_id", F.floor(F.col("ts") / self._gap).alias("slot")
        )
        return grouped_ratings.agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("rating_count"),
            F.sum("rating").alias("stars"),
            F.lit(True).alias("is_new"),
        ).drop("slot")

    def _with_session_start(self, intervals: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
        prev_max_end_ts = F.max("end_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = prev_max_end_ts.isNull() | (
            F.col("start_ts") - prev_max_end_ts > self._gap
        )
        flagged_df = intervals.withColumn(
            "opens_at", F.when(is_session_start, F.col("start_ts"))
        )
        return flagged_df.withColumn(
            "session_start", F.max("opens_at").over(user_window)
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those that a later rating may still extend."""
        return self._sessions.read().drop("stars")
