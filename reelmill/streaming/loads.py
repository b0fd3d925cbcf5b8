"""Average movie ratings updated incrementally by scheduled batch loads instead of a stream."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.cleaning import filter_valid_ratings
from reelmill.schemas import LOADED_RATING, RATING
from reelmill.sinks.monthly import RatingLedger, get_month_partitions
from reelmill.sinks.results import AVERAGE_MOVIE_RATINGS
from reelmill.sinks.spec import TableSpec
from reelmill.streaming.movies import MovieAverages
from reelmill.workspace import make_scratch_path

log = logging.getLogger(__name__)

_DATED_AVERAGES = TableSpec(
    "averages", AVERAGE_MOVIE_RATINGS.columns | {"last_changed": "date"}
)


def iter_quarterly_loads(ratings: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield (load ID, ratings) per `load_date` quarter, oldest first. Q1 2023 has ID 20231."""
    quarters = ratings.select(F.trunc("load_date", "quarter")).distinct().collect()
    for (start,) in sorted(quarters):
        in_quarter = F.col("load_date").between(
            start, F.add_months(F.lit(start), 3) - 1
        )
        yield start.year * 10 + start.month // 3 + 1, ratings.filter(in_quarter)


class IncrementalAverages:
    """Applies loads of raw ratings to the stored movie averages, in ascending load ID order.

    Each load is deduplicated against the ledger, and the new ratings are then added to the
    totals. Writing the totals commits the load. If a run fails between the two steps, the
    ledger returns the same new ratings on retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        users: DataFrame,
        movies: DataFrame,
    ):
        folder = f"{location or make_scratch_path(spark, 'store')}/loads"
        self._averages = MovieAverages(spark, folder, users, movies)
        self._ledger = RatingLedger(spark, f"{folder}/ledger", LOADED_RATING)

    def apply(self, load_id: int, ratings: DataFrame) -> None:
        """Apply one load, skipping it if it is already committed."""
        if self._averages.totals.has(load_id):
            log.info("load %d is already finished", load_id)
            return
        last_load_id = self._averages.totals.last()
        if last_load_id is not None and load_id < last_load_id:
            raise ValueError(f"Load {load_id} is older than load {last_load_id}.")
        earliest_load_date = F.min("load_date").alias("load_date")
        deduplicated_df = (
            filter_valid_ratings(ratings).groupBy(*RATING).agg(earliest_load_date)
        )
        self._averages.apply(
            load_id,
            self._ledger.append(
                load_id, deduplicated_df, get_month_partitions(ratings)
            ),
        )

    def read(self) -> DataFrame:
        """Return each rated movie's title, average rating, rating count and last change date."""
        return _DATED_AVERAGES.conform(self._averages.totals.read())
