"""Replay historical data through a streaming job, for backfills or testing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill import filesystem
from reelmill.streaming.job import StreamJob

DEFAULT_DELIVERY_COUNT = 3

_DELIVERY_PREFIX = "until_"


def _arrival_as_integer(history_df: DataFrame, arrival_col: str) -> Column:
    return (
        F.unix_date(arrival_col)
        if dict(history_df.dtypes)[arrival_col] == "date"
        else F.col(arrival_col)
    )


def split_into_deliveries(
    history_df: DataFrame, arrival_col: str, count: int = DEFAULT_DELIVERY_COUNT
) -> dict[int, DataFrame]:
    """Split `history_df` into up to `count` consecutive ranges of a non-null date or integer column.

    Each range is keyed by its inclusive upper bound, with dates given as days since the Unix epoch.
    """
    arrival = _arrival_as_integer(history_df, arrival_col)
    first, last = history_df.agg(F.min(arrival), F.max(arrival)).first()
    if first is None:
        return {}
    ends = sorted({first + (last - first) * i // count for i in range(1, count + 1)})
    starts = [first, *(end + 1 for end in ends[:-1])]
    ranges = zip(starts, ends, strict=True)
    return {
        end: history_df.filter(arrival.between(start, end)) for start, end in ranges
    }


def replay(
    job: StreamJob,
    history_df: DataFrame,
    arrival_col: str,
    count: int = DEFAULT_DELIVERY_COUNT,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay `history_df` through the job in `arrival_col` order and return the job's result.

    The stream stops after each delivery and restarts from its checkpoint for the next. Deliveries
    are atomic and named by their upper bound, so a later replay delivers only newer rows.
    `state_partitions` is fixed on the first replay and defaults to the shuffle partition count.
    """
    spark = job.spark
    inbox_path = f"{job.folder}/inbox"

    def process_available_batches() -> None:
        job.start(inbox_path, state_partitions=state_partitions).awaitTermination()

    if delivered_paths := filesystem.glob(spark, f"{inbox_path}/{_DELIVERY_PREFIX}*"):
        process_available_batches()
        high_water_mark = max(
            int(path.rpartition(_DELIVERY_PREFIX)[2]) for path in delivered_paths
        )
        history_df = history_df.filter(
            _arrival_as_integer(history_df, arrival_col) > high_water_mark
        )
    for upper_bound, delivery_df in split_into_deliveries(
        history_df, arrival_col, count
    ).items():
        job.inbox_format.deliver(
            delivery_df, inbox_path, name=f"{_DELIVERY_PREFIX}{upper_bound}"
        )
        process_available_batches()
    return job.read()
