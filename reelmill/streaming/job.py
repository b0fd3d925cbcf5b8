"""Base classes for streaming jobs with a file source, a checkpoint and a micro-batch handler.

After a failure Spark may reprocess a micro-batch with the same batch ID and the same rows.
Writes are idempotent by batch ID, so every batch takes effect exactly once.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.cleaning import filter_valid_ratings
from reelmill.schemas import RATING
from reelmill.session import settings
from reelmill.sinks.changes import ChangelogTable
from reelmill.sinks.spec import TableSpec
from reelmill.sources.inbox import RATING_FILES, InboxFormat
from reelmill.workspace import make_scratch_path, scratch_scope, stored_briefly

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Maintains tables in `<location>/<name>`, resuming from any existing state there.

    Each job type has its own `name`, so different jobs never share a checkpoint. Without a
    location, the tables go to scratch storage that lasts for the lifetime of the application.
    """

    name: str
    inbox_format: InboxFormat

    def __init__(self, spark: SparkSession, location: str | None):
        self.spark = spark
        self.folder = f"{location or make_scratch_path(spark, 'stream')}/{self.name}"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the job's streaming transformations, which run in update output mode."""

    @abstractmethod
    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Update the tables with one micro-batch of the output of `prepare`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(
        self,
        inbox_path: str,
        *,
        interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the files in `inbox_path`.

        Without a trigger `interval`, such as "5 minutes", it processes available data and stops.
        `state_partitions` is fixed on the first start and defaults to the shuffle partition count.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so stateful operators run exactly once. Reading it back through
            # the caller's session restores adaptive execution, which stateful queries disable.
            with scratch_scope(), stored_briefly(self.spark, batch_df) as staged_df:
                self.apply(batch_id, staged_df)

        stream_df = self.prepare(
            self.inbox_format.stream(self.spark, inbox_path, files_per_batch)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with settings(self.spark, _ROCKSDB_STATE_STORE_CONF | partition_conf):
            return writer.start()

    def _table(self, spec: TableSpec) -> ChangelogTable:
        return ChangelogTable(self.spark, self.folder, spec)


class DeduplicatedRatingsJob(StreamJob):
    """A job that receives each valid rating once, with the `load_date` of its first arrival."""

    inbox_format = RATING_FILES

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate valid ratings, emitting each only in the first batch that contains it.

        There is no watermark, because a duplicate may arrive arbitrarily late. The state is one
        small entry per rating, partitioned evenly by the four rating columns and kept on disk.

        This uses an aggregation because `dropDuplicates` would keep an arbitrary `load_date`
        instead of the earliest and would shuffle all duplicates of a row to one task.
        """
        in_one_batch_only = F.min("batch_time") == F.max("batch_time")
        return (
            filter_valid_ratings(stream_df)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*RATING)
            .agg(
                F.min("load_date").alias("load_date"), in_one_batch_only.alias("is_new")
            )
            .filter("is_new")
            .drop("is_new")
        )
