"""Streaming ingestion of rating text files into a validated, deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.joins import with_row_id
from reelmill.operators.parsing import parse_with_diagnostics
from reelmill.operators.quality import with_rejection_reason
from reelmill.schemas import RATING, RATING_LINE
from reelmill.sinks.batches import BatchStore
from reelmill.sinks.monthly import RatingLedger, get_month_partitions
from reelmill.sources.inbox import RATING_TEXT_FILES
from reelmill.streaming.job import StreamJob
from reelmill.workspace import stored_briefly


class RatingIngest(StreamJob):
    """Appends new valid ratings and quarantines malformed, invalid and orphan lines unchanged.

    Ratings are deduplicated against the target table, so the stream is stateless. An orphan
    rating is accepted if it is resent after its user has been added.
    """

    name = "ingest"
    inbox_format = RATING_TEXT_FILES

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        users: DataFrame,
        movies: DataFrame,
    ):
        super().__init__(spark, location)
        self._users, self._movies = users, movies
        self._ratings = RatingLedger(spark, f"{self.folder}/ratings")
        self.quarantine = BatchStore(
            spark, f"{self.folder}/quarantine", {"line": "string", "reason": "string"}
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse each line, recording any parse error in the `malformed` column."""
        parsed_df = parse_with_diagnostics(stream_df, RATING_LINE)
        return parsed_df.select("line", *RATING, F.col("reason").alias("malformed"))

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Quarantine the batch's rejected lines and append its valid ratings to the table."""
        reason = F.coalesce("malformed", "reason")
        validated_df = with_rejection_reason(
            with_row_id(batch_df), self._users, self._movies
        ).select(
            *RATING,
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("line")).alias("line"),
        )
        with stored_briefly(self.spark, validated_df) as staged_df:
            self.quarantine.write(batch_id, staged_df.filter(F.isnotnull("reason")))
            accepted_df = staged_df.filter(F.isnull("reason")).select(*RATING)
            self._ratings.append(
                batch_id, accepted_df.distinct(), get_month_partitions(accepted_df)
            )

    def read(self) -> DataFrame:
        """Return all accepted ratings."""
        return self._ratings.read()
