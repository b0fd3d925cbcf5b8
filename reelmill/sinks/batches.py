"""Write-once Parquet directories keyed by batch id, used for all idempotent writes."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmill import filesystem
from reelmill.operators.frames import empty
from reelmill.schemas import ColumnTypes, to_ddl

BATCH_COL = "batch"
_STARTED_BATCH_PATTERN = re.compile(r".*/batch=(?P<number>-?\d+)")
_COMMITTED_BATCH_PATTERN = re.compile(
    r"(?P<folder>.*/batch=(?P<number>-?\d+)/attempt=\w+)/_SUCCESS"
)


@dataclass(frozen=True)
class BatchStore:
    """Single-writer store of Parquet batches under `<path>/batch=<batch_id>/attempt=<attempt_id>`.

    A batch is committed once Spark writes its `_SUCCESS` marker. Failed attempts are never read
    and each retry uses a new directory, so the store needs no renames or deletes and works on
    object storage.
    """

    spark: SparkSession
    path: str
    columns: ColumnTypes
    partition_by: Sequence[str] = ()

    def finished(
        self, *, since: int | None = None, before: int | None = None
    ) -> dict[int, str]:
        """Map committed batch ids to their directories, optionally limited to `[since, before)`.

        Batches older than `since` are not opened, so a long history costs one directory listing.
        """
        candidate_ids = (
            ["*"] if since is None else [n for n in self._begun(before) if n >= since]
        )
        committed = (
            batch
            for batch_id in candidate_ids
            for batch in self._matching(batch_id).items()
        )
        return {
            n: batch_dir for n, batch_dir in committed if before is None or n < before
        }

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(self._matching(batch_id))

    def last(self, before: int | None = None) -> int | None:
        """Return the latest committed batch id (less than `before`, if given), or None."""
        return next(filter(self.has, reversed(self._begun(before))), None)

    def folder(self, batch_id: int) -> str:
        """Return the directory of a committed batch."""
        return self._matching(batch_id)[batch_id]

    def _begun(self, before: int | None) -> list[int]:
        batch_dirs = filesystem.glob(self.spark, f"{self.path}/batch=*")
        batch_ids = (
            int(match["number"])
            for match in map(_STARTED_BATCH_PATTERN.fullmatch, batch_dirs)
            if match
        )
        return sorted(n for n in batch_ids if before is None or n < before)

    def _matching(self, batch_id: int | str) -> dict[int, str]:
        markers = filesystem.glob(
            self.spark, f"{self.path}/batch={batch_id}/attempt=*/_SUCCESS"
        )
        matches = filter(None, map(_COMMITTED_BATCH_PATTERN.fullmatch, markers))
        return {int(match["number"]): match["folder"] for match in matches}

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write `df` as batch `batch_id` unless that batch is already committed."""
        if self.has(batch_id):
            return
        writer = df.select(*self.columns).write.partitionBy(*self.partition_by)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/batch={batch_id}/attempt={uuid4().hex[:12]}")

    def read(
        self, batch_ids: Iterable[int] | None = None, *, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, or all committed batches. `numbered` adds the `batch` column."""
        if batch_ids is None:
            batch_dirs = list(self.finished().values())
        else:
            batch_dirs = [self.folder(batch_id) for batch_id in batch_ids]
        schema = {**self.columns, BATCH_COL: "bigint", "attempt": "string"}
        if batch_dirs:
            reader = self.spark.read.schema(to_ddl(schema)).option(
                "basePath", self.path
            )
            df = reader.parquet(*batch_dirs)
        else:
            df = empty(self.spark, schema)
        return df.select(*self.columns, *([BATCH_COL] if numbered else []))
