"""Merge-on-read keyed tables for frequent small writes. Each batch stores only changed rows."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.frames import union_all
from reelmill.operators.joins import null_safe_join_condition, anti_join
from reelmill.operators.ordering import latest_per_key
from reelmill.session import estimate_size_in_bytes
from reelmill.sinks.batches import BATCH_COL, BatchStore
from reelmill.sinks.buckets import BucketedVersions
from reelmill.sinks.spec import TableSpec

_IS_DELETED_COL = "is_deleted"


class ChangelogTable:
    """A table whose current state is the latest change for each key.

    Writes are idempotent per batch ID, so micro-batches can be replayed safely.
    Changes are compacted into a snapshot every `snapshot_every` batches, or sooner if they are
    large. Changes and snapshots are bucketed by the first key column, so a lookup reads only the
    buckets for its keys and compaction rewrites only the buckets that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        spec: TableSpec,
        snapshot_every: int = 20,
    ):
        self.spec = spec
        self._snapshot_every = snapshot_every
        columns = spec.columns | {_IS_DELETED_COL: "boolean"}
        self._stored = replace(spec, columns=columns)
        self._changes = BatchStore(spark, f"{base_path}/{spec.name}/changes", columns)
        self._snapshots = BucketedVersions(
            spark,
            f"{base_path}/{spec.name}/snapshots",
            columns,
            spec.key[0],
            spec.bucketing,
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been written."""
        return self._changes.has(batch_id)

    def last(self) -> int | None:
        """Return the ID of the last batch written, if any."""
        return self._changes.last()

    def write(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Write one batch of changes. Keys must be unique across `upserts` and `deletes`."""
        changes = [
            upserts.select(*self.spec.columns, F.lit(False).alias(_IS_DELETED_COL))
        ]
        if deletes is not None:
            changes.append(
                deletes.select(*self.spec.key, F.lit(True).alias(_IS_DELETED_COL))
            )
        bucket_spec = self._snapshots.buckets()
        bucket_spec.write(
            self._changes, batch_id, self._stored.conform(union_all(changes))
        )

        _, pending_batch_ids = self._parts(before=None)
        pending_df = self._changes.read(pending_batch_ids, numbered=True)
        exceeds_target_size = (
            estimate_size_in_bytes(pending_df)
            > bucket_spec.count * self.spec.bucketing.target_bytes
        )
        if exceeds_target_size or len(pending_batch_ids) >= self._snapshot_every:
            # Keep tombstones until their bucket's next compaction so the bucket is never empty.
            latest_df = latest_per_key(pending_df, self.spec.key, by=[BATCH_COL]).drop(
                BATCH_COL
            )

            def merge_changes(snapshot_df: DataFrame) -> DataFrame:
                unchanged_df = anti_join(
                    snapshot_df.filter(~F.col(_IS_DELETED_COL)),
                    pending_df,
                    self.spec.key,
                )
                return unchanged_df.unionByName(latest_df)

            self._snapshots.rewrite(max(pending_batch_ids), pending_df, merge_changes)

    def read(
        self,
        *,
        before: int | None = None,
        only: DataFrame | None = None,
        provided: Column | None = None,
    ) -> DataFrame:
        """Read the current table state, or the state prior to batch `before`.

        `only` filters rows with a semi join before changes are resolved. It must contain the first
        key column and may contain other columns. `provided` is an additional join condition that
        must be monotonic: once true for a row, it must be true for all later versions of that row.
        """
        snapshot_version, pending_batch_ids = self._parts(before)
        bucket_spec = self._snapshots.buckets(before)
        bucket_ids = None
        if only is not None:
            bucket_by = self.spec.key[0]
            bucket_ids = bucket_spec.touched_by(
                only.select(F.col(bucket_by).cast(self.spec.columns[bucket_by]))
            )
        history_df = bucket_spec.read(self._changes, pending_batch_ids, bucket_ids)
        if snapshot_version is not None:
            snapshot_df = self._snapshots.read(bucket_ids, before).withColumn(
                BATCH_COL, F.lit(snapshot_version)
            )
            history_df = history_df.unionByName(snapshot_df)
        if only is not None:
            join_conditions = null_safe_join_condition(
                history_df, only, [c for c in self.spec.key if c in only.columns]
            )
            if provided is not None:
                join_conditions.append(F.col(_IS_DELETED_COL) | provided)
            history_df = history_df.join(only, join_conditions, "left_semi")
        if len(pending_batch_ids) + (snapshot_version is not None) > 1:
            history_df = latest_per_key(history_df, self.spec.key, by=[BATCH_COL])
        return history_df.filter(~F.col(_IS_DELETED_COL)).select(*self.spec.columns)

    def upserted_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a batch."""
        return (
            self._changes.read([batch_id])
            .filter(~F.col(_IS_DELETED_COL))
            .drop(_IS_DELETED_COL)
        )

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the keys upserted or deleted by a batch."""
        return self._changes.read([batch_id]).select(*self.spec.key)

    def superseded_folders(self) -> list[str]:
        """Return the paths that are safe to delete, even if the last batch is replayed."""
        last_batch_id = self.last() or 0
        snapshot_version = self._snapshots.latest(before=last_batch_id)
        if snapshot_version is None:
            return []
        compacted_paths = self._changes.finished(before=snapshot_version + 1)
        return [
            *compacted_paths.values(),
            *self._snapshots.superseded_folders(before=last_batch_id),
        ]

    def _parts(self, before: int | None) -> tuple[int | None, list[int]]:
        """Return the latest usable snapshot version, if any, and the IDs of later batches."""
        snapshot_version = self._snapshots.latest(before)
        start_batch_id = None if snapshot_version is None else snapshot_version + 1
        return snapshot_version, sorted(
            self._changes.finished(since=start_batch_id, before=before)
        )
