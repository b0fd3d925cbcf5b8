"""Versioned, hash-bucketed table storage that keeps small updates cheap.

A version is either full or partial, containing only the buckets it rewrote. The current table state
is the latest copy of each bucket since the last full version. All data is plain partitioned Parquet.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import filesystem
from reelmill.operators.frames import empty
from reelmill.schemas import ColumnTypes, to_ddl
from reelmill.session import estimate_size_in_bytes
from reelmill.sinks.batches import BatchStore

MAX_BUCKETS = 1 << 14

_BUCKET_COL = "key_bucket"
_SINGLE_BUCKET_ID = 1


@dataclass(frozen=True)
class BucketingPolicy:
    """Minimum bucket count (`fewest`) and bucket size that triggers rebucketing (`target_bytes`)."""

    fewest: int = 1
    target_bytes: int = 128 << 20

    def count_for(self, size_bytes: float) -> int:
        """Return a power-of-two bucket count for a table of `size_bytes`."""
        required_buckets = min(
            max(self.fewest, ceil(size_bytes / self.target_bytes)), MAX_BUCKETS
        )
        return 1 << (required_buckets - 1).bit_length()


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning on `column` into `count` buckets.

    Bucket IDs start at `count`, so the bucket count can be derived from any ID. A single bucket
    is stored without a partition directory.
    """

    column: str
    count: int

    def _number(self) -> Column:
        return self.count + F.pmod(F.xxhash64(self.column), F.lit(self.count))

    def touched_by(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the buckets that `rows` hash to."""
        if self.count == 1:
            return {_SINGLE_BUCKET_ID}
        return {
            bucket_id
            for (bucket_id,) in rows.select(self._number()).distinct().collect()
        }

    def write(self, batch_store: BatchStore, batch_id: int, rows: DataFrame) -> None:
        """Write a batch partitioned by bucket."""
        if self.count > 1:
            rows = rows.withColumn(_BUCKET_COL, self._number()).hint(
                "rebalance", _BUCKET_COL
            )
        self._partitioned(batch_store).write(batch_id, rows)

    def read(
        self,
        batch_store: BatchStore,
        batch_ids: Collection[int],
        only: Collection[int] | None,
    ) -> DataFrame:
        """Read batches written with this spec, including batch IDs. `only` filters by bucket ID."""
        df = self._partitioned(batch_store).read(batch_ids, numbered=True)
        if self.count > 1 and only is not None:
            df = df.filter(F.col(_BUCKET_COL).isin(*only))
        return df.drop(_BUCKET_COL)

    def _partitioned(self, batch_store: BatchStore) -> BatchStore:
        if self.count == 1:
            return batch_store
        return replace(
            batch_store,
            columns=batch_store.columns | {_BUCKET_COL: "int"},
            partition_by=[_BUCKET_COL],
        )


def list_bucket_paths(spark: SparkSession, batch_path: str) -> dict[int, str]:
    """Return the path of each non-empty bucket in a batch, keyed by bucket ID."""
    partition_paths = filesystem.glob(spark, f"{batch_path}/{_BUCKET_COL}=*")
    if partition_paths:
        return {int(path.rpartition("=")[2]): path for path in partition_paths}
    has_files = filesystem.glob_exists(spark, f"{batch_path}/part-*")
    return {_SINGLE_BUCKET_ID: batch_path} if has_files else {}


class BucketedVersions:
    """Table versions under `path`, bucketed by `bucket_by`. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        bucket_by: str,
        bucketing: BucketingPolicy,
    ):
        self._spark, self._columns = spark, columns
        self._column = bucket_by
        self._bucketing = bucketing
        self._whole = BatchStore(spark, path, columns)
        self._partial = BatchStore(spark, f"{path}/rewritten", columns)

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest version number, with `before` as an optional exclusive upper bound."""
        versions = {self._whole.last(before), self._partial.last(before)}
        return max(versions - {None}, default=None)

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Return the path of each bucket's latest copy, keyed by bucket ID."""
        full_version = self._whole.last(before)
        if full_version is None:
            return {}
        bucket_paths = list_bucket_paths(self._spark, self._whole.folder(full_version))
        for _, version_path in sorted(
            self._partial.finished(since=full_version, before=before).items()
        ):
            bucket_paths |= list_bucket_paths(self._spark, version_path)
        return bucket_paths

    def buckets(self, before: int | None = None) -> BucketSpec:
        """Return the bucket spec of the stored data, or the initial spec for an empty table."""
        bucket_counts = (
            1 << (bucket_id.bit_length() - 1) for bucket_id in self.folders(before)
        )
        return BucketSpec(
            self._column, next(bucket_counts, self._bucketing.count_for(0))
        )

    def read(
        self, only: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all buckets, or those in `only`, without listing files in the others."""
        paths = [
            path
            for bucket_id, path in self.folders(before).items()
            if only is None or bucket_id in only
        ]
        if not paths:
            return empty(self._spark, self._columns)
        return self._spark.read.schema(to_ddl(self._columns)).parquet(*paths)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Write a full version."""
        self.buckets().write(self._whole, version, rows)

    def rewrite(
        self,
        version: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the buckets affected by `changes` by applying `merge_fn` to their rows.

        `changes` must be materialized, and `merge_fn` must not leave an affected bucket empty. If
        those buckets exceed the target size, the full table is merged and split into more buckets.
        This happens roughly once each time the table doubles in size.
        """
        bucket_spec = self.buckets()
        affected_buckets = bucket_spec.touched_by(changes)
        existing_df = self.read(affected_buckets)
        added_bytes = estimate_size_in_bytes(changes)
        if (
            estimate_size_in_bytes(existing_df) + added_bytes
            > len(affected_buckets) * self._bucketing.target_bytes
        ):
            required_buckets = self._bucketing.count_for(
                estimate_size_in_bytes(self.read()) + added_bytes
            )
            if required_buckets > bucket_spec.count:
                BucketSpec(self._column, required_buckets).write(
                    self._whole, version, merge_fn(self.read())
                )
                return
        is_full_rewrite = affected_buckets >= self.folders().keys()
        bucket_spec.write(
            self._whole if is_full_rewrite else self._partial,
            version,
            merge_fn(existing_df),
        )

    def superseded_folders(self, before: int | None = None) -> list[str]:
        """Return the bucket paths superseded so far, or prior to version `before`."""
        version_paths = self._whole.finished(before=before) | self._partial.finished(
            before=before
        )
        buckets_per_version = (
            list_bucket_paths(self._spark, path)
            for _, path in sorted(version_paths.items())
        )
        active_paths = set(self.folders(before).values())
        return [
            path
            for buckets in buckets_per_version
            for path in buckets.values()
            if path not in active_paths
        ]
