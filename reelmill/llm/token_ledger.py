"""Token totals by source, language and tokenizer, maintained incrementally."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.frames import empty, union_all
from reelmill.sinks.changes import ChangelogTable
from reelmill.sinks.spec import TableSpec
from reelmill.workspace import stored_briefly

_GROUP_COLUMNS = {"source": "string", "lang": "string", "tokenizer": "string"}
_SUM_COLUMNS = {"n_docs": "bigint", "n_tokens": "bigint"}
COUNTS = TableSpec(
    "counts", {"doc_id": "bigint", **_GROUP_COLUMNS, "n_tokens": "bigint"}
)
_ENTRIES = TableSpec(
    "entries",
    {"doc_id": "bigint", **_GROUP_COLUMNS, **_SUM_COLUMNS},
    key=("doc_id", *_GROUP_COLUMNS),
)
_TOTALS = TableSpec("totals", _GROUP_COLUMNS | _SUM_COLUMNS, key=tuple(_GROUP_COLUMNS))


def count_tokens(docs: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    """Return one `COUNTS` row per document and tokenizer version, computed in a single scan.

    `count_exprs` maps each version to a count expression, such as `tokenization.token_count`.
    """
    counts = docs.select(
        "doc_id", "source", "lang", F.array(*count_exprs.values()).alias("counts")
    )
    count_map = F.map_from_arrays(
        F.lit(list(count_exprs)), F.col("counts").cast("array<bigint>")
    )
    exploded_counts = F.explode(count_map).alias("tokenizer", "n_tokens")
    return counts.select("doc_id", "source", "lang", exploded_counts)


class TokenLedger:
    """Single-writer store of per-document token counts and their totals under `base_path`.

    A batch first writes the new document counts, then updates the totals by adding those counts
    and subtracting the ones they replace. Writing the totals commits the batch. Each step is
    written once per batch ID, so commits are idempotent.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._entries = ChangelogTable(spark, base_path, _ENTRIES)
        self._totals = ChangelogTable(spark, base_path, _TOTALS)

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return whether it was new. Batch IDs must be increasing.

        `counts` has the columns of `COUNTS`. Its rows are upserted by `doc_id` and `tokenizer`,
        replacing all stored rows for that key, which may move tokens to another source or
        language. `deleted` has the `doc_id`s to remove for every tokenizer; unknown and duplicate
        IDs are allowed. A document in both inputs is first deleted, then inserted.

        Null is a valid ID, source, language or tokenizer, and a null count is treated as 0. Rows
        with the same ID are all counted, and are later replaced or deleted together. An empty
        batch leaves the totals unchanged. Extra columns are ignored.
        """
        is_new = not self._totals.has(batch_id)
        last_batch_id = self._entries.last()
        # Each commit completes the previous one, so only the last batch can need recovery.
        if last_batch_id is not None and not self._totals.has(last_batch_id):
            self._roll_up(last_batch_id)
        if not self._entries.has(batch_id):
            if last_batch_id is not None and batch_id < last_batch_id:
                raise ValueError(
                    f"Batch {batch_id} is older than batch {last_batch_id}."
                )
            empty_df = empty(self._spark, COUNTS.columns)
            self._record(
                batch_id, *(empty_df if df is None else df for df in (counts, deleted))
            )
            self._roll_up(batch_id)
        return is_new

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` for each non-empty (source, language, tokenizer) group."""
        return self._totals.read()

    def deltas(self, batch_id: int) -> DataFrame:
        """Return the signed changes that a batch makes to the totals."""
        replaced = self._entries.read(
            before=batch_id, only=self._entries.changed_by(batch_id)
        )
        retractions = replaced.withColumns(
            {name: -F.col(name) for name in _SUM_COLUMNS}
        )
        return _sum_by_group(
            self._entries.upserted_by(batch_id).unionByName(retractions)
        )

    def _record(self, batch_id: int, counts: DataFrame, deleted: DataFrame) -> None:
        aggs = [
            F.count("*").alias("n_docs"),
            F.zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        ]
        entries = COUNTS.conform(counts).groupBy(*_ENTRIES.key).agg(*aggs)
        with stored_briefly(self._spark, entries) as upserts:
            changed_keys = [
                upserts.select("doc_id", "tokenizer"),
                deleted.select(F.col("doc_id").cast("bigint")).distinct(),
            ]
            existing = union_all(
                self._entries.read(before=batch_id, only=keys) for keys in changed_keys
            )
            stale_keys = existing.select(*_ENTRIES.key).subtract(
                upserts.select(*_ENTRIES.key)
            )
            self._entries.write(batch_id, upserts, deletes=stale_keys)

    def _roll_up(self, batch_id: int) -> None:
        with stored_briefly(self._spark, self.deltas(batch_id)) as deltas:
            existing = self._totals.read(
                before=batch_id, only=deltas.select(*_GROUP_COLUMNS)
            )
            totals = _sum_by_group(existing.unionByName(deltas))
            is_empty = F.col("n_docs") == 0
            self._totals.write(
                batch_id, totals.filter(~is_empty), deletes=totals.filter(is_empty)
            )


def _sum_by_group(df: DataFrame) -> DataFrame:
    return df.groupBy(*_GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
