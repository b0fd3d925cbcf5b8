"""Deduplication, top-k selection and row numbering without sending a large group to one task.

Every `order` must be a total ordering, which usually means ending with a unique key.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.workspace import materialize

SortOrder = Sequence[Column | str]

PARTITION_ID_COL = "_block"
ROW_INDEX_COL = "_place"
# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def min_row_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the smallest row by its other columns, from left to right."""
    return _deduplicate_by_key(df, key, (), F.min)


def latest_per_key(df: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by the `by` columns, then the remaining ones."""
    return _deduplicate_by_key(df, key, by, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        *by,
        *(name for name in df.columns if name not in key and name not in by),
    ]
    if not sort_cols:
        return df.distinct()
    deduplicated = df.groupBy(*key).agg(agg_func(F.struct(*sort_cols)).alias("_chosen"))
    return deduplicated.select(*key, "_chosen.*").select(*df.columns)


def top_k(
    df: DataFrame, order: SortOrder, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows by `order`, numbered from 1. Each task emits at most `k` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias(output_col), "*")


def top_k_per_group(
    df: DataFrame, group_col: str, order: SortOrder, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, numbered from 1.

    Spark also applies the limit before the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so large groups are pruned on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def sort_into_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort into balanced partitions, adding zero-based `PARTITION_ID_COL` and `ROW_INDEX_COL`.

    Range boundaries come from a sample, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = sorted_df.withColumns(
        {
            PARTITION_ID_COL: F.spark_partition_id(),
            ROW_INDEX_COL: row_index_in_partition(),
        }
    )
    return materialize(indexed, "blocks")


def add_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Number all rows from 1 with a parallel sort. Only one count per partition is collected."""
    indexed = sort_into_partitions(df, order)
    sizes = dict(indexed.groupBy(PARTITION_ID_COL).count().collect())
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = F.lit(np.cumsum([1, *preceding_sizes], dtype=np.int64))
    return indexed.withColumn(
        output_col, offsets[F.col(PARTITION_ID_COL)] + F.col(ROW_INDEX_COL)
    ).drop(PARTITION_ID_COL, ROW_INDEX_COL)


def add_row_number_per_group(
    df: DataFrame, group_col: str, order: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each non-null group from 1. Scales to arbitrarily large groups."""
    numbered = add_global_row_number(df, [group_col, *order], output_col)
    group_offsets = numbered.groupBy(group_col).agg(F.min(output_col).alias("_start"))
    row_number = F.col(output_col) - F.col("_start") + 1
    return (
        lookup_join(numbered, group_offsets, group_col)
        .withColumn(output_col, row_number)
        .drop("_start")
    )
