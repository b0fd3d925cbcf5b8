"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.schemas import ColumnTypes


def empty(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as empty."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def literal_rows(
    spark: SparkSession, columns: ColumnTypes, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a small DataFrame from plan literals; `createDataFrame` would start Python workers."""
    if not rows:
        return empty(spark, columns)
    structs = (
        F.struct(
            *(
                F.lit(row[name]).cast(dtype).alias(name)
                for name, dtype in columns.items()
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_all`, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single query."""
    counts = {name: df.agg(F.count("*")) for name, df in dfs.items()}
    return dict(union_labelled(counts, "frame").collect())


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Large counts are split into chunks so that they are exploded in parallel across all cores.
    """
    count = F.col(count_col)
    chunks = df.filter(count > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count, F.lit(chunk)))
    )
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    copy_indices = F.sequence("_first", F.least(F.col("_first") + (chunk - 1), count))
    return repartitioned.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_first", "_copy"
    )
