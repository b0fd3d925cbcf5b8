"""The wide-column layout: one `(row_key, col_family, qualifier, cell_value)` row per value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.fields import parse_as
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import top_k_per_group
from reelmill.schemas import ColumnTypes
from reelmill.workspace import materialize

CELL_KEY = ("row_key", "col_family", "qualifier")
DEFAULT_FAMILY = "info"


def to_cells(
    df: DataFrame,
    row_key: Column,
    qualifiers: Sequence[str],
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Unpivot the `qualifiers` columns into string-valued cells, dropping null values."""
    string_df = df.select(
        row_key.alias("row_key"),
        F.lit(family).alias("col_family"),
        *(F.col(name).cast("string") for name in qualifiers),
    )
    cells = string_df.unpivot(
        ["row_key", "col_family"], list(qualifiers), "qualifier", "cell_value"
    )
    return cells.filter(F.isnotnull("cell_value"))


def from_cells(
    cells: DataFrame, schema: ColumnTypes, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Pivot the current cells in `family` into one typed row per row key.

    Missing cells become null. Unparseable numbers also become null, and set the additional
    `bad_<name>` column to true.
    """
    pivot_exprs = (
        F.max(F.when(F.col("qualifier") == name, F.col("cell_value"))).alias(name)
        for name in schema
    )
    string_df = (
        cells.filter(F.col("col_family") == family).groupBy("row_key").agg(*pivot_exprs)
    )
    typed_cols = {name: parse_as(F.col(name), dtype) for name, dtype in schema.items()}
    return string_df.select(
        "row_key",
        *(value.alias(name) for name, value in typed_cols.items()),
        *(
            (F.isnotnull(name) & typed_cols[name].isNull()).alias(f"bad_{name}")
            for name, dtype in schema.items()
            if dtype != "string"
        ),
    )


def current_cells(puts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the latest value of each cell from a log of puts, by `ts` and then arrival order.

    `carry` lists pass-through columns, which must be constant within a cell.
    """
    group_cols = ["cell_table", *CELL_KEY, *carry]
    latest_puts = puts.groupBy(*group_cols).agg(
        F.max(F.struct("ts", "put_id", "cell_value")).alias("current"),
        F.count("*").alias("put_count"),
    )
    return latest_puts.select(
        *group_cols, "current.cell_value", "current.ts", "put_count"
    )


def scan_cells(puts: DataFrame, row_limit: int) -> DataFrame:
    """Return all current cells for the first `row_limit` row keys of each table.

    Keys are sorted in byte order, so `user_10` precedes `user_2`. They are selected first so that
    only their puts need to be aggregated.
    """
    key_cols = ["cell_table", "row_key"]
    first_keys = top_k_per_group(
        puts.select(*key_cols).distinct(),
        "cell_table",
        ["row_key"],
        row_limit,
        "key_position",
    )
    matching_puts = lookup_join(puts, materialize(first_keys, "keys"), key_cols)
    cells = current_cells(matching_puts, carry=["key_position"])
    return cells.select("cell_table", *CELL_KEY, "cell_value", "key_position")
