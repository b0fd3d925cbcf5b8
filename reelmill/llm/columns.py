"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUT = "input"
"""Name of the struct column that wraps an operator's input row to avoid column name collisions."""


def pack_input_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into the `INPUT` struct and select `columns` alongside it."""
    return df.select(F.struct("*").alias(INPUT), *columns)


def unpack_input_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Expand the `INPUT` struct and append `columns`, replacing any fields of the same name."""
    overridden = {name.lower() for name in df.select(*columns).columns}
    retained = (
        name
        for name in df.schema[INPUT].dataType.names
        if name.lower() not in overridden
    )
    return df.select(*(F.col(INPUT)[name].alias(name) for name in retained), *columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns so that downstream filters cannot re-evaluate it."""
    return F.inline(F.array(struct))


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def replace_chars(text: Column, characters: str, replacement: str = "") -> Column:
    """Replace a small set of characters. Several times faster than a regex or `translate`."""
    return reduce(
        lambda acc, c: F.replace(acc, F.lit(c), F.lit(replacement)), characters, text
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    normalized = replace_chars(F.coalesce(text, F.lit("")), "\t\n\v\f\r", " ")
    return F.array_remove(F.split(normalized, " "), "")
