"""Field parsers for delimited lines. Unparseable fields become null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are more lenient than the file format ("3d" casts to a double), so validate the
# syntax first. Possessive quantifiers keep matching linear on very long fields.
_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
_NUMBER = r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\s*+\z"
_NOT_A_NUMBER = r"(?i)\A\s*+[+-]?nan\s*+\z"
_SET_FLAG = r"\A\s*+1\s*+\z"


def split_fields(line: Column, separator: str, num_fields: int | None = None) -> Column:
    """Split on a literal separator, leaving any remainder after `num_fields` fields unsplit."""
    return F.split(
        line, re.escape(separator), -1 if num_fields is None else num_fields + 1
    )


def parse_integer(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding whitespace."""
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a double from decimal or scientific notation, or from `nan`, `inf` or `infinity`."""
    return F.when(field.rlike(_NUMBER), field.try_cast("double")).when(
        field.rlike(_NOT_A_NUMBER), F.lit(float("nan"))
    )


def parse_as(field: Column, data_type: str) -> Column:
    """Parse a field as the Spark type `bigint`, `double` or `string`."""
    if data_type == "string":
        return field
    return {"bigint": parse_integer, "double": parse_number}[data_type](field)


def flag_is_set(field: Column) -> Column:
    """Check whether the field is exactly `1`, ignoring surrounding whitespace."""
    return field.contains("1") & field.rlike(_SET_FLAG)
