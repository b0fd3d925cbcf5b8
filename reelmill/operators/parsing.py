"""Parse delimited lines into typed rows. Every function takes a DataFrame with a `line` column.

Spark's CSV reader does not fit this format: it interprets quotes, converts empty strings to null
and rejects lines with extra fields.
"""

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.fields import flag_is_set, parse_as, split_fields
from reelmill.functions.text import decode_text
from reelmill.schemas import (
    FIRST_GENRE_FIELD,
    GENRES,
    MOVIE_LINE,
    UNKNOWN_GENRE,
    LineFormat,
)


def _fields(line_format: LineFormat, wanted: int | None = None) -> Column:
    text = decode_text(F.col("line"), line_format.encoding)
    return split_fields(text, line_format.separator, wanted)


def _with_typed_fields(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add the format's fields as columns, null where a field is missing or does not parse."""
    # If a line contains only digits, decimal points and separators, a plain cast is already
    # strict, and one check per line is much cheaper than one per field.
    numeric_line_pattern = rf"\A[\d.{re.escape(line_format.separator)}]*+\z"
    split_lines = lines.withColumns(
        {
            "_fields": _fields(line_format, len(line_format.fields)),
            "_is_plain": F.col("line").cast("string").rlike(numeric_line_pattern),
        }
    )

    def cast_field(position: int, name: str) -> Column:
        field = F.get("_fields", position)
        dtype = line_format.fields[name]
        value = F.when(F.col("_is_plain"), field.try_cast(dtype)).otherwise(
            parse_as(field, dtype)
        )
        return value.alias(name)

    # Use a generator as an optimization barrier. With a regular projection, the optimizer would
    # inline these expressions into every downstream filter and split the line once per condition.
    record = F.struct(*(cast_field(*field) for field in enumerate(line_format.fields)))
    return split_lines.select(*lines.columns, F.inline(F.array(record)))


def _first_field_error(line_format: LineFormat) -> Column:
    return F.coalesce(
        *(F.when(F.isnull(name), f"bad_{name}") for name in line_format.fields)
    )


def _filter_well_formed(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    return _with_typed_fields(lines, line_format).filter(
        _first_field_error(line_format).isNull()
    )


def parse(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return one typed row per well-formed line. Values are not validated here; see `cleaning`."""
    return _filter_well_formed(lines, line_format).select(*line_format.fields)


def parse_with_diagnostics(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return every line with its typed fields, `field_count` and, if malformed, the `reason`."""
    field_count = F.size(_fields(line_format))
    field_error = _first_field_error(line_format)
    reason = (
        F.when(field_error.isNull(), None)
        .when(F.octet_length("line") == 0, "empty")
        .when(field_count < len(line_format.fields), "too_few_fields")
        .otherwise(field_error)
    )
    return _with_typed_fields(lines, line_format).withColumns(
        {"reason": reason, "field_count": field_count}
    )


def parse_genres(lines: DataFrame, line_format: LineFormat = MOVIE_LINE) -> DataFrame:
    """Return one `(movie_id, title, genre)` row per genre flag set on a well-formed movie line.

    A complete line with no flags set gets the unknown genre. A truncated line gets only the
    genres flagged before the truncation, since a missing flag may have been set.
    """
    expected_field_count = FIRST_GENRE_FIELD + len(GENRES)
    flagged_genres = F.filter(
        F.lit(list(GENRES)),
        lambda _, position: flag_is_set(F.get("_fields", position + FIRST_GENRE_FIELD)),
    )
    is_unknown_genre = (F.size("_flagged") == 0) & (
        F.size("_fields") >= expected_field_count
    )
    genres = F.when(is_unknown_genre, F.lit([UNKNOWN_GENRE])).otherwise(
        F.col("_flagged")
    )
    return (
        _filter_well_formed(lines, line_format)
        .withColumn("_fields", _fields(line_format, expected_field_count))
        .withColumn("_flagged", flagged_genres)
        .select(*line_format.fields, F.explode(genres).alias("genre"))
    )


def audit_title_encodings(lines: DataFrame) -> DataFrame:
    """Return movie lines with a non-ASCII title, adding its likely `encoding` and both decodings.

    ISO-8859-1 text is rarely valid UTF-8 by chance, so a title that validates was most likely
    saved as UTF-8.
    """
    latin1 = "ISO-8859-1"
    latin1_title = F.get(_fields(replace(MOVIE_LINE, encoding=latin1), wanted=2), 1)
    utf8_title = F.try_validate_utf8(F.encode("latin1_title", latin1).cast("string"))
    return (
        lines.withColumn("latin1_title", latin1_title)
        .filter(F.col("latin1_title").rlike(r"[^\x00-\x7F]"))
        .withColumn("encoding", F.when(utf8_title.isNull(), latin1).otherwise("UTF-8"))
        .withColumn("title", F.coalesce(utf8_title, "latin1_title"))
    )
