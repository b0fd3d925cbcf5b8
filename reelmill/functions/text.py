"""Column expressions for decoding, normalizing and comparing text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_text(raw: Column, encoding: str) -> Column:
    """Decode bytes without raising: invalid UTF-8 becomes U+FFFD and null an empty string."""
    if encoding.upper() == "UTF-8":
        text = F.make_valid_utf8(raw.cast("string"))
    else:
        text = F.decode(raw.cast("binary"), encoding)
    return F.coalesce(text, F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def equals_ignore_case(text: Column, value: str) -> Column:
    """Compare for equality, ignoring ASCII case only. Whitespace is significant."""
    return _ascii_lower(text) == _ascii_lower(F.lit(value))


def title_key(title: Column) -> Column:
    """Normalize a title for matching variants: lowercase it, collapse spaces and trim."""
    return F.trim(F.regexp_replace(F.lower(title), " +", " "))


def row_key(prefix: str, id_col: str) -> Column:
    """Build an unpadded row key for a wide-column table, such as `user_12`."""
    return F.concat(F.lit(f"{prefix}_"), F.col(id_col).cast("string"))
