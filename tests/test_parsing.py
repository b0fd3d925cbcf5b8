"""Tests for parsing delimited text. All input lines, including corrupt ones, are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from reelmill import batch
from reelmill.functions.fields import parse_integer, parse_number
from reelmill.functions.text import decode_text
from reelmill.operators.parsing import (
    audit_title_encodings,
    parse_with_diagnostics,
    parse,
    parse_genres,
)
from reelmill.schemas import GENRES, MOVIE_LINE, RATING_LINE, USER_LINE
from reelmill.sources.text import TextExport, read_lines, restore_files
from tests.support import frame, rows_of


def lines(spark, *values):
    dtype = "binary" if isinstance(values[0], bytes) else "string"
    return frame(spark, {"line": dtype}, [(value,) for value in values])


def make_movie_line(*flags: str) -> str:
    return "|".join(["1", "Title", "1-Jan", "", "url", *flags])


def test_integer_syntax(spark):
    valid = {"7": 7, "+7": 7, "-007": -7, " \t7\v\f": 7, str(-(2**63)): -(2**63)}
    invalid = ["", "7.0", "1_0", "٣", "7\x00", "7\x85", "+-7", '"7"', str(2**63)]
    parsed = lines(spark, *valid, *invalid).select("line", parse_integer(F.col("line")))
    assert dict(parsed.collect()) == valid | dict.fromkeys(invalid)


def test_number_syntax(spark):
    valid = {
        "4e0": 4.0,
        " .5": 0.5,
        "5.": 5.0,
        "-INF": -math.inf,
        "+Infinity": math.inf,
    }
    invalid = ["", ".", "3,5", "3d", "3f", "0x1p3", "e5", "infinite"]
    parsed = lines(spark, *valid, *invalid, "-nAn").select(
        "line", parse_number(F.col("line"))
    )
    values = dict(parsed.collect())
    assert math.isnan(values.pop("-nAn"))
    assert values == valid | dict.fromkeys(invalid)


def test_extra_fields_are_ignored_and_malformed_lines_dropped(spark):
    source = lines(
        spark, "1\t2\t3\t4\textra", "1\t2\t3", "", "user\tmovie\tr\tts", "1.0\t2\t3\t4"
    )
    assert rows_of(parse(source, RATING_LINE)) == [(1, 2, 3.0, 4)]


def test_text_fields_are_preserved_verbatim(spark):
    movies = lines(spark, "7|", '8|"Half ', "9")
    assert rows_of(parse(movies, MOVIE_LINE)) == [(7, ""), (8, '"Half ')]
    assert rows_of(
        parse(lines(spark, "1|24|| Cook|", "2|30|F|cook|05201"), USER_LINE)
    ) == [
        (1, 24, "", " Cook", ""),
        (2, 30, "F", "cook", "05201"),
    ]


def test_first_parse_error_is_reported(spark):
    expected = {
        "": ("empty", 1),
        "x\ty": ("too_few_fields", 2),
        "x\ty\t3\t4\t\t": ("bad_user_id", 6),
        "1\t2\t1..2\tx": ("bad_rating", 4),
        "1\t2\t3\t": ("bad_ts", 4),
        "0\t-2\t99\t4": (None, 4),
    }
    diagnostics = parse_with_diagnostics(lines(spark, *expected), RATING_LINE).collect()
    assert {row.line: (row.reason, row.field_count) for row in diagnostics} == expected


@pytest.mark.parametrize(
    ("flags", "genres"),
    [
        (["1"] * 19, sorted(GENRES)),
        (["0"] * 19, ["unknown"]),
        (["0"] * 19 + ["1"], ["unknown"]),
        (["0"] * 18, []),
        (["0", "1", "0"], ["Action"]),
        (["0", "01", "2", " 1\t"], ["Animation"]),
    ],
    ids=["all", "none", "extra field", "cut", "cut after a flag", "spelling"],
)
def test_genre_flags(spark, flags, genres):
    assert [
        row[2] for row in rows_of(parse_genres(lines(spark, make_movie_line(*flags))))
    ] == genres


@pytest.mark.parametrize(
    ("encoding", "title"), [("ISO-8859-1", "Café"), ("UTF-8", "Caf�")]
)
def test_movie_files_use_configured_encoding(spark, tmp_path, encoding, title):
    path = tmp_path / "movies.txt"
    path.write_bytes(b"1|Caf\xe9\r\n")
    export = TextExport(str(path), str(path), str(path), movie_encoding=encoding)
    assert rows_of(batch.read_star_schema(spark, export).movies) == [(1, title)]


def test_null_decodes_to_empty_string(spark):
    df = frame(spark, {"raw": "binary"}, [(None,)])
    assert rows_of(df.select(decode_text(F.col("raw"), "ISO-8859-1"))) == [("",)]


def test_archived_lines_are_restored_byte_for_byte(spark):
    archive = lines(spark, b"", b"\xe9\xff\x00|", " é\t".encode(), b"x" * 100_000, b"")
    restored = read_lines(spark, restore_files(archive)).select(
        F.col("line").cast("binary")
    )
    assert rows_of(restored) == rows_of(archive)


def test_audited_titles_round_trip_to_original_bytes(spark):
    titles = [b"Caf\xe9", "Café 🎬".encode(), b"\xed\xa0\x80", b"\xc0\xaf"]
    source = lines(
        spark, *(b"x|" + title + b"|\xe9" for title in titles), b"1|plain|\xe9", b"\xe9"
    )
    audited = audit_title_encodings(source).collect()
    assert sorted(row.title.encode(row.encoding) for row in audited) == sorted(titles)
    assert [row.title for row in audited if row.encoding == "UTF-8"] == ["Café 🎬"]


@pytest.mark.parametrize("files", [1, 4])
def test_byte_order_mark_is_preserved_on_any_line(spark, files):
    rows = [("\ufeff1|20|F|a|z",), ("2|20|F|a|z",), ("\ufeff\ufeff",), ("\ufeff",)]
    archive = frame(spark, {"line": "string"}, rows).coalesce(files)
    assert rows_of(read_lines(spark, restore_files(archive))) == sorted(rows)
