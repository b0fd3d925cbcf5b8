"""Generators for small landing tables of edge-case rows. All data is synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmill import schemas

TABLE_SCHEMAS = {
    "ratings": schemas.LOADED_RATING,
    "movies": schemas.MOVIE,
    "movie_genres": schemas.MOVIE_GENRE,
    "user_profiles": schemas.USER,
    "user_updates": schemas.USER_UPDATE,
    "cell_puts": schemas.CELL_PUT,
    "rating_lines": {"line_no": "bigint", "delivery": "int", "line": "string"},
    "movie_lines": {"line_no": "bigint", "line": "binary"},
    "user_lines": {"line_no": "bigint", "line": "string"},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
}

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
FIRST_DAY = date(2023, 4, 1)
FIRST_SECOND = 1_680_307_200
DAY = 86_400
USER_IDS = [*range(1, 39), 2**31, LARGEST]
MOVIE_IDS = [*range(1, 89), 2**32 + 1, LARGEST]
INVALID_IDS = [None, 0, -1, SMALLEST, 777]
TITLES = [
    "",
    " ",
    "Amélie",
    "AMÉLIE ",
    "Ame\u0301lie",
    '"Half',
    "Big  Sky",
    "big sky",
    "Ａ",
    "🎬",
]
OCCUPATIONS = [
    "scientist",
    "SCIENTIST",
    "scientist ",
    "ſcientist",
    "",
    "all",
    "Café",
    "教師",
]
AGES = [7, 19, 20, 29, 30, 35, 40, 41, 1990, 2**31]
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "+7",
        "007",
        " 7 ",
        "\v7\f",
        "7.0",
        "7.",
        ".5",
        ".",
        "4e0",
        "1e999",
        "3,5",
        "3d",
    ),
    *(
        "1_0",
        "٣",
        "0x3",
        "\x007",
        "7\x1f",
        "7\x85",
        '"7"',
        "nan",
        "-NaN",
        "+inf",
        "-Infinity",
    ),
    *(
        "-",
        "1..2",
        str(LARGEST),
        str(LARGEST + 1),
        str(SMALLEST),
        "0" * 40 + "3",
        "9" * 5000,
    ),
]


def to_arrow(columns: schemas.ColumnTypes, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write(landing_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the landing tables as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(columns, tables.get(name, [])), landing_dir / f"{name}.parquet"
        )
    return str(landing_dir)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ratings = _ratings(rng)
    profiles = [
        _generate_profile(rng, user_id)
        for user_id in USER_IDS + USER_IDS[::4] + INVALID_IDS[:4]
    ]
    movies = [
        (movie_id, rng.choice(TITLES))
        for movie_id in MOVIE_IDS[2:] + MOVIE_IDS[5::5] + INVALID_IDS[:4]
    ]
    genres = [
        (movie_id, "copy", genre)
        for movie_id in MOVIE_IDS + INVALID_IDS
        for genre in rng.choices(
            ["Action", "Drama", "Western", "unknown"], k=rng.randrange(4)
        )
    ]
    return {
        "ratings": ratings,
        "movies": _add_duplicates_and_nulls(rng, movies),
        "movie_genres": _add_duplicates_and_nulls(rng, genres),
        "user_profiles": _add_duplicates_and_nulls(rng, profiles),
        "user_updates": _generate_updates(rng),
        "cell_puts": _generate_puts(rng),
        "rating_lines": _generate_rating_lines(rng, ratings),
        "movie_lines": _generate_movie_lines(rng, movies),
        "user_lines": list(enumerate(_lines(rng, profiles, "|", numeric=2))),
    }


def _add_duplicates_and_nulls(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows plus sampled exact duplicates and copies with one field set to null."""
    rows_with_nulls = []
    for row in rng.sample(rows, len(rows) // 5):
        null_index = rng.randrange(len(row))
        rows_with_nulls.append((*row[:null_index], None, *row[null_index + 1 :]))
    return rows + rows_with_nulls + rng.sample(rows, len(rows) // 5)


def _generate_profile(rng: random.Random, user_id: int | None) -> tuple:
    age = rng.choice([*AGES, *AGES, 0, -3])
    return (
        user_id,
        age,
        rng.choice(["F", "M", ""]),
        rng.choice(OCCUPATIONS),
        rng.choice(["007", ""]),
    )


def _ratings(rng: random.Random) -> list[tuple]:
    def generate_timestamp() -> int:
        return (
            FIRST_SECOND
            + rng.choice([0, 28, 29, 100, 200, 250]) * DAY
            + rng.randrange(9) * 900
        )

    def generate_rating() -> float:
        return rng.choice([1.0, 2.5, 3.3, 4.0, 4.0, 4.00005, 4.5, 5.0, 5.0])

    rating_keys = [(rng.choice(USER_IDS), rng.choice(MOVIE_IDS)) for _ in range(350)]
    rating_keys += [
        (user_id, movie_id)
        for user_id in USER_IDS
        for movie_id in MOVIE_IDS[-4:]
        if rng.random() < 0.9
    ]
    rating_keys += [
        (user_id, movie_id)
        for user_id in USER_IDS[-4:]
        for movie_id in MOVIE_IDS[:60]
        if rng.random() < 0.9
    ]
    rating_keys += [(3, 7)] * 400
    rows = [
        (user_id, movie_id, generate_rating(), generate_timestamp())
        for user_id, movie_id in rating_keys
    ]
    rows += [(user_id, 9, 5.0, FIRST_SECOND + 29 * DAY) for user_id in USER_IDS]
    rows += [(invalid_id, 5, 3.0, generate_timestamp()) for invalid_id in INVALID_IDS]
    rows += [(5, invalid_id, 3.0, generate_timestamp()) for invalid_id in INVALID_IDS]
    rows += [
        (6, 6, invalid_rating, FIRST_SECOND)
        for invalid_rating in (0.0, 0.99, 5.5, math.nan, math.inf)
    ] * 2
    rows += [
        (8, 8, 4.0, ts)
        for ts in (0, -1, 4_102_444_799, 4_102_444_800, LARGEST, SMALLEST)
    ]

    def generate_arrival_date(ts: int | None) -> date:
        day_offset = min(max(((ts or 0) - FIRST_SECOND) // DAY, 0), 250)
        return FIRST_DAY + timedelta(
            min(day_offset + rng.choice([0, 0, 7, 8, 120]), 270)
        )

    return [
        (*row, generate_arrival_date(row[3]))
        for row in _add_duplicates_and_nulls(rng, rows)
    ]


def _generate_updates(rng: random.Random) -> list[tuple]:
    user_ids = rng.choices(USER_IDS + INVALID_IDS, k=40) + [3] * 200
    profiles = _add_duplicates_and_nulls(
        rng, [_generate_profile(rng, user_id) for user_id in user_ids]
    )
    rng.shuffle(profiles)
    updates = [
        (
            sequence_no,
            *profile,
            FIRST_SECOND + rng.choice([28, 100, 220]) * DAY + rng.randrange(4) * 900,
        )
        for sequence_no, profile in enumerate(profiles, start=1)
    ]
    return updates + rng.sample(updates, 30)


def _generate_puts(rng: random.Random) -> list[tuple]:
    return [
        (
            sequence_no,
            rng.choice(["profiles", "profiles", "Profiles", ""]),
            rng.choice(
                ["user_1", "user_10", "user_2", "User_2", "user_2 ", "", "Ａ", "🎬"]
            ),
            rng.choice(["info", "info", "audit"]),
            rng.choice(["age", "age", "gender", "zip", "year"]),
            rng.choice(EDGE_CASE_FIELDS),
            rng.randrange(3),
        )
        for sequence_no in range(400)
    ]


def _lines(
    rng: random.Random, rows: list[tuple], separator: str, numeric: int
) -> list[str]:
    """Serialize the rows, then add lines with every edge case in each of the first `numeric` fields."""
    records = [[str(value) for value in row] for row in rows]
    edge_case_records = []
    for position in range(numeric):
        for field in EDGE_CASE_FIELDS:
            record = rng.choice(records)
            edge_case_records.append(
                [*record[:position], field, *record[position + 1 :]]
            )
    truncated_records = [
        rng.choice(records)[:length] for length in range(len(records[0]))
    ]
    extra_field_records = [[*record, "", "extra"] for record in rng.sample(records, 3)]
    return [
        separator.join(record)
        for record in records
        + edge_case_records
        + truncated_records
        + extra_field_records
    ]


def _generate_rating_lines(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    lines = _lines(rng, [row[:4] for row in ratings], "\t", numeric=4)
    rng.shuffle(lines)
    return [
        (line_no, 1 + 24 * line_no // len(lines), line)
        for line_no, line in enumerate(lines)
    ]


def _generate_movie_lines(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    def generate_genre_flags() -> list[str]:
        return rng.choices(["0", "1", " 1\t", "01", "2", ""], [60, 4, 1, 1, 1, 1], k=19)

    records = [
        (*movie, "1-Jan", "", "url", *generate_genre_flags())
        for movie in [*movies, (4, "Either|Or")]
    ]
    return [
        (line_no, line.encode(rng.choice(["latin-1", "utf-8"]), errors="replace"))
        for line_no, line in enumerate(_lines(rng, records, "|", numeric=1))
    ]
