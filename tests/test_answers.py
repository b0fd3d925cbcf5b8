"""Tests for boundary values and ties in the five standard queries and their wide-column format."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from reelmill.functions.stars import rounded_mean
from reelmill.functions.text import row_key
from reelmill.operators import cells
from reelmill.operators.genres import favourite_genres, genre_counts
from reelmill.operators.movies import (
    get_top_movies,
    movie_averages,
    compute_rating_statistics,
)
from reelmill.operators.users import SCIENTISTS, UNDER_20
from reelmill.schemas import CELL_PUT, MOVIE, MOVIE_GENRE, RATING, USER
from tests.support import frame, rows_of


def make_ratings(spark, ratings_by_movie):
    rows = [
        (user_id, movie_id, rating, 0)
        for movie_id, ratings in ratings_by_movie.items()
        for user_id, rating in enumerate(ratings, start=1)
    ]
    return frame(spark, RATING, rows)


def test_means_are_rounded_half_up(spark):
    cases = [
        (total, count)
        for count in (3, 32, 160, 800)
        for total in range(count, 5 * count + 1)
    ]
    cases.append((5 * 10**13 - 5 * 10**8, 10**13))
    totals = frame(spark, {"total": "bigint", "n": "bigint"}, cases)
    for total, count, mean in totals.select(
        "*", rounded_mean(totals.total, totals.n)
    ).collect():
        assert mean == float(
            (Decimal(total) / count).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_fractional_ratings_sum_exactly(spark, partitions):
    ratings = make_ratings(spark, {1: [1.1] * 1999 + [1.2], 2: [4.00005]}).repartition(
        partitions
    )
    means = compute_rating_statistics(ratings).select("movie_id", "avg_rating")
    assert rows_of(means) == [(1, 1.1001), (2, 4.0001)]


def test_top_movies_break_ties_by_count_then_title_then_id(spark):
    ratings = {
        1: [4.00004],
        2: [4.00001] * 2,
        3: [4.0],
        4: [4.0],
        5: [4.0],
        6: [5.0],
        99: [5.0],
    }
    titles = {1: "z", 2: "z", 3: "a", 4: "B", 5: "B", 6: "", 7: "unrated"}
    averages = movie_averages(
        make_ratings(spark, ratings), frame(spark, MOVIE, titles.items())
    )
    top_movies = get_top_movies(averages).select("rank", "movie_id")
    assert rows_of(top_movies) == list(enumerate([6, 2, 4, 5, 3, 1], start=1))


def test_favourite_genres(spark):
    two_genres, no_genre, unknown_movie = 1, 2, 3
    history = {
        49: [two_genres] * 49 + [unknown_movie],
        50: [two_genres] * 2 + [no_genre] * 48,
        60: [no_genre] * 60,
    }
    ratings = frame(
        spark,
        RATING,
        [
            (user, movie, 1.0, ts)
            for user, ids in history.items()
            for ts, movie in enumerate(ids)
        ],
    )
    genres = frame(
        spark, MOVIE_GENRE, [(two_genres, "", "unknown"), (two_genres, "", "Western")]
    )
    movies = frame(spark, MOVIE, [(two_genres, ""), (no_genre, "")])
    favourites = favourite_genres(genre_counts(ratings, genres, movies))
    assert rows_of(favourites) == [(50, 50, "Western", 2)]


def test_cohort_boundaries(spark):
    profiles = [
        (19, "pupil"),
        (20, "pupil"),
        *((age, "SCIENTIST") for age in (29, 30, 40, 41)),
    ]
    profiles += [(35, job) for job in ("scientist ", "data scientist", "SCİENTIST")]
    users = frame(spark, USER, [(1, age, "F", job, "") for age, job in profiles])
    assert rows_of(UNDER_20.members(users).select("age")) == [(19,)]
    assert rows_of(SCIENTISTS.members(users).select("age")) == [(30,), (40,)]


def test_rows_round_trip_through_cells(spark):
    users = frame(
        spark, USER, [(2**40, 24, "", None, "05201"), (2, None, "F", " cook", "")]
    )
    schema = {name: USER[name] for name in ("age", "gender", "occupation", "zip")}
    user_cells = cells.to_cells(users, row_key("user", "user_id"), list(schema))
    assert user_cells.count() == 6
    assert rows_of(cells.from_cells(user_cells, schema)) == [
        ("user_1099511627776", 24, "", None, "05201", False),
        ("user_2", None, "F", " cook", "", False),
    ]


def test_means_are_serialised_with_minimal_decimals(spark):
    means = spark.range(10_000, 50_001).withColumn("mean", F.col("id") / 10_000)
    for cell in cells.to_cells(means, F.col("id"), ["mean"]).collect():
        assert cell.cell_value == repr(cell.row_key / 10_000)


def test_scan_limit_counts_row_keys_in_byte_order(spark):
    puts = [
        (1, "top", f"rank_{n}", "info", name, "", 0)
        for n in range(1, 11)
        for name in "ab"
    ]
    scanned = cells.scan_cells(frame(spark, CELL_PUT, puts), row_limit=3)
    assert rows_of(scanned.groupBy("key_position", "row_key").count()) == [
        (1, "rank_1", 2),
        (2, "rank_10", 2),
        (3, "rank_2", 2),
    ]
