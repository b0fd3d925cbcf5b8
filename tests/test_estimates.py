"""Tests that approximate jobs stay within their documented error bounds."""

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from reelmill.operators import sketches
from reelmill.plans import estimates, estimates_sql
from reelmill.schemas import MOVIE_GENRE
from tests.support import frame, rows_of, run_duckdb_query


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_raters(spark, data_dir):
    exact = sorted(run_duckdb_query(estimates_sql.EXACT_DISTINCT_RATERS, data_dir).rows)
    estimated = rows_of(estimates.approx_distinct_raters(spark, data_dir))
    assert estimated == [
        (*key, pytest.approx(raters, rel=0.05, abs=2)) for *key, raters in exact
    ]


def test_activity_quantiles(spark, data_dir):
    exact = dict(
        run_duckdb_query(estimates_sql.RATINGS_PER_USER_BY_OCCUPATION, data_dir).rows
    )
    estimated = rows_of(estimates.approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == list(
        product(sorted(exact), (50, 75, 90, 95, 99))
    )
    for occupation, percentile, user_count, value in estimated:
        counts = exact[occupation]
        assert user_count == len(counts)
        assert value in counts
        assert (
            100 * sum(count < value for count in counts)
            <= (percentile + 0.5) * user_count
        )
        assert (
            100 * sum(count <= value for count in counts)
            >= (percentile - 0.5) * user_count
        )


def assert_dominant_movies(estimated, exact):
    total = sum(exact.values())
    reported = {row.movie_id: row for row in estimated.collect()}
    assert {
        movie for movie, count in exact.items() if count > 0.001 * total
    } <= reported.keys()
    for movie, row in reported.items():
        assert exact[movie] >= 0.0005 * total
        assert abs(row.row_estimate - exact[movie]) <= 0.0005 * total
        assert row.total_rows == total


def test_most_rated_movies(spark, data_dir):
    exact = dict(run_duckdb_query(estimates_sql.EXACT_ROWS_PER_MOVIE, data_dir).rows)
    assert_dominant_movies(estimates.approx_most_rated_movies(spark, data_dir), exact)


def test_most_rated_movies_with_far_more_movies_than_counters(spark):
    long_tail = F.floor(F.pow(10, F.pmod(F.xxhash64("id"), F.lit(10**9)) / 10**8))
    ratings = spark.range(400_000).select(long_tail.alias("movie_id"))
    exact = dict(ratings.groupBy("movie_id").count().collect())
    assert len(exact) > 200_000
    assert_dominant_movies(sketches.find_heavy_hitter_movies(ratings, shards=1), exact)


def assert_overlaps(estimated, exact):
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, intersection, union), expected in zip(estimated, exact, strict=True):
        assert 0 <= intersection <= union
        assert (intersection, union) == pytest.approx(
            expected[2:], abs=max(2, expected[3] / 20)
        )


def test_genre_audience_overlap(spark, data_dir):
    exact = sorted(
        run_duckdb_query(estimates_sql.EXACT_GENRE_AUDIENCE_OVERLAP, data_dir).rows
    )
    assert_overlaps(
        rows_of(estimates.approx_genre_audience_overlap(spark, data_dir)), exact
    )


def test_audience_estimates_with_cardinality_far_above_sketch_size(spark):
    genres = frame(
        spark, MOVIE_GENRE, [(0, "", "A"), (1, "", "A"), (1, "", "B"), (2, "", "C")]
    )
    ratings = spark.range(300_000).selectExpr(
        "id user_id", "id % 3 movie_id", "id * 30 ts"
    )
    exact = [
        ("A", "B", 100_000, 200_000),
        ("A", "C", 0, 300_000),
        ("B", "C", 0, 200_000),
    ]
    assert_overlaps(rows_of(sketches.estimate_genre_overlap(ratings, genres)), exact)

    rater_counts = sketches.estimate_distinct_raters(
        sketches.build_monthly_rater_sketches(ratings, genres)
    )
    totals = [row[2] for row in rows_of(rater_counts) if row[1] == "all"]
    assert totals == pytest.approx([200_000, 100_000, 100_000], rel=0.05)


def test_similar_users(spark, data_dir, empty_dir):
    exact = set(run_duckdb_query(estimates_sql.EXACT_SIMILAR_USERS, data_dir).rows)
    estimated = rows_of(estimates.approx_similar_users(spark, data_dir))
    assert exact or data_dir == empty_dir
    assert len(estimated) == len(exact.intersection(estimated))
    assert len(exact) - len(estimated) <= math.ceil(len(exact) / 10)
