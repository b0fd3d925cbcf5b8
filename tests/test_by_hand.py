"""Boundary tests for reports and scores, with hand-calculated expected values."""

from datetime import date

import pytest

from reelmill.operators import movies, timeline, users
from reelmill.operators.quality import count_rule_violations
from reelmill.operators.rules import mine_association_rules
from reelmill.schemas import MOVIE, MOVIE_GENRE, RATING, USER
from tests.support import frame, rows_of

SECONDS_PER_DAY = 86_400
FEBRUARY = 31 * SECONDS_PER_DAY
APRIL = 90 * SECONDS_PER_DAY


@pytest.fixture
def ratings(spark):
    return lambda *rows: frame(spark, RATING, rows).coalesce(1)


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_cumulative_average_splits_days_at_midnight(ratings):
    df = ratings(
        (1, 7, 5.0, 0), (2, 7, 3.0, SECONDS_PER_DAY - 1), (3, 7, 1.0, SECONDS_PER_DAY)
    )
    assert rows_of(timeline.compute_cumulative_averages(df)) == [
        (7, date(1970, 1, 1), 2, 2, 4.0),
        (7, date(1970, 1, 2), 1, 3, 3.0),
    ]


def test_burst_must_exceed_factor_times_lookback_average(ratings):
    # Two raters a day is exactly four times the baseline of one in two days, so it is not a burst.
    at_threshold = [
        (9, 1, 1.0, SECONDS_PER_DAY),
        (1, 1, 5.0, 3 * SECONDS_PER_DAY),
        (2, 1, 5.0, 3 * SECONDS_PER_DAY),
    ]
    empty_lookback = [
        (9, 2, 1.0, SECONDS_PER_DAY - 1),
        (1, 2, 5.0, 3 * SECONDS_PER_DAY),
        (2, 2, 4.0, 3 * SECONDS_PER_DAY),
    ]
    repeat_rater = [(1, 3, 5.0, 0), (1, 3, 5.0, 1)]
    df = ratings(*at_threshold, *empty_lookback, *repeat_rater)
    bursts = timeline.detect_rating_bursts(df, min_raters=2, factor=4, lookback_days=2)
    assert rows_of(bursts) == [(2, date(1970, 1, 4), 2, 0, 4.5, None)]


def test_genre_trend_counts_calendar_months_and_movies_without_genres(spark, ratings):
    df = ratings((1, 1, 5.0, 0), (2, 1, 3.0, 0), (1, 2, 1.0, 0), (3, 1, 2.0, FEBRUARY))
    df = df.union(ratings((4, 1, 1.0, APRIL)))
    assert rows_of(
        timeline.compute_genre_trend(df, frame(spark, MOVIE_GENRE, [(1, "", "War")]))
    ) == [
        ("War", "1970-01", 2, 4.0, 2 / 3, 2, 4.0),
        ("War", "1970-02", 1, 2.0, 1.0, -1, 10 / 3),
        ("War", "1970-04", 1, 1.0, 1.0, 1, 1.5),
    ]


def test_retention_counts_each_user_once_per_month(ratings):
    timestamps = {1: [0, APRIL, APRIL + 1], 2: [FEBRUARY - 1], 3: [FEBRUARY]}
    df = ratings(
        *((user, 1, 3.0, ts) for user in timestamps for ts in timestamps[user])
    )
    assert rows_of(timeline.retention(df)) == [
        ("1970-01", 0, 2, 2, 1.0),
        ("1970-01", 3, 1, 2, 0.5),
        ("1970-02", 0, 1, 1, 1.0),
    ]


def test_association_rules_at_min_support_and_confidence(ratings):
    liked_by = {9: [1, 2], 10: [1, 2, 3, 4], 11: [1, 2, 5, 6, 7], 12: [1, 8]}
    likes = ratings(
        *((user, movie, 5.0, 0) for movie in liked_by for user in liked_by[movie])
    )
    assert rows_of(mine_association_rules(likes, min_support=2)) == [
        ("10", 9, 2, 0.5, 2.0),
        ("10", 11, 2, 0.5, 0.8),
        ("10,11", 9, 2, 1.0, 4.0),
        ("9", 10, 2, 1.0, 2.0),
        ("9", 11, 2, 1.0, 1.6),
        ("9,10", 11, 2, 1.0, 1.6),
        ("9,11", 10, 2, 1.0, 2.0),
    ]


def test_histogram_median_and_stddev(ratings):
    df = ratings(
        *((1, 1, rating, 0) for rating in (1.0, 1.5, 4.5, 5.0)), (1, 2, 2.999, 0)
    )
    assert rows_of(movies.compute_rating_distribution(df)) == approx_rows(
        [
            (1, 4, 2, 0, 0, 1, 1, 3.0, (12.5 / 3) ** 0.5),
            (2, 1, 0, 1, 0, 0, 0, 2.999, None),
        ]
    )


def test_bayesian_average_ranks_many_good_ratings_above_one_perfect_rating(
    spark, ratings
):
    scores = {1: [5.0], 2: [4.5] * 4, 3: [1.0] * 4}
    df = ratings(*((1, movie, score, 0) for movie in scores for score in scores[movie]))
    titles = frame(spark, MOVIE, [(movie, "") for movie in scores])
    # The global mean is 3, so the prior adds 6 to each movie's rating sum.
    top_movies = movies.rank_movies_by_bayesian_average(
        df, titles, k=2, prior_ratings=2
    )
    assert rows_of(top_movies) == [(1, 2, "", 4.0, 4.5, 4), (2, 1, "", 3.6667, 5.0, 1)]


def test_cube_distinguishes_subtotal_from_occupation_named_all(spark, ratings):
    profiles = frame(spark, USER, [(1, 40, "F", "ALL", ""), (2, 41, "F", "all", "")])
    df = ratings((1, 1, 5.0, 0), (1, 2, 3.0, 0), (2, 1, 1.0, 0))
    cube = rows_of(users.build_demographic_cube(df, profiles))
    assert len(cube) == 12
    assert ("---", "all", "all", "all", 3, 2, 3.0) in cube
    assert ("--o", "all", "all", "all", 3, 2, 3.0) in cube
    assert ("ag-", "30-40", "F", "all", 2, 1, 4.0) in cube
    assert ("ag-", "41+", "F", "all", 1, 1, 1.0) in cube


def test_user_becomes_active_on_reaching_min_ratings(spark, ratings):
    profiles = frame(spark, USER, [(user, 30, "", "", "") for user in (1, 2, 3)])
    df = ratings((1, 1, 5.0, 30), (1, 1, 3.0, 10), (1, 2, 1.0, 20), (2, 1, 4.0, 5))
    assert rows_of(users.summarise_user_activity(df, profiles, min_ratings=2)) == [
        (1, 3, 2, 3.0, 10, 30, 20),
        (2, 1, 1, 4.0, 5, 5, None),
        (3, 0, 0, None, None, None, None),
    ]


def test_quality_rule_violations_are_counted_independently(spark, ratings):
    df = ratings(
        *[(0, 1, 5.5, 0)] * 3,
        (-1, 0, float("nan"), 0),
        (None, 1, 1.0, 0),
        (1, 1, 5.0, None),
    )
    profiles = frame(spark, USER, [(1, 0, "", "", "")])
    titles = frame(spark, MOVIE, [(1, None)])
    assert rows_of(count_rule_violations(df, profiles, titles)) == [
        ("missing_value", 3, 6),
        ("movie_id_below_1", 1, 6),
        ("rating_out_of_range", 3, 6),
        ("repeated_row", 2, 6),
        ("unknown_movie", 1, 6),
        ("unknown_user", 4, 6),
        ("user_id_below_1", 4, 6),
        ("user_id_zero", 3, 6),
    ]
