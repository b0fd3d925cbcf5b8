"""Tests for the cleaning rules and data quality reports."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.operators import quality
from reelmill.operators.cleaning import (
    clean_star_schema,
    clean_users,
    get_latest_ratings,
    valid_ratings,
)
from reelmill.schemas import LOADED_RATING, MOVIE, RATING, USER
from reelmill.sources.landing import Landing
from tests.support import frame, rows_of

numbers = st.sampled_from([None, -1, 0, 1, 2, 2**40])
texts = st.sampled_from([None, "", " ", "a", "B", "Ａ", "🎬"])


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(numbers, numbers, texts, texts, texts), min_size=20, max_size=60)
)
def test_deduplication_keeps_smallest_valid_profile_per_user(spark, profiles):
    valid_rows = [
        row for row in profiles if None not in row and row[0] > 0 and row[1] > 0
    ]
    min_by_user = {row[0]: row for row in sorted(valid_rows, reverse=True)}
    assert rows_of(clean_users(frame(spark, USER, profiles))) == sorted(
        min_by_user.values()
    )


def test_invalid_profiles_are_dropped_before_deduplication(spark):
    profiles = frame(spark, USER, [(1, age, "F", "cook", "1") for age in (0, 31, 25)])
    assert rows_of(clean_users(profiles)) == [(1, 25, "F", "cook", "1")]


def test_only_in_range_ratings_are_valid(spark):
    values = [None, float("nan"), float("inf"), 0.0, 0.99, 1.0, 3.5, 5.0, 5.5]
    ratings = frame(spark, RATING, [(1, 1, value, 0) for value in values])
    assert [row[2] for row in rows_of(valid_ratings(ratings))] == [1.0, 3.5, 5.0]


def test_drops_exact_duplicates_but_keeps_updated_ratings(spark):
    ratings = frame(
        spark, RATING, [(1, 1, 5.0, 1), (1, 1, 5.0, 1), (1, 1, 2.0, 9), (1, 1, 3.0, 9)]
    )
    assert valid_ratings(ratings).count() == 3
    assert rows_of(get_latest_ratings(ratings)) == [(1, 1, 3.0, 9)]


def test_cleaning_is_idempotent_and_order_independent(spark, odd_dir):
    raw = Landing(spark, odd_dir).star
    cleaned = clean_star_schema(raw)
    repartitioned = raw._make(df.repartition(5) for df in raw)
    expected = list(map(rows_of, cleaned))
    assert list(map(rows_of, clean_star_schema(cleaned))) == expected
    assert list(map(rows_of, clean_star_schema(repartitioned))) == expected


def test_rejected_and_clean_counts_sum_to_input_count(spark, odd_dir):
    raw = Landing(spark, odd_dir).star
    cleaned = clean_star_schema(raw)
    rejected = quality.get_rejected_rows(raw.ratings, cleaned.users, cleaned.movies)
    assert rejected.count() + cleaned.ratings.count() == raw.ratings.count()


def test_rejects_all_duplicates_except_earliest(spark):
    early, late = date(2023, 1, 1), date(2023, 1, 2)
    ratings = frame(
        spark, LOADED_RATING, [(1, 1, 4.0, 0, day) for day in [late, early] * 9000]
    )
    users = frame(spark, USER, [(1, 9, "", "", "")])
    movies = frame(spark, MOVIE, [(1, "")])
    rejected = quality.get_rejected_rows(ratings, users, movies)
    assert rows_of(rejected.groupBy("load_date", "reason").count()) == [
        (early, "duplicate", 8999),
        (late, "duplicate", 9000),
    ]
