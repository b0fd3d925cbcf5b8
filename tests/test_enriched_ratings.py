"""Tests that the denormalised ratings table is built with a single deduplication."""

from datetime import date

from reelmill.plans.quality import enriched_ratings
from tests import odd_tables
from tests.costs import measure_shuffle


def test_ratings_are_shuffled_once_to_deduplicate_and_once_per_join(
    spark, no_broadcasts, tmp_path
):
    count = 10_000
    # The user profiles are synthetic.
    tables = {
        "ratings": [
            (1 + n % 20, 1 + n % 7, 3.0, n, date(2023, 1, 1)) for n in range(count)
        ],
        "movies": [(movie, "Title") for movie in range(1, 8)],
        "user_profiles": [(user, 30, "F", "writer", "00000") for user in range(1, 21)],
    }
    data_dir = odd_tables.write(tmp_path, tables)
    assert (
        count
        < measure_shuffle(
            spark, lambda: enriched_ratings(spark, data_dir)
        ).shuffled_rows
        < 4 * count
    )
