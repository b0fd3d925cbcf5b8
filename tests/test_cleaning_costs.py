"""Tests that star schema cleaning holds the ratings in memory for only one deduplication."""

from datetime import date

from reelmill.plans.inspection import preview_rows
from tests import odd_tables
from tests.costs import measure_shuffle


def test_preview_deduplicates_ratings_once(spark, no_broadcasts, tmp_path):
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
    metrics = measure_shuffle(spark, lambda: preview_rows(spark, data_dir).collect())
    assert count < metrics.shuffled_rows < 4 * count
