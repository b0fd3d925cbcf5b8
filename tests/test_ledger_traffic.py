"""Tests that shuffle volume scales with the incremental load, not the stored history."""

from reelmill.sinks.monthly import RatingLedger, get_month_partitions
from tests.costs import measure_shuffle
from tests.support import rows_of


def test_duplicates_across_all_months_do_not_shuffle_history(
    spark, no_broadcasts, tmp_path
):
    count = 30_000
    ledger = RatingLedger(spark, str(tmp_path))
    ratings = spark.range(-100, count + 1000).selectExpr(
        "1 + abs(id) user_id", "7L movie_id", "3D rating", "id * 1000 ts"
    )
    history = ratings.filter(f"user_id <= {count}")
    batch = ratings.filter("user_id % 100 = 1")
    ledger.append(1, history, get_month_partitions(history))

    metrics = measure_shuffle(
        spark, lambda: ledger.append(2, batch, get_month_partitions(batch))
    )
    assert 0 < metrics.shuffled_rows < count / 10
    inserted = ledger.append(2, batch, get_month_partitions(batch))
    assert rows_of(inserted) == rows_of(batch.filter(f"user_id > {count}"))
