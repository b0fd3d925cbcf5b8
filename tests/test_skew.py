"""Tests for operator correctness and partition balance when a hot key has at least 1/3 of rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmill.operators.as_of import as_of_join
from reelmill.operators.frames import repeat_rows
from reelmill.operators.joins import lookup_join, repeated_lookup
from reelmill.operators.ordering import (
    PARTITION_ID_COL,
    add_global_row_number,
    add_row_number_per_group,
    sort_into_partitions,
)
from reelmill.session import settings
from reelmill.workspace import materialize
from tests.support import frame, rows_of


@pytest.fixture(autouse=True)
def many_tasks(spark, no_broadcasts):
    """Prevent AQE from coalescing the small test partitions into one."""
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        yield


def make_skewed_facts(spark, num_rows):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 2500)
    return spark.range(num_rows).select(
        key.alias("key"), F.xxhash64(row_id).alias("payload")
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    fact_df = make_skewed_facts(spark, 9000)
    dim_rows = [(key, "first") for key in range(1, 2000, 2)] + [
        (7, "second"),
        (None, "no key"),
    ]
    dim_df = frame(spark, {"key": "bigint", "name": "string"}, dim_rows)
    expected = rows_of(fact_df.join(dim_df, "key", how))
    assert rows_of(lookup_join(fact_df, dim_df, "key", how)) == expected


def test_lookup_join_balances_hot_and_null_keys(spark):
    fact_df = make_skewed_facts(spark, 90_000)
    dim_df = spark.range(2500).select(F.col("id").alias("key"), "id")
    assert get_max_partition_fraction(fact_df.join(dim_df, "key", "left")) > 0.33
    assert (
        get_max_partition_fraction(lookup_join(fact_df, dim_df, "key", "left")) < 0.15
    )


def test_hot_keys_are_computed_once_per_table(spark):
    fact_df = make_skewed_facts(spark, 900)
    dim_df = spark.range(9).toDF("key")
    first_files, second_files = (
        lookup_join(fact_df, dim_df, "key").inputFiles() for _ in range(2)
    )
    assert first_files == second_files != []


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_repeated_lookup_balances_hot_key(spark):
    fact_df = materialize(make_skewed_facts(spark, 900_000).dropna(), "facts")
    dim_df = spark.range(2500).select(F.col("id").alias("key"), F.lit(2).alias("value"))
    with repeated_lookup(fact_df, "key") as join:
        assert join(dim_df).agg(F.sum("value")).first() == (1_200_000,)
        assert get_max_partition_fraction(join(dim_df)) < 0.15


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaabc"), rng.randrange(5), row_id) for row_id in range(3000)]
    df = frame(spark, {"group": "string", "score": "int", "serial": "int"}, rows)
    order_by = [F.desc("score"), "serial"]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))

    expected_global = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert rows_of(add_global_row_number(df, order_by, "n")) == sorted(expected_global)

    group_counts, expected_per_group = Counter(), []
    for row in sorted_rows:
        group_counts[row[0]] += 1
        expected_per_group.append((*row, group_counts[row[0]]))
    assert rows_of(add_row_number_per_group(df, "group", order_by, "n")) == sorted(
        expected_per_group
    )

    partition_sizes = (
        sort_into_partitions(df, ["group", *order_by])
        .groupBy(PARTITION_ID_COL)
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 0.15 * len(rows)


@pytest.mark.parametrize(
    "short_history", [0, 10, 1000], ids=["sorted", "mixed", "arrays"]
)
def test_as_of_join_matches_brute_force(spark, short_history):
    rng = random.Random(2)
    events = [
        (rng.choice([1, 2, 2, 2, 3, 4, 5]), rng.randrange(200), n) for n in range(1500)
    ]
    versions = [(2, rng.choice([5, 5, 6, 180, 190]), n) for n in range(300)]
    versions += [(1, 150, 1), (3, 0, 2), (3, 100, 3), (5, 199, 4), (9, 0, 5)]

    def get_value_as_of(key, event_ts):
        candidates = [
            (ts, value) for k, ts, value in versions if k == key and ts <= event_ts
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = as_of_join(
        frame(spark, {"key": "int", "time": "int", "event": "int"}, events),
        frame(spark, {"key": "int", "time": "int", "value": "int"}, versions),
        "key",
        "time",
        short_history,
    )
    assert rows_of(joined_df) == sorted(
        (*event, get_value_as_of(*event[:2])) for event in events
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts_df = frame(
        spark, {"name": "string", "n": "bigint"}, [("a", 0), ("b", 1), ("c", 50_001)]
    )
    repeated_df = repeat_rows(counts_df, "n", chunk=10)
    assert rows_of(repeated_df.groupBy("name").count()) == [("b", 1), ("c", 50_001)]
    assert (
        get_max_partition_fraction(repeated_df)
        < 2 / spark.sparkContext.defaultParallelism
    )
