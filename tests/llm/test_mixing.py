"""Tests for source mixing: hand-computed targets, token budgets and sampling probabilities."""

import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from reelmill.llm import queries
from reelmill.llm.mixing import mix_sources, repeat_copies
from reelmill.session import settings
from tests.llm.support import split, add_conflicting_columns
from tests.support import frame, rows_of

SIZED_DOC_SCHEMA = {
    "doc_id": "bigint",
    "source": "string",
    "tokens": "bigint",
    "merit": "double",
}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def mixed(spark, rows, weights=(5, 2, 1), **options):
    docs = add_conflicting_columns(
        frame(spark, SIZED_DOC_SCHEMA, rows), "size", "Target", "epochs", "quality"
    )
    return mix_sources(docs, F.col("tokens"), F.col("merit"), weights, **options)


def assert_near_targets(rows):
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        copies = [row.copies for row in source_rows]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert max(copies) <= min(3, min(copies) + 1)


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"B": 10, "a": 100, "b": 800, "é": 0, None: 90}
    rows = [
        (n, source, size // 10, 1.0)
        for source, size in sizes.items()
        for n in range(10)
    ]
    actual = mixed(spark, rows).collect()
    # Weights are 5, 2, 1, 5, 2. B and é are capped first; their excess then caps a and null too.
    expected = {"B": 30, "a": 300, "b": 400, "é": 0, None: 270}
    assert {row.source: row.target for row in actual} == pytest.approx(expected)
    assert_near_targets(actual)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(
    spark, no_broadcasts
):
    rng = random.Random(0)
    sources = ["hot"] * 4000 + ["small"] * 500 + ["unnamed"] * 20
    rows = [
        (n, s, rng.randrange(1, 50), 3.0 if n % 2 else 1.0)
        for n, s in enumerate(sources)
    ]
    options = {"weights": {"hot": 1, "small": 2}, "budget_share": 0.25}
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = sorted(mixed(spark, rows, **options).collect())
    assert actual == sorted(mixed(spark, rows[::-1], **options).collect())
    assert_near_targets(actual)
    assert {row.copies for row in actual if row.source == "small"} == {1, 2}
    assert {row.copies for row in actual if row.source == "unnamed"} == {0}

    # The probability of dropping a document decays exponentially with its quality.
    low_quality_drop_rate, high_quality_drop_rate = (
        fmean(r.copies == 0 for r in actual[:4000] if r.merit == m) for m in (1, 3)
    )
    assert high_quality_drop_rate == pytest.approx(low_quality_drop_rate**3, abs=0.05)


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (n, "a", 10, quality)
        for n, quality in enumerate([None, 0.0, -1.0, float("nan")])
    ]
    valid_rows = [
        (None, "a", 10, 1e-300),
        (5, "a", 10, 1.0),
        (5, "a", 10, 1.0),
        (6, "a", 10, 1e300),
    ]
    mixed_df = mixed(
        spark, [*invalid_rows, *valid_rows, (7, "a", None, 1.0)], budget_share=0.5
    )
    sampled_rows = rows_of(mixed_df.filter("taken > 0").select("doc_id", "taken"))
    assert sampled_rows == [(5, 10), (5, 10), (6, 10), (None, 10)]
    assert mixed_df.count() == 9
    assert rows_of(mixed(spark, [(1, None, 0, 1.0)]).select("target", "taken")) == [
        (0.0, 0)
    ]
    assert mixed(spark, []).collect() == []


def test_copies_are_exploded_into_rows_up_to_epoch_cap(spark):
    repeated_df = repeat_copies(mixed(spark, [(1, "a", 2**40, 1.0)], budget_share=10))
    assert rows_of(repeated_df.select("doc_id", "epoch")) == [(1, 1), (1, 2), (1, 3)]


def test_report_targets_sum_to_total_word_count(spark, medium_dir):
    actual = queries.source_mix(spark, medium_dir).collect()
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    sizes = Counter({doc.doc_id: len(split(doc.text)) for doc in docs})
    assert {row.doc_id: row.size for row in actual} == sizes
    assert sum({row.source: row.target for row in actual}.values()) == pytest.approx(
        sizes.total()
    )
    assert_near_targets(actual)
