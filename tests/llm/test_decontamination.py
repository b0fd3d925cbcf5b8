"""Tests that winnowing gives the same results as a brute-force comparison of every window."""

import random
import re

import pytest

from reelmill.llm.decontamination import find_contamination
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import frame, rows_of

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated"]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def assert_equals_brute_force(spark, rows, items, window=10, **options):
    docs_df = add_conflicting_columns(
        documents(spark, rows), "n_hit", "hit_words", "item_id"
    )
    benchmark_df = add_conflicting_columns(
        frame(spark, BENCHMARK_SCHEMA, items), "doc_id"
    )
    result_df = find_contamination(docs_df, benchmark_df, window, **options).select(
        *RESULT_COLUMNS
    )
    assert rows_of(result_df) == [
        (doc_id, *brute_force_contamination(text, items, window))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"window": 6, "gram": 1}, {"window": 7, "gram": 7}, {"shard_bytes": 400}],
    ids=["usual", "short grams", "whole windows", "several shards"],
)
def test_matches_brute_force_on_repetitive_texts(spark, no_broadcasts, options):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("aab", k=rng.randrange(40)))) for n in range(150)]
    items = [
        (n % 25, ", ".join(rng.choices("AbB", k=rng.randrange(6, 22))))
        for n in range(30)
    ]
    assert_equals_brute_force(spark, rows, items, **options)


def test_matches_brute_force_at_window_boundaries_and_on_edge_cases(spark):
    rng = random.Random(1)
    item_words = [f"q{n}" for n in range(30)]
    filler = generate_text(rng, 40)
    texts = [
        *(
            " ".join([filler, *item_words[i : i + n], filler])
            for i in range(21)
            for n in (9, 10)
        ),
        f"{generate_text(rng, 200_000)} {'-'.join(item_words).upper()}",
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        "ÉCOLE, école; solo!",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, "solo"), (None, "solo")]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words)),
        (3, "École"),
        (4, "Solo"),
        (4, "Solo"),
    ]
    assert_equals_brute_force(
        spark, rows, [*items, (None, "one"), (5, None), (6, ""), (7, "?!")]
    )


def test_empty_tables(spark):
    assert_equals_brute_force(spark, [(1, "some words")], [])
    assert_equals_brute_force(spark, [(1, "some words")], [(None, "words")])
    assert_equals_brute_force(spark, [], [(1, "some words")])
