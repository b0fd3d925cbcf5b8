"""Tests for suffix automata and span removal against a brute-force n-gram lookup."""

import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import substring_dedup
from reelmill.llm.passage_routing import route_passages
from reelmill.llm.substring_dedup import ShardingConfig, remove_repeated_spans
from reelmill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    split,
    add_conflicting_columns,
)
from tests.support import rows_of

SHARDINGS = {
    "broadcast": ShardingConfig(shard_words=20_000),
    "routed": ShardingConfig(shard_words=5000, broadcast_words=0),
    "common anchors and busy shards": ShardingConfig(
        shard_words=500, broadcast_words=0, common_anchor=4
    ),
}
parametrize_sharding = pytest.mark.parametrize(
    "sharding", SHARDINGS.values(), ids=SHARDINGS
)


@given(
    st.lists(st.text("abc", max_size=14), max_size=6),
    st.text("abcd"),
    st.integers(0, 4),
)
@settings(deadline=None, max_examples=400)
def test_matching_statistics_match_naive_search(passages, text, cutoff_id):
    automaton = SuffixAutomaton((i // 2, passage) for i, passage in enumerate(passages))
    earlier_text = "|".join(passages[: 2 * cutoff_id])
    expected = [
        max(
            length
            for length in range(end + 1)
            if text[end - length : end] in earlier_text
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(automaton.matching_statistics(text, cutoff_id)) == expected


def brute_force_dedup(rows, size):
    def build_ngrams(words):
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in build_ngrams(split(text)) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split(text)
        doc_ngrams = enumerate(build_ngrams(words) if doc_id is not None else ())
        removed_positions = {
            i + n
            for i, ngram in doc_ngrams
            if min_id_by_ngram[ngram] < doc_id
            for n in range(size)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def assert_equals_brute_force(spark, rows, size, sharding):
    docs = add_conflicting_columns(
        documents(spark, rows), "version", "spans", "start", "n_words"
    )
    actual = remove_repeated_spans(docs, size, sharding).drop("removed_spans").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        brute_force_dedup(rows, size), key=repr
    )


@parametrize_sharding
def test_handles_injected_duplicates_and_edge_case_rows(spark, no_broadcasts, sharding):
    rng = random.Random(0)
    footer = generate_text(rng, 30)
    long_text = generate_text(rng, 20_000)
    texts = [
        f"{generate_text(rng, 20)}\n{footer}\t{generate_text(rng, rng.randrange(3))}"
        for _ in range(40)
    ]
    for length in (12, 13, 14):
        shared_passage = " ".join(f"s{length}-{n}" for n in range(length))
        texts += [f"{n} {shared_passage} {n}" for n in range(2)]
    intra_doc_repeat = generate_text(rng, 20)
    texts += [
        long_text,
        make_near_duplicate(rng, long_text, 300),
        footer.upper(),
        f"{intra_doc_repeat} {intra_doc_repeat}",
    ]
    texts += [
        "la " * 500,
        "la " * 14,
        "la di " * 40,
        "di la " * 7,
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts, strict=True))
    duplicate_id_text = generate_text(rng, 20)
    rows += [
        rows[0],
        (None, footer),
        (2**62, footer),
        (500, duplicate_id_text),
        (500, f"{footer} {duplicate_id_text}"),
    ]
    assert_equals_brute_force(spark, rows, 13, sharding)


@parametrize_sharding
def test_handles_texts_with_frequent_short_repeats(spark, sharding):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(120)]
    assert_equals_brute_force(spark, rows, 8, sharding)


def test_spans_are_maximal_and_matched_against_original_text(spark):
    texts = ["a b c d", "x a b c y", "b c y q b c d a b c"]
    deduplicated_df = remove_repeated_spans(
        documents(spark, enumerate(texts)), min_words=3
    )
    assert rows_of(deduplicated_df.select("doc_id", "removed_spans", "kept_text")) == [
        (0, [], "a b c d"),
        (1, [(1, 4)], "x y"),
        (2, [(0, 3), (4, 10)], "q"),
    ]


def test_handles_empty_texts_and_empty_input(spark):
    assert_equals_brute_force(spark, [(1, None), (2, "")], 13, ShardingConfig())
    assert_equals_brute_force(spark, [], 13, ShardingConfig())


def test_exact_duplicates_share_a_single_route(spark):
    text = generate_text(random.Random(2), 60)
    duplicates_df = documents(spark, enumerate([text] * 200)).selectExpr(
        "doc_id", "text", "0L version"
    )
    passages_df = route_passages(duplicates_df, 13, common_anchor=4)
    assert passages_df.select("route").distinct().count() == 1
    origins_df = passages_df.selectExpr("explode(places.doc_id)", "origin").distinct()
    assert origins_df.count() == 199


def test_ngrams_sharing_only_a_common_phrase_are_excluded_from_shards(spark):
    def make_unique_text(prefix, doc_id):
        return " ".join(f"{prefix}{doc_id}-{n}" for n in range(7))

    phrase = "as far as we can tell"
    rows = [
        (n, f"{make_unique_text('a', n)} {phrase} {make_unique_text('b', n)}")
        for n in range(300)
    ]
    rows += [(300 + n, text) for n, text in rows[:3]]
    sharding = ShardingConfig(shard_words=500, broadcast_words=0, common_anchor=4)
    original_spans_by_routing = substring_dedup._spans_by_routing
    reference_counts = []

    def record_reference_count(reference, *args):
        reference_counts.append(reference.count())
        return original_spans_by_routing(reference, *args)

    with patch.object(substring_dedup, "_spans_by_routing", record_reference_count):
        assert_equals_brute_force(spark, rows, 13, sharding)
    assert 3 <= reference_counts[0] <= 3 * 8
