"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from reelmill.llm import queries
from reelmill.llm.minhash_forest import MinHashForest
from reelmill.llm.near_duplicates import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    split,
    strings,
    add_conflicting_columns,
)
from tests.support import rows_of


def find_similar_pairs(texts: dict) -> dict:
    def build_shingles(text):
        words = split(text and text.lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}

    shingle_sets = sorted(
        (doc_id, build_shingles(text)) for doc_id, text in texts.items()
    )
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    scores = {
        (a, b): overlap / (total - overlap)
        for a, b, overlap, total in overlaps
        if overlap
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def compute_expected_clusters(texts: dict) -> list[tuple]:
    pairs, clusters = find_similar_pairs(texts), {doc_id: {doc_id} for doc_id in texts}
    for a, b in pairs:
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (n, min(clusters[n]), sum(n in pair for pair in pairs)) for n in sorted(texts)
    ]


@pytest.fixture(scope="module")
def corpus() -> dict:
    rng = random.Random(0)
    common_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 200)]
    long_text = generate_text(rng, 30_000)
    for _ in range(25):
        edit_chain.append(make_near_duplicate(rng, edit_chain[-1], 3))
    suffixes = [generate_text(rng, size) for size in range(5, 125, 4)]
    unique_words = [f"w{n}" for n in range(104)]
    texts = [
        *(make_near_duplicate(rng, common_text, rng.randrange(4)) for _ in range(70)),
        *edit_chain,
        *(f"{common_text} {suffix}" for suffix in suffixes),
        *(
            make_near_duplicate(rng, f"{common_text} {suffix}", 4)
            for suffix in suffixes
        ),
        *(" ".join(unique_words[:size]) for size in (104, 84, 83)),
        *(generate_text(rng, 60) for _ in range(30)),
        *(
            long_text,
            make_near_duplicate(rng, long_text, 200),
            "Two  WORDS",
            "two\nwords",
            "two words more",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    return dict(
        zip([2**62, *rng.sample(range(-200, 200), len(texts) - 1)], texts, strict=True)
    )


@pytest.mark.parametrize(
    "page_texts", [512, 8], ids=["whole groups", "groups in tiles"]
)
def test_pairs_and_clusters_match_brute_force(spark, no_broadcasts, corpus, page_texts):
    docs = add_conflicting_columns(
        documents(spark, corpus.items()), "class_id", "sketch", "page", "low"
    )
    join = JaccardJoin(docs, page_texts=page_texts)
    assert rows_of(join.classes().drop("digest")) == compute_expected_clusters(corpus)

    representatives = {
        row.representative: corpus[row.doc_id] for row in join.members().collect()
    }
    assert all(corpus[doc_id] == text for doc_id, text in representatives.items())
    expected = [
        (*pair, score) for pair, score in find_similar_pairs(representatives).items()
    ]
    assert min(score for *_, score in expected) == 0.8
    assert rows_of(join.pairs()) == expected


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    """At this page size, comparing all pairs would require half a million tiles."""
    rng, cluster_size = random.Random(2), 8000
    original = generate_text(rng, 120)
    docs = documents(
        spark, [(n, make_near_duplicate(rng, original, 1)) for n in range(cluster_size)]
    )
    clusters_df = JaccardJoin(docs, page_texts=8).classes()
    assert rows_of(clusters_df.groupBy("class_id", "n_links").count()) == [
        (0, cluster_size - 1, cluster_size)
    ]


def test_texts_that_share_only_boilerplate_are_not_compared(spark):
    rng, n_pairs = random.Random(3), 10
    boilerplate = generate_text(rng, 100)
    texts = [f"{boilerplate} {generate_text(rng, 50)}" for _ in range(2000)]
    texts += [make_near_duplicate(rng, text, 1) for text in texts[:n_pairs]]
    join = JaccardJoin(documents(spark, enumerate(texts)), page_texts=8)
    assert rows_of(join.pairs().drop("jaccard")) == [
        (n, 2000 + n) for n in range(n_pairs)
    ]
    assert join._tiling.tiles(within_cores=True).count() < len(texts) / 4


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b"), (3, "c"), (3, "d")]
    clusters_df = JaccardJoin(documents(spark, rows)).classes().drop("digest")
    assert rows_of(clusters_df) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    assert JaccardJoin(documents(spark, [])).classes().collect() == []


def test_prefix_depth_adapts_to_target_and_measured_recall():
    assert [
        MinHashForest(recall=recall).depth_for({}) for recall in (0.99, 0.9999, 0.99999)
    ] == [7, 6, 5]
    assert MinHashForest(threshold=0.6).depth_for({}) < MinHashForest().depth_for({})
    assert MinHashForest(recall=0.99).depth_for({7: 900, 6: 50, 4: 45, 1: 5}) == 4
    with pytest.raises(ValueError, match="trees"):
        MinHashForest(threshold=0.1, trees=2)


def test_probe_recall_matches_theoretical_recall():
    rng = random.Random(1)
    forest = MinHashForest(trees=4, recall=0.5)
    texts = strings(" ".join(str(rng.random()) for _ in range(54)) for _ in range(3000))
    depths = forest.sketch(texts).field("probe_depth").to_numpy()
    for depth in (2, 4, 7):
        assert np.mean(depths >= depth) == pytest.approx(
            forest.expected_recall(depth), abs=0.03
        )


def test_report_matches_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    expected = compute_expected_clusters(dict(docs.collect()))
    assert any(n_links for *_, n_links in expected)
    assert rows_of(queries.near_duplicate_classes(spark, small_dir)) == expected
