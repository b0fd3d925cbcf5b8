"""Tests that modularity optimisation shuffles edges once per iteration and splits hub nodes."""

from itertools import combinations

import pytest

from reelmill.operators import communities
from tests.costs import measure_shuffle
from tests.support import frame, rows_of

EDGE_SCHEMA = {"node_a": "bigint", "node_b": "bigint", "weight": "bigint"}


def test_each_iteration_shuffles_edges_once(spark, no_broadcasts):
    edges = [
        (a, b, 10**6 if a // 2 == b // 2 else 1) for a, b in combinations(range(120), 2)
    ]
    graph = frame(spark, EDGE_SCHEMA, edges)
    results = []
    metrics = measure_shuffle(
        spark,
        lambda: results.append(communities.optimise_modularity(graph, tolerance=2)),
    )
    labels = dict(results[0].labels.collect())
    assert all(labels[node] == labels[node ^ 1] for node in range(120))
    assert results[0].modularity == pytest.approx(1 - 1 / 60, abs=1e-3)
    assert metrics.shuffled_rows < 6 * 2 * len(edges)


def test_splitting_hub_node_does_not_change_result(spark):
    edges = [(a, b, 50 + a) for a, b in combinations(range(12), 2) if a // 3 == b // 3]
    graph = frame(
        spark, EDGE_SCHEMA, [*edges, (5, 5, 7), *((99, n, 1 + n) for n in range(12))]
    )
    unsplit = communities.optimise_modularity(graph, tolerance=2)
    split = communities.optimise_modularity(graph, tolerance=2, hub_arcs=5)
    assert (rows_of(split.labels), split.modularity) == (
        rows_of(unsplit.labels),
        unsplit.modularity,
    )
