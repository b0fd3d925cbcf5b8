"""Undirected graphs as DataFrames: `nodes` has a `node` column; `edges` has `node_a` and `node_b`.

Each iteration is materialized to shared storage until the next one completes. This truncates the
lineage, so losing an executor requires recomputing at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import ROW_COUNT, lookup_join, lookup_join_pair
from reelmill.workspace import materialize_phase, materialize, release


def symmetrise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit each edge in both directions in a single pass."""
    reversed_edge = F.struct(
        F.col(dst_col).alias(src_col), F.col(src_col).alias(dst_col)
    )
    other_cols = (name for name in edges.columns if name not in (src_col, dst_col))
    return edges.select(
        F.inline(F.array(F.struct(src_col, dst_col), reversed_edge)), *other_cols
    )


def canonicalise_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Convert `(node, label)` to `(node, group, size)`, where `group` is the smallest member id.

    Labels must be node ids. An unlabelled node forms a singleton group.
    """
    label = F.coalesce("label", "node").alias("label")
    members = materialize(
        nodes.join(labels, "node", "left").select("node", label), "members"
    )
    groups = members.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return lookup_join(members, groups, "label").select("node", "group", "size")


def remap_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace labels using a `(node, label)` mapping, leaving unmapped labels unchanged."""
    targets = mapping.select(
        F.col("node").alias("label"), F.col("label").alias("onward")
    )
    label = F.coalesce("onward", "label").alias("label")
    return materialize(
        lookup_join(labels, targets, "label", "left").select("node", label), "labels"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with the smallest node id (`group`) and the `size` of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration draws a new
    pseudo-random order and merges every node into the minimum of itself and its neighbours. This
    removes a constant fraction of the nodes, so even a long chain takes a logarithmic number of
    iterations, each on a smaller graph than the last.

    The input edges are computed twice and never materialized; a clique collapses in one iteration.
    """
    mappings: list[DataFrame] = []
    edges = edges.filter(F.col("node_a") != F.col("node_b"))
    while not mappings or not edges.isEmpty():
        mapping = materialize_phase(
            _find_min_neighbours(edges, seed=len(mappings)), "merges"
        )
        mappings.append(mapping)
        labelled_edges = lookup_join_pair(
            edges, mapping.drop(ROW_COUNT), "node", traffic=mapping
        )
        contracted_edges = labelled_edges.filter(
            F.col("label_a") != F.col("label_b")
        ).select(
            F.least("label_a", "label_b").alias("node_a"),
            F.greatest("label_a", "label_b").alias("node_b"),
        )
        edges, previous_edges = (
            materialize_phase(contracted_edges.distinct(), "edges"),
            edges,
        )
        release(previous_edges)

    labels = mappings.pop()
    for earlier_mapping in reversed(mappings):
        labels, previous_labels = (
            remap_labels(earlier_mapping.drop(ROW_COUNT), labels),
            labels,
        )
        release(earlier_mapping, previous_labels)
    components = canonicalise_labels(nodes, labels)
    release(edges, labels)
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("order"),
            F.col(node_col).alias("node"),
        )
        for node_col in ("node_a", "node_b")
    )
    return (
        symmetrise_edges(edges, "node_a", "node_b")
        .groupBy(F.col("node_a").alias("node"))
        .agg(
            F.min(F.least(*endpoints))["node"].alias("label"),
            F.count("*").alias(ROW_COUNT),
        )
    )
