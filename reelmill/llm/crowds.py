"""Prune the hot nodes (oversized buckets) of a MinHash forest without losing similar pairs.

Documents that share only boilerplate collide in nodes whose labels all derive from it, and
comparing them pairwise would be quadratic. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006)
avoids this with no loss of recall. With shingles sorted by ascending document frequency, two
similar documents must share a shingle in their prefixes. If that shingle is rare, it acts as a
small node of its own. If it is common, both prefixes include common shingles, and only such
documents remain in the hot node.

Near a hot node, many documents match on all but one of a tree's MinHash values, and the short label
of the remaining value often collides by chance. Nodes are therefore also split by full hash values.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.minhash_forest import MinHashForest, tree_shift
from reelmill.llm.workers import Batches, map_texts, text_udf
from reelmill.operators.joins import ROW_COUNT, lookup_join
from reelmill.workspace import materialize_phase, release


def refine_hot_nodes(
    docs: DataFrame, forest: MinHashForest, depth: int, max_node_size: int
) -> DataFrame:
    """Materialize refined `nodes` for each `doc_id`, preserving the forest's recall.

    `docs` must have `text`, `n_shingles`, `nodes` (at `depth`) and `quiet`, the subset of nodes
    with at most `max_node_size` documents. A shingle is rare if it occurs in at most
    `max_node_size` of the documents in hot nodes.
    """
    hot_docs = docs.filter(F.size("quiet") < F.size("nodes")).select("doc_id", "text")
    postings = map_texts(
        hot_docs,
        partial(_emit_shingle_postings, forest),
        "node bigint, holders array<bigint>",
    )
    counts = materialize_phase(_count_shingles(postings), "shingle-counts")

    min_overlap = F.greatest(F.floor(F.col("n_shingles") * forest.threshold), F.lit(1))
    prefix_len = F.col("n_shingles") - min_overlap + 1
    remaining_prefix_len = F.greatest(
        prefix_len - F.zeroifnull("n_private"), F.lit(0)
    ).cast("int")
    rare_shingles = F.coalesce("rare", F.array().cast("array<bigint>"))
    retained_nodes = F.when(
        F.size(rare_shingles) < remaining_prefix_len, F.col("nodes")
    ).otherwise(F.col("quiet"))

    def get_digest(node: Column) -> Column:
        return F.col("digests")[F.shiftright(node, tree_shift(depth)).cast("int")]

    digests_udf = text_udf(
        docs.sparkSession, partial(forest.node_digests, depth=depth), "array<long>"
    )
    refined_df = (
        docs.select(
            "doc_id",
            "n_shingles",
            "nodes",
            "quiet",
            digests_udf("text").alias("digests"),
        )
        .join(counts.filter(F.isnull("node")).drop("node", ROW_COUNT), "doc_id", "left")
        .join(
            _find_rare_shingles(
                postings, counts.filter(F.isnotnull("node")), max_node_size
            ),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            F.concat(
                F.transform(retained_nodes, get_digest),
                F.slice(rare_shingles, 1, remaining_prefix_len),
            ).alias("nodes"),
        )
    )
    refined_df = materialize_phase(refined_df, "thinned")
    release(counts)
    return refined_df


def _emit_shingle_postings(forest: MinHashForest, batches: Batches) -> Batches:
    """Yield one posting list per batch and shingle, to avoid shuffling boilerplate per document."""
    for batch in batches:
        shingles, offsets, doc_indices = forest.holders(batch["text"])
        doc_ids = pa.ListArray.from_arrays(offsets, batch["doc_id"].take(doc_indices))
        yield pa.record_batch({"node": shingles, "holders": doc_ids})


def _count_shingles(postings: DataFrame) -> DataFrame:
    """Count the documents per shared shingle and the shingles unique to each document.

    Shared shingles are keyed by `node`, with their document frequency in `ROW_COUNT`. Unique
    shingles are counted per `doc_id` in `n_private`.
    """
    is_unique = F.col(ROW_COUNT) == 1
    return (
        postings.groupBy("node")
        .agg(
            F.sum(F.size("holders")).alias(ROW_COUNT),
            F.min(F.col("holders")[0]).alias("doc_id"),
        )
        .groupBy(
            F.when(is_unique, F.col("doc_id")).alias("doc_id"),
            F.when(~is_unique, F.col("node")).alias("node"),
            ROW_COUNT,
        )
        .agg(F.count("*").alias("n_private"))
    )


def _find_rare_shingles(
    postings: DataFrame, shared_counts: DataFrame, max_doc_freq: int
) -> DataFrame:
    """Return the `rare` shared shingles of each `doc_id`, by ascending document frequency."""
    rare_counts = shared_counts.filter(F.col(ROW_COUNT) <= max_doc_freq).select(
        "node", ROW_COUNT
    )
    return (
        lookup_join(postings, rare_counts, "node", traffic=shared_counts)
        .select(
            F.explode("holders").alias("doc_id"),
            F.struct(ROW_COUNT, "node").alias("ranked"),
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("ranked"))["node"].alias("rare"))
    )
