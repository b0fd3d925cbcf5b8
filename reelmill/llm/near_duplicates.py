"""Find near-duplicates with a self-join on the Jaccard similarity of word shingles.

1. Compute each text's MinHash forest paths and deduplicate identical texts.
2. Shorten the prefix that candidate pairs must share until the target recall is reached.
3. Group texts that share a prefix into tiles of bounded size (see `tiling`).
4. Verify each tile's candidates exactly within one task. Very large groups are split across tasks,
   which count their pairs without materializing them.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.columns import sanitize_text
from reelmill.llm.minhash_forest import SKETCH_SCHEMA, MinHashForest
from reelmill.llm.tiling import PAGE_TEXTS, Tiling
from reelmill.llm.workers import text_udf
from reelmill.operators.graph import connected_components
from reelmill.operators.joins import ROW_COUNT, lookup_join
from reelmill.operators.ordering import min_row_per_key
from reelmill.workspace import materialize_phase, release

_PAIRS_SCHEMA = "doc_a bigint, doc_b bigint, jaccard double"
_SUMMARY_SCHEMA = "doc_id bigint, root bigint, n_links bigint"


class JaccardJoin:
    """Self-join that matches documents whose `text` similarity is at least `forest.threshold`.

    Every match is verified on the full shingle sets, so there are no false positives. Pairs exactly
    at the threshold are found with the forest's `recall`; recall is higher for more similar pairs.

    Texts that are null or contain no words never match. Rows with a null `doc_id` are dropped. Rows
    are deduplicated by `doc_id`, keeping the text with the smallest digest. Empty input gives empty
    results, and other columns are ignored. The constructor reads the corpus eagerly.
    """

    def __init__(
        self,
        docs: DataFrame,
        forest: MinHashForest = MinHashForest(),
        page_texts: int = PAGE_TEXTS,
    ):
        self._forest = forest
        docs = (
            docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
            .filter(F.isnotnull("doc_id"))
            .withColumn("digest", text_digest(F.col("text")))
        )
        sketch = text_udf(docs.sparkSession, forest.sketch, SKETCH_SCHEMA)(
            "text"
        ).alias("sketch")
        sketches = min_row_per_key(docs.select("doc_id", "digest", sketch), ["doc_id"])
        self._sketches = materialize_phase(sketches, "sketches")
        distinct_texts = (
            self._sketches.filter(F.col("sketch.n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias(ROW_COUNT),
                F.first("sketch").alias("sketch"),
            )
            .select("digest", "doc_id", ROW_COUNT, "sketch.*")
        )
        self._texts = materialize_phase(distinct_texts, "distinct-texts")
        self.depth = forest.depth_for(
            dict(self._texts.groupBy("probe_depth").count().collect())
        )
        self._tiling = Tiling(docs, self._texts, forest, self.depth, page_texts)

    def members(self) -> DataFrame:
        """Map each `doc_id` to its `representative`, the smallest id among its exact `copies`."""
        representatives = self._texts.select("digest", "doc_id", ROW_COUNT).toDF(
            "digest", "first", "copies"
        )
        doc_digests = self._sketches.select("doc_id", "digest")
        return lookup_join(doc_digests, representatives, "digest", "left").select(
            "doc_id",
            "digest",
            F.coalesce("first", "doc_id").alias("representative"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs of representatives (`doc_a` < `doc_b`) with their `jaccard` similarity."""
        return self._per_tile(
            self._tiling.tiles(within_cores=True), _find_tile_pairs, _PAIRS_SCHEMA
        )

    def classes(self) -> DataFrame:
        """Return one row per `doc_id` with its near-duplicate cluster and text `digest`.

        `n_links` is the number of other documents it matches, including exact duplicates.
        `class_id` is the smallest id in its connected component.
        """
        tiles = self._tiling.tiles(within_cores=False)
        tile_summaries = self._per_tile(tiles, _summarise_tile, _SUMMARY_SCHEMA)
        local_clusters = materialize_phase(
            tile_summaries.unionByName(self._tiling.cores()), "local-classes"
        )
        agg_exprs = [F.min("root").alias("node"), F.sum("n_links").alias("n_links")]
        matched_docs = local_clusters.groupBy("doc_id").agg(*agg_exprs)
        # A text that appears in multiple tiles connects their local clusters.
        edges = (
            local_clusters.join(matched_docs, "doc_id")
            .select("root", "node")
            .distinct()
        )
        edges = materialize_phase(edges.toDF("node_a", "node_b"), "bridges")
        roots = edges.select(F.col("node_a").alias("node")).distinct()
        components = connected_components(roots, edges).drop("size")
        clusters = lookup_join(matched_docs, components, "node").withColumnRenamed(
            "doc_id", "representative"
        )
        clusters = materialize_phase(clusters, "classes")
        release(local_clusters, edges)

        key_counts = self._texts.withColumnRenamed("doc_id", "representative")
        return lookup_join(
            self.members(), clusters, "representative", "left", key_counts
        ).select(
            "doc_id",
            F.coalesce("group", "representative").alias("class_id"),
            (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
            "digest",
        )

    def _per_tile(self, tiles: DataFrame, func: Callable, schema: str) -> DataFrame:
        verify = partial(func, self._forest, self.depth)
        return tiles.groupBy("low", "high").applyInArrow(
            lambda tile: verify(tile), schema
        )


def text_digest(text: Column) -> Column:
    """Return the exact-deduplication key: the SHA-256 of text cleaned by `sanitize_text`."""
    return F.unhex(F.sha2(text, 256))


def _verify_tile(
    forest: MinHashForest, depth: int, tile: pa.Table
) -> tuple[pa.Table, Iterator]:
    """Return the tile's sorted rows and the matches within its single page or between its two pages."""
    rows = tile.sort_by([("page", "ascending"), ("doc_id", "ascending")])
    page_ids = rows["page"].to_numpy()
    if rows["low"][0] == rows["high"][0]:
        candidate_starts = np.arange(len(page_ids)) + 1
    else:
        candidate_starts = np.searchsorted(page_ids, page_ids, "right")
    paths = (
        rows["paths"].combine_chunks().flatten().to_numpy().reshape(len(page_ids), -1)
    )
    texts = rows["text"].combine_chunks()
    return rows, forest.verified_partners(texts, paths, depth, candidate_starts)


def _find_tile_pairs(forest: MinHashForest, depth: int, tile: pa.Table) -> pa.Table:
    rows, matches = _verify_tile(forest, depth, tile)
    ids = rows["doc_id"].to_numpy()
    pair_chunks = [(ids[:0], ids[:0], np.empty(0))]
    for row_idx, neighbours, similarity in matches:
        pair_ids = (
            np.minimum(ids[row_idx], ids[neighbours]),
            np.maximum(ids[row_idx], ids[neighbours]),
        )
        pair_chunks.append((*pair_ids, similarity))
    columns = list(map(np.concatenate, zip(*pair_chunks, strict=True)))
    return pa.table(columns, names=["doc_a", "doc_b", "jaccard"])


def _summarise_tile(forest: MinHashForest, depth: int, tile: pa.Table) -> pa.Table:
    """Return each matched text's component root (smallest id) and match count within the tile."""
    rows, matches = _verify_tile(forest, depth, tile)
    ids = rows["doc_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for row_idx, neighbours, _ in matches:
        n_links[row_idx] += copies[neighbours].sum()
        n_links[neighbours] += copies[row_idx]
        if (roots[neighbours] != roots[row_idx]).any():
            roots_to_merge = np.append(roots[neighbours], roots[row_idx])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
