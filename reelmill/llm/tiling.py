"""Partition the candidate pairs of a MinHash forest into tiles of bounded size.

Texts that share trie nodes are assigned to a common bucket (the `home` column), which is split
into pages. Two pages form a tile if their buckets share a node, and each page forms one with
itself. Every candidate pair thus falls in exactly one tile, and a text is shuffled once per tile
rather than once per pair or tree. Hot nodes, those larger than a page, are refined beforehand (see
`crowds`).

A multi-page bucket first has its core split off: the texts so close to the bucket's centroid (its
typical shingles) that the triangle inequality proves any two of them similar. A large cluster of
near-duplicates falls mostly in the core, which needs no tiles between its own pages.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.crowds import refine_hot_nodes
from reelmill.llm.minhash_forest import MinHashForest, prefix_shift
from reelmill.llm.workers import text_udf
from reelmill.operators.joins import ROW_COUNT, lookup_join
from reelmill.workspace import materialize_phase, release

PAGE_TEXTS = 512
_SHINGLES_PER_PAGE_SLOT = 512
"""A text with more shingles than this occupies more than one page slot."""


class Tiling:
    """Tile assignments for the distinct `texts`, each with a sketch and a `ROW_COUNT` of copies.

    `docs` provides the `text` for each `doc_id` and `digest`.
    """

    def __init__(
        self,
        docs: DataFrame,
        texts: DataFrame,
        forest: MinHashForest,
        depth: int,
        page_texts: int,
    ):
        nodes = F.transform(
            "paths", lambda path: F.shiftright(path, prefix_shift(depth))
        )
        shared, doc_nodes = _find_shared_nodes(
            texts.withColumn("nodes", nodes), page_texts
        )
        key_cols = ["doc_id", "digest"]
        sketches = texts.withColumnRenamed(ROW_COUNT, "copies").join(
            doc_nodes.drop("home"), "doc_id"
        )
        candidates = (
            docs.dropDuplicates(key_cols).join(sketches, key_cols).drop("digest")
        )
        candidates = materialize_phase(candidates, "candidates")
        if not shared.filter(F.col(ROW_COUNT) > page_texts).isEmpty():
            release(shared, doc_nodes)
            refined = refine_hot_nodes(candidates, forest, depth, page_texts)
            shared, doc_nodes = _find_shared_nodes(refined, page_texts)
            release(refined)
        join_on_node = partial(_join_on_node, shared)

        # Bucket each text by the smallest id within two hops, so most clusters get a single bucket.
        node_min_buckets = (
            _explode_nodes(doc_nodes, "home")
            .groupBy("node")
            .agg(F.min("home").alias("home"))
        )
        doc_buckets = _select_smallest_bucket(
            join_on_node(_explode_nodes(doc_nodes, "doc_id"), node_min_buckets)
        )
        bucketed = materialize_phase(
            candidates.drop("nodes", "quiet").join(doc_buckets, "doc_id"), "housed"
        )
        release(candidates, doc_nodes)
        self._paged = _paged(bucketed, forest, page_texts)

        node_buckets = _explode_nodes(self._paged, "home", "pages").distinct()
        neighbor_buckets = (
            join_on_node(_explode_nodes(self._paged, "doc_id"), node_buckets)
            .drop("node")
            .distinct()
        )
        self._met = materialize_phase(
            neighbor_buckets.toDF("doc_id", "other_home", "other_pages"), "homes-met"
        )
        release(shared)

    def tiles(self, *, within_cores: bool) -> DataFrame:
        """Return one row per text and tile: a `low` and a `high` page, one holding the text."""
        joined = self._paged.join(self._met, "doc_id")
        if not within_cores:
            joined = joined.filter(
                ~F.col("in_core") | (F.col("home") != F.col("other_home"))
            )
        page = F.xxhash64("home", _page_number())
        other_page = F.xxhash64("other_home", "number")
        page_numbers = F.sequence(F.lit(0), F.col("other_pages") - 1)
        return joined.withColumn("number", F.explode(page_numbers)).select(
            F.least(page, other_page).alias("low"),
            F.greatest(page, other_page).alias("high"),
            page.alias("page"),
            "doc_id",
            "text",
            "copies",
            "paths",
        )

    def cores(self) -> DataFrame:
        """Return each core member's `doc_id`, the core's smallest id and its in-core link count."""
        n_links = F.col("home_copies") - F.col("copies")
        return self._paged.filter("in_core").select(
            "doc_id", "root", n_links.alias("n_links")
        )


def _find_shared_nodes(
    texts: DataFrame, hot_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the `nodes` shared by multiple texts, and each such text with its shared nodes.

    Nodes with at most `hot_threshold` texts are also listed in the `quiet` column.
    """
    leaves = _explode_nodes(texts, "doc_id")
    node_stats = leaves.groupBy("node").agg(
        F.min("doc_id").alias("home"), F.count("*").alias(ROW_COUNT)
    )
    shared = materialize_phase(node_stats.filter(F.col(ROW_COUNT) > 1), "shared-nodes")
    cold_nodes = F.collect_list(
        F.when(F.col(ROW_COUNT) <= hot_threshold, F.col("node"))
    ).alias("quiet")
    return shared, materialize_phase(
        _select_smallest_bucket(_join_on_node(shared, leaves, shared), cold_nodes),
        "nearest",
    )


def _join_on_node(
    shared: DataFrame, leaves: DataFrame, about_nodes: DataFrame
) -> DataFrame:
    return lookup_join(leaves, about_nodes, "node", traffic=shared, always_salt=True)


def _select_smallest_bucket(leaves: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each text's smallest bucket id and its list of nodes.

    The list is bounded: a text has at most one node per tree and per shingle of its prefix.
    """
    return leaves.groupBy("doc_id").agg(
        F.min("home").alias("home"), F.collect_list("node").alias("nodes"), *extra_aggs
    )


def _explode_nodes(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.select(F.explode("nodes").alias("node"), *columns)


def _page_number() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("pages"))


def _compute_bucket_sizes(bucketed: DataFrame, page_texts: int) -> DataFrame:
    n_slots = F.sum(F.greatest(F.col("n_shingles") / _SHINGLES_PER_PAGE_SLOT, F.lit(1)))
    sizes = bucketed.groupBy("home").agg(
        F.ceil(n_slots / page_texts).alias("pages"),
        F.min("doc_id").alias("root"),
        F.sum("copies").alias("home_copies"),
        F.count("*").alias(ROW_COUNT),
    )
    return materialize_phase(sizes, "home-sizes")


def _paged(bucketed: DataFrame, forest: MinHashForest, page_texts: int) -> DataFrame:
    """Move cores into their own buckets and join `_compute_bucket_sizes` onto each text."""
    sizes = _compute_bucket_sizes(bucketed, page_texts)
    large_buckets = sizes.filter(F.col("pages") > 1)
    if large_buckets.isEmpty():
        split = bucketed.withColumn("in_core", F.lit(False))
        split_sizes = sizes
    else:
        split = materialize_phase(_with_cores(bucketed, large_buckets, forest), "cores")
        split_sizes = _compute_bucket_sizes(split, page_texts)
    with_sizes = lookup_join(
        split, split_sizes.drop(ROW_COUNT), "home", traffic=split_sizes
    )
    paged = materialize_phase(with_sizes, "paged")
    release(bucketed, sizes, split, split_sizes)
    return paged


def _with_cores(
    bucketed: DataFrame, large_buckets: DataFrame, forest: MinHashForest
) -> DataFrame:
    """Flag the core texts of each large bucket and assign them a separate bucket.

    The centroid is estimated from one page. A poor estimate shrinks the core but does not affect
    correctness.
    """

    def compute_centroid(page: pa.Table) -> pa.Table:
        centroid = forest.typical_shingles(page["text"].combine_chunks())
        return pa.table({"home": page["home"][:1], "centre": [centroid]})

    first_pages = lookup_join(
        bucketed, large_buckets, "home", traffic=large_buckets
    ).filter(_page_number() == 0)
    by_bucket = first_pages.select("home", "text").groupBy("home")
    centroids = by_bucket.applyInArrow(
        compute_centroid, "home bigint, centre array<bigint>"
    )
    in_core = text_udf(bucketed.sparkSession, forest.are_in_core, "boolean")(
        "text", "centre"
    )
    return (
        lookup_join(bucketed, centroids, "home", "left", traffic=large_buckets)
        .withColumn("in_core", in_core)
        .withColumn("home", F.xxhash64("home", "in_core"))
        .drop("centre")
    )
