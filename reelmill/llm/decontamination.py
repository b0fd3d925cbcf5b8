"""Detect benchmark contamination in a training corpus using winnowing fingerprints.

Both the corpus and the benchmark keep only the minimum n-gram hash in each word window. Texts that
share a window have the same fingerprint at the same offset within it, so joining on fingerprints
and extending each match word by word finds every shared window while looking up fewer than a third
of the positions.

The join runs map-side against a broadcast index, which avoids shuffling the corpus and prevents
passages shared by many documents from becoming hot keys.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import (
    span_coverage_mask,
    distinct,
    find_equal_ranges,
    build_list_array,
    concat_ranges,
    split_by_size,
    build_struct_array,
)
from reelmill.llm.columns import pack_input_row, unpack_input_row
from reelmill.llm.words import ALPHANUMERIC, Words
from reelmill.llm.workers import text_udf
from reelmill.operators.frames import union_all
from reelmill.operators.joins import lookup_join
from reelmill.workspace import materialize, release

WINDOW_WORDS = 10
NGRAM_SIZE = 5
SHARD_BYTES = 16 << 20
"""Bytes of benchmark text per broadcast shard. The shard's index is about eight times as large."""

_HITS_PER_BATCH = 1 << 20
_FINDINGS_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)
_ARRAY_FIELDS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each row's `text` and the `benchmark` texts.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lower-cased.
    Each benchmark item's `text` is split into sliding windows of `window` words. A shorter item
    with at least one word forms a single window.

    n_words        number of words in the text; 0 if it is null or empty
    n_hit          number of words covered by a matching window
    hit_words      zero-based positions of those words, in ascending order
    item_ids       distinct `item_id`s with a matching window, as sorted strings
    contaminated   whether any word matched

    Items with a null id still match words but are omitted from `item_ids`. Benchmark items are
    deduplicated, duplicate documents get identical results, and either input may be empty. Input
    columns are preserved unless an output column has the same name. A benchmark larger than
    `shard_bytes` is sharded, and the corpus is scanned once per shard.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.filter(F.length("text") > 0).distinct()
    (total_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    n_shards = ceil((total_bytes or 1) / shard_bytes)

    def scan_shard(shard: int) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        spark = docs.sparkSession
        index = spark.sparkContext.broadcast(
            _BenchmarkIndex(shard_items.toArrow(), window, gram)
        )
        scan_udf = text_udf(
            spark, lambda texts: index.value.findings(texts), _FINDINGS_SCHEMA
        )
        return scan_udf(F.col("text").cast("string")).alias("found")

    digest = F.sha2(F.col("text").cast("string"), 256).alias("digest")
    scanned = pack_input_row(docs, scan_shard(0), digest)
    hit_columns = {name: F.col("found")[name] for name in _ARRAY_FIELDS}
    if n_shards > 1:
        other_shard_hits = _merge_scan_results(
            docs.select(digest, scan_shard(shard)) for shard in range(1, n_shards)
        )
        scanned = lookup_join(
            scanned, other_shard_hits, "digest", "left", traffic=docs.select(digest)
        )
        hit_columns = {
            name: F.coalesce(
                F.sort_array(F.array_union(first_shard_hits, name)), first_shard_hits
            )
            for name, first_shard_hits in hit_columns.items()
        }
    n_hit = F.size(hit_columns["hit_words"]).cast("bigint")
    return unpack_input_row(
        scanned,
        F.col("found.n_words"),
        n_hit.alias("n_hit"),
        *(column.alias(name) for name, column in hit_columns.items()),
        (n_hit > 0).alias("contaminated"),
    )


def _merge_scan_results(scans: Iterator[DataFrame]) -> DataFrame:
    """Materialize the scans sequentially and merge their hits for each contaminated text."""
    is_hit = F.size("found.hit_words") > 0
    shard_hits = [
        materialize(
            scan.filter(is_hit).select("digest", "found.*").distinct(), "benchmark-hits"
        )
        for scan in scans
    ]
    agg_exprs = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in _ARRAY_FIELDS
    )
    merged = materialize(
        union_all(shard_hits).groupBy("digest").agg(*agg_exprs), "benchmark-hits"
    )
    release(*shard_hits)
    return merged


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _compute_fingerprints(
    words: Words, gram: int, window: int, text_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct winnowed positions and hashes, optionally filtered by `text_mask`."""
    _, positions, hashes = words.winnow(min(gram, window), window)
    keep_mask = np.diff(positions, prepend=-1) != 0
    if text_mask is not None:
        keep_mask &= text_mask[words.owner[positions]]
    return positions[keep_mask], hashes[keep_mask]


class _BenchmarkIndex:
    """Tokenized benchmark items, with a sorted fingerprint table for each window size."""

    def __init__(self, items: pa.Table, window: int, gram: int):
        self._gram = gram
        self._words = _words(items["text"].combine_chunks())
        item_ids = items["item_id"].combine_chunks()
        self._item_ids = item_ids.drop_null().unique().sort()
        self._id_rank = pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()

        window_sizes = np.minimum(self._words.counts, window)
        self._tables = {}
        for size in distinct(window_sizes[window_sizes > 0]).tolist():
            positions, hashes = _compute_fingerprints(
                self._words, gram, size, window_sizes == size
            )
            order = np.argsort(hashes)
            self._tables[size] = positions[order], hashes[order]

    def findings(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        is_hit = np.zeros(len(words), bool)
        matched_keys = np.empty(0, np.int64)
        for window in self._tables:
            for text_pos, item_pos in self._join(words, window):
                n_forward, n_backward = self._extend(words, text_pos, item_pos, window)
                is_full_match = n_forward + n_backward >= window
                is_hit |= span_coverage_mask(
                    (text_pos - n_backward)[is_full_match],
                    (text_pos + n_forward)[is_full_match],
                    len(words),
                )
                id_rank = self._id_rank[self._words.owner[item_pos]]
                pair_keys = words.owner[text_pos] * len(self._item_ids) + id_rank
                matched_keys = distinct(
                    np.concatenate(
                        [matched_keys, pair_keys[is_full_match & (id_rank >= 0)]]
                    )
                )
        text_idx, id_rank = np.divmod(matched_keys, len(self._item_ids))
        hits = np.flatnonzero(is_hit)
        return build_struct_array(
            n_words=words.counts,
            hit_words=build_list_array(
                words.owner[hits], words.place[hits].astype(np.int32), len(texts)
            ),
            item_ids=build_list_array(
                text_idx, self._item_ids.take(id_rank), len(texts)
            ),
        )

    def _join(
        self, words: Words, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join on fingerprint, yielding matching text and item positions in bounded batches."""
        item_positions, item_hashes = self._tables[window]
        positions, hashes = _compute_fingerprints(words, self._gram, window)
        starts, counts = find_equal_ranges(item_hashes, hashes)
        positions, starts, counts = (
            array[counts > 0] for array in (positions, starts, counts)
        )
        for batch in split_by_size(counts, _HITS_PER_BATCH):
            matched_positions = item_positions[
                concat_ranges(starts[batch], counts[batch])
            ]
            yield np.repeat(positions[batch], counts[batch]), matched_positions

    def _extend(
        self, words: Words, text_pos: np.ndarray, item_pos: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the matching words starting at and preceding each hit, up to `window` each way."""
        item_words = self._words

        def count_matching_words(
            start: int, step: int, max_lengths: np.ndarray
        ) -> np.ndarray:
            lengths = np.zeros(len(text_pos), np.int64)
            active = np.flatnonzero(max_lengths > 0)
            for offset in range(start, start + step * window, step):
                text_hashes = words.hashes[text_pos[active] + offset]
                item_hashes = item_words.hashes[item_pos[active] + offset]
                active = active[text_hashes == item_hashes]
                lengths[active] += 1
                active = active[lengths[active] < max_lengths[active]]
            return lengths

        return (
            count_matching_words(
                0, 1, np.minimum(words.room[text_pos], item_words.room[item_pos])
            ),
            count_matching_words(
                -1, -1, np.minimum(words.place[text_pos], item_words.place[item_pos])
            ),
        )
