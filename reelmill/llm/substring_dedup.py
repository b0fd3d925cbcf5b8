"""Exact substring deduplication: remove long passages that also occur in an earlier document.

The reference is all the text that a later document might repeat (see `passage_routing`). It is
sharded, and a suffix automaton is built for each shard. Streaming a document's words through the
automata gives its matching statistics, and the maximal spans of sufficient length are removed.

The reference's size is computed first. Up to the broadcast threshold, the automata are broadcast
and documents are matched without a shuffle. Above it, matching every document against every shard
would take quadratic time, so each shard is sent only to the tasks that hold the passages routed
to it.
"""

import pickle
from collections import defaultdict
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import (
    span_coverage_mask,
    build_list_array,
    parent_indices,
    run_starts,
    build_struct_array,
)
from reelmill.llm.columns import sanitize_text
from reelmill.llm.passage_routing import (
    COMMON_ANCHOR_THRESHOLD,
    DOC_KEY,
    find_repeated_windows,
    route_passages,
)
from reelmill.llm.suffix_automaton import SuffixAutomaton
from reelmill.llm.words import Words
from reelmill.llm.workers import text_udf
from reelmill.operators.joins import ROW_COUNT, lookup_join
from reelmill.workspace import materialize_phase, materialize, release

MIN_WORDS = 13

_SPANS = "array<array<int>>"
_RESULT = (
    "struct<n_words: bigint, n_removed: bigint, "
    "removed_spans: array<struct<start: bigint, end: bigint>>, kept_text: string>"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings, which do not affect the result. Each word uses about 400 bytes."""

    shard_words: int = 100_000
    broadcast_words: int = 200_000
    common_anchor: int = COMMON_ANCHOR_THRESHOLD


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every span of at least `min_words` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared byte for byte. Spans are matched against the
    original input, not the deduplicated output, and repeats within one document are kept.

    doc_id, n_words   one row per input row; a null text has no words
    n_removed         the number of words removed
    removed_spans     the maximal removed spans, as `[start, end)` word positions
    kept_text         the remaining words, joined by single spaces

    Rows with the same id are not deduplicated against each other. Rows with a null id are excluded
    from both sides of the match. Empty input produces empty output, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    texts_with_id = texts.filter(F.isnotnull("doc_id"))
    routed = route_passages(texts_with_id, min_words, sharding.common_anchor)
    windows = find_repeated_windows(routed)
    passages = routed.filter(F.isnull("digest")).unionByName(windows).drop("digest")
    ref_passages = passages.filter(F.isnotnull("lender"))
    (ref_size,) = ref_passages.agg(F.zeroifnull(F.sum("n_words"))).first()
    shard = F.pmod("route", F.lit(max(1, ceil(ref_size / sharding.shard_words)))).alias(
        "shard"
    )
    reference = ref_passages.groupBy(shard, "text").agg(F.min("lender").alias("lender"))

    if ref_size <= sharding.broadcast_words:
        with_spans = texts.withColumn(
            "spans", _find_spans_by_broadcast(reference, min_words)
        )
    else:
        candidates = passages.filter(F.size("places") > 0).withColumn("shard", shard)
        candidates = candidates.drop("route", "lender")
        spans = _spans_by_routing(
            reference, candidates, min_words, sharding.shard_words
        )
        with_spans = texts.join(spans, DOC_KEY, "left")
    release(routed, windows)
    result = text_udf(docs.sparkSession, _remove_spans, _RESULT)("text", "spans")
    return with_spans.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    sorted_shard = shard.sort_by("lender")
    words = (text.as_py().split() for text in sorted_shard["text"])
    return SuffixAutomaton(zip(sorted_shard["lender"].to_pylist(), words, strict=True))


def _find_spans_by_broadcast(reference: DataFrame, min_words: int) -> Column:
    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        return pa.table({"automaton": [pickle.dumps(_build_automaton(shard))]})

    spark = reference.sparkSession
    rows = (
        reference.groupBy("shard")
        .applyInArrow(build_pickled_automaton, "automaton binary")
        .collect()
    )
    automata = spark.sparkContext.broadcast(
        [pickle.loads(row.automaton) for row in rows]
    )

    def find_spans(text: bytes, doc_id: int | None) -> list[list]:
        words = text.split()
        shards = [] if doc_id is None else automata.value
        return [
            span
            for shard in shards
            for span in shard.shared_spans(words, doc_id, min_words)
        ]

    def match_batch(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        spans = map(
            find_spans, texts.cast(pa.binary()).to_pylist(), doc_ids.to_pylist()
        )
        return pa.array(spans, pa.list_(pa.list_(pa.int32())))

    return text_udf(spark, match_batch, _SPANS)("text", "doc_id")


def _spans_by_routing(
    reference: DataFrame, borrowed: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Match candidate passages against their shards, replicating hot shards to handle skew.

    All of a document's passages go to the same replica. Otherwise, each of many identical documents
    would get a row from every replica, and the replica count grows with the number of documents.

    The load estimate counts a passage's words once, since later occurrences are removed without
    being matched again. Each occurrence counts as one window.
    """
    cost = F.sum(F.col("n_words") + F.size("places").cast("bigint") * min_words)
    replicas = F.ceil(cost / (4 * shard_words)).alias("replicas")
    shard_load = materialize(
        borrowed.groupBy("shard").agg(replicas, F.count("*").alias(ROW_COUNT)), "load"
    )

    assigned_replica = F.pmod(F.xxhash64("origin"), F.col("replicas"))
    all_replicas = F.explode(F.sequence(F.lit(0), F.col("replicas") - 1))
    # Both sides share a lineage; re-alias their columns to avoid an ambiguous self-join.
    grouped_reference, grouped_candidates = (
        lookup_join(df, shard_load, "shard", traffic=shard_load)
        .select("shard", replica, "text", payload_col)
        .toDF("shard", "replica", "text", payload_col)
        .groupBy("shard", "replica")
        for df, replica, payload_col in (
            (reference, all_replicas, "lender"),
            (borrowed, assigned_replica, "places"),
        )
    )

    def match_shard(shard: pa.Table, passages: pa.Table) -> pa.Table:
        return _stream_passages(_build_automaton(shard), passages, min_words)

    matches = grouped_reference.cogroup(grouped_candidates).applyInArrow(
        match_shard, f"doc_id bigint, version bigint, spans {_SPANS}"
    )
    spans_agg = F.flatten(F.collect_set("spans")).alias("spans")
    spans = materialize_phase(matches.groupBy(*DOC_KEY).agg(spans_agg), "spans")
    release(shard_load)
    return spans


def _stream_passages(
    automaton: SuffixAutomaton, passages: pa.Table, min_words: int
) -> pa.Table:
    """Find duplicate spans per document, reusing a full-passage match for all later documents."""
    texts = passages["text"].to_pylist()
    occurrences = passages["places"].combine_chunks()
    fields = (field.to_pylist() for field in occurrences.flatten().flatten())
    occurrences_by_text = defaultdict(list)
    spans_by_doc = defaultdict(set)
    for row, *occurrence in zip(
        occurrences.value_parent_indices().to_pylist(), *fields, strict=True
    ):
        occurrences_by_text[texts[row]].append(occurrence)
    for text, text_occurrences in occurrences_by_text.items():
        words, spans = text.split(), []
        for doc_id, version, offset in sorted(text_occurrences):
            if spans != [[0, len(words)]]:
                spans = automaton.shared_spans(words, doc_id, min_words)
            for start, end in spans:
                spans_by_doc[doc_id, version].add((offset + start, offset + end))
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in spans_by_doc], pa.int64()),
            "version": pa.array([version for _, version in spans_by_doc], pa.int64()),
            "spans": pa.array(
                map(sorted, spans_by_doc.values()), pa.list_(pa.list_(pa.int32()))
            ),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    doc_offsets = words.bounds[
        parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    ]
    start, end = spans.flatten().flatten().to_numpy().reshape(-1, 2).T + doc_offsets
    is_removed = span_coverage_mask(start, end, len(words))

    runs = run_starts(words.owner, is_removed)
    lengths = np.diff(runs, append=len(words))[is_removed[runs]]
    runs = runs[is_removed[runs]]
    removed_spans = build_struct_array(
        start=words.place[runs], end=words.place[runs] + lengths
    )
    kept_indices = np.flatnonzero(~is_removed)
    kept_words = build_list_array(
        words.owner[kept_indices], words.strings(kept_indices), len(texts)
    )
    return build_struct_array(
        n_words=words.counts,
        n_removed=words.counts - kept_words.value_lengths().to_numpy(),
        removed_spans=build_list_array(words.owner[runs], removed_spans, len(texts)),
        kept_text=pc.binary_join(kept_words, " "),
    )
