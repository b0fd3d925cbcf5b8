"""Extract candidate duplicate passages from a corpus and assign each a shard routing key.

Every word window has an anchor, its winnowing fingerprint. Identical windows have the same anchor,
so a window whose anchor appears in no other document cannot be a duplicate and is skipped. The rest
are routed by anchor, which colocates all occurrences of a window on one shard. Hashes only control
partitioning; the shard's automaton verifies the actual duplicates.

An anchor's routing key comes from the location of its first occurrence, so consecutive windows of a
duplicate share a key and are shuffled as one passage. Hot anchors are salted: the bucket count is
proportional to the anchor's distinct text variants, and each window is bucketed by content hash.
This bounds the distinct text per routing key, and exact duplicates never add buckets. Most of these
windows share only the anchor, so each is kept only if its hash also appears in another document.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelmill.llm.arrays import lengths_to_offsets, parent_indices, run_starts
from reelmill.llm.words import Words
from reelmill.llm.workers import Batches, map_texts
from reelmill.operators.joins import ROW_COUNT, lookup_join
from reelmill.workspace import materialize_phase, release

COMMON_ANCHOR_THRESHOLD = 1024
"""Anchors with more occurrences than this are treated as hot keys and salted to limit skew."""

DOC_KEY = ["doc_id", "version"]
"""Composite document key. `version` is a text hash that distinguishes documents sharing an id."""

_ROUTE_WORDS = 128
"""Number of consecutive words in a first occurrence that share a routing key."""

_ANCHORS_SCHEMA = (
    "doc_id bigint, version bigint, anchor bigint, start int, windows int, wording int"
)
_LOCATION_TYPE = pa.struct(
    {"doc_id": pa.int64(), "version": pa.int64(), "start": pa.int32()}
)
_PASSAGES_SCHEMA = (
    "route bigint, text binary, n_words int, lender bigint, origin bigint, digest bigint, "
    "places array<struct<doc_id: bigint, version: bigint, start: int>>"
)


def route_passages(
    docs: DataFrame, window: int, common_anchor: int = COMMON_ANCHOR_THRESHOLD
) -> DataFrame:
    """Materialize candidate passages from `docs`, which must have the `DOC_KEY` and `text` columns.

    route            routing key that determines the shard
    text, n_words    the passage's words joined by single spaces, and their count
    lender           smallest id containing the passage that a later document might copy, or null
    origin           identifier of the document batch that produced the row
    digest           content hash for a single window of a hot anchor, otherwise null
    places           documents and word offsets where the passage might duplicate an earlier one

    Identical passages within a batch of documents are merged into one row.
    """
    anchors = materialize_phase(
        map_texts(docs, partial(_extract_anchors, window), _ANCHORS_SCHEMA), "anchors"
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.min_by(F.floor(F.col("start") / _ROUTE_WORDS), "doc_id").alias("page"),
        F.count("*").alias(ROW_COUNT),
    )
    shared_anchors = materialize_phase(
        anchor_stats.filter(F.col("first") < F.col("last")), "shared-anchors"
    )

    hot_anchors = materialize_phase(
        shared_anchors.filter(F.col(ROW_COUNT) > common_anchor), "common-anchors"
    )
    n_buckets = F.ceil(2 * F.count_distinct("wording") / common_anchor).alias(
        "branches"
    )
    hot_occurrences = lookup_join(
        anchors,
        hot_anchors.select("anchor"),
        "anchor",
        "left_semi",
        traffic=hot_anchors,
    )
    bucket_counts = materialize_phase(
        hot_occurrences.groupBy("anchor").agg(n_buckets), "forks"
    )
    routes = materialize_phase(
        shared_anchors.join(bucket_counts, "anchor", "left"), "shared-anchors"
    )
    release(shared_anchors, hot_anchors, bucket_counts)

    span = F.struct(
        "start",
        "windows",
        F.xxhash64("first", "page").alias("route"),
        F.zeroifnull("branches").alias("branches"),
        (F.col("doc_id") > F.col("first")).alias("borrows"),
        (F.col("doc_id") < F.col("last")).alias("lends"),
    )
    anchors_by_doc = lookup_join(anchors, routes, "anchor", traffic=routes).groupBy(
        *DOC_KEY
    )
    spans = materialize_phase(
        anchors_by_doc.agg(F.collect_set(span).alias("stretches")), "routes"
    )
    release(anchors, routes)

    passages = map_texts(
        docs.join(spans, DOC_KEY), partial(_extract_passages, window), _PASSAGES_SCHEMA
    )
    passages = materialize_phase(passages, "passages")
    release(spans)
    return passages


def find_repeated_windows(passages: DataFrame) -> DataFrame:
    """Materialize single windows whose digest occurs in both a source document and a later one."""
    windows = passages.filter(F.isnotnull("digest"))
    digest_stats = windows.groupBy("digest").agg(
        F.min("lender").alias("first"),
        F.max(F.array_max("places.doc_id")).alias("last"),
        F.count("*").alias(ROW_COUNT),
    )
    shared_digests = materialize_phase(
        digest_stats.filter(F.col("first") < F.col("last")), "shared-digests"
    )
    repeated = lookup_join(
        windows,
        shared_digests.select("digest"),
        "digest",
        "left_semi",
        traffic=shared_digests,
    )
    repeated = materialize_phase(repeated, "windows")
    release(shared_digests)
    return repeated


def _extract_anchors(window: int, batches: Batches) -> Batches:
    """Emit one row per run of consecutive windows with the same anchor; `wording` is the run's hash."""
    for batch in batches:
        words = Words.of(batch["text"])
        starts, _, anchors = words.winnow(max(1, window // 2), window)
        doc_indices = words.owner[starts]
        run_offsets = run_starts(doc_indices, anchors)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices[run_offsets]) for name in DOC_KEY
                },
                "anchor": anchors[run_offsets].view(np.int64),
                "start": words.place[starts[run_offsets]].astype(np.int32),
                "windows": np.diff(run_offsets, append=len(starts)).astype(np.int32),
                "wording": np.add.reduceat(
                    words.grams(window)[starts], run_offsets
                ).astype(np.int32),
            }
        )


def _merge_adjacent_spans(spans: pa.ListArray) -> Iterator[tuple]:
    """Merge each document's adjacent spans that share a routing key and bucket count."""
    fields = pa.RecordBatch.from_struct_array(spans.flatten())
    rows = fields.append_column(
        "row", pa.array(parent_indices(spans.value_lengths().to_numpy()))
    )
    rows = rows.sort_by([("row", "ascending"), ("start", "ascending")])
    row_idx, start, n_windows, route, n_buckets, occurs_earlier, occurs_later = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("row", *fields.schema.names)
    )
    skipped_windows = start - lengths_to_offsets(n_windows)[:-1]
    run_offsets = run_starts(row_idx, skipped_windows, route, n_buckets)
    return zip(
        *(
            column[run_offsets].tolist()
            for column in (row_idx, start, route, n_buckets)
        ),
        *(
            np.add.reduceat(column, run_offsets, dtype=int).tolist()
            for column in (n_windows, occurs_earlier, occurs_later)
        ),
        strict=True,
    )


def _extract_passages(window: int, batches: Batches) -> Batches:
    for batch in batches:
        doc_ids, versions = (batch[name].to_pylist() for name in DOC_KEY)
        words = [text.split() for text in batch["text"].cast(pa.binary()).to_pylist()]
        source_ids, locations = defaultdict(list), defaultdict(list)
        for span in _merge_adjacent_spans(batch["stretches"]):
            (
                row_idx,
                span_start,
                route,
                n_buckets,
                n_windows,
                occurs_earlier,
                occurs_later,
            ) = span
            length = window if n_buckets else n_windows + window - 1
            for start in range(
                span_start, span_start + (n_windows if n_buckets else 1)
            ):
                text = b" ".join(words[row_idx][start : start + length])
                digest = xxh3_64_intdigest(text) >> 1 if n_buckets else None
                passage = (
                    route ^ (digest % n_buckets if n_buckets else 0),
                    text,
                    length,
                    digest,
                )
                if occurs_later:
                    source_ids[passage].append(doc_ids[row_idx])
                if occurs_earlier:
                    locations[passage].append(
                        (doc_ids[row_idx], versions[row_idx], start)
                    )

        passages = list(source_ids | locations)
        routes, texts, lengths, digests = zip(*passages, strict=True)
        yield pa.record_batch(
            {
                "route": pa.array(routes, pa.int64()),
                "text": pa.array(texts, pa.binary()),
                "n_words": pa.array(lengths, pa.int32()),
                "lender": pa.array(
                    [min(source_ids[p], default=None) for p in passages], pa.int64()
                ),
                "origin": pa.array(
                    [doc_ids[0] ^ versions[0]] * len(passages), pa.int64()
                ),
                "digest": pa.array(digests, pa.int64()),
                "places": pa.array(
                    [locations[p] for p in passages], pa.list_(_LOCATION_TYPE)
                ),
            }
        )
