"""Read and write a corpus as one stream of token ids, stored in range-coded blocks.

Parquet is the container, so Spark's committer makes the write safe against lost executors on any
storage. Each row is one block of whole documents and can be decoded independently:

    part, offset   the block's file number and its token offset within that file
    n_tokens       the block's token count
    doc_ids        its document ids in stream order
    lengths        the token count of each document
    block          the encoded token ids, as described in `range_coder`

The `MANIFEST` alongside the files records the tokenizer, the EOS id and each file's token count.
"""

import json
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import filesystem
from reelmill.llm.arrays import lengths_to_offsets, split_by_size
from reelmill.llm.columns import sanitize_text
from reelmill.llm.range_coder import CorruptBlockError, decode_block, encode_block
from reelmill.llm.tokenization import (
    Encoder,
    broadcast_file,
    encoder_for,
    vocabulary_digest,
)
from reelmill.llm.workers import Batches, map_texts
from reelmill.workspace import distribute_library

END_ID = 2
BLOCK_TOKENS = 1 << 21
MANIFEST = "_manifest.json"

_BLOCKS_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block binary"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_TokenChunk = tuple[pa.Array, np.ndarray, np.ndarray]
"""The `doc_id`s, token counts and concatenated token ids of consecutive documents."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each `text`, append `eos_id`, and write the token ids to the new directory `path`.

    Documents are sorted by ascending `doc_id`, nulls last. Rows with the same id are all stored,
    ordered by text hash. A null or empty text encodes to just `eos_id`. Documents are never split,
    so a very long one makes its block exceed `block_tokens`. Empty input produces a directory with
    no blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_file(spark, tokenizer_file)

    def encode_partition(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer_broadcast.value)
        offset = 0
        vocab_size = max(encoder.vocabulary_size, eos_id + 1)
        chunks = _tokenize_batches(batches, encoder, eos_id, block_tokens)
        for doc_ids, lengths, ids in _coalesce_chunks(chunks, block_tokens):
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [lengths],
                    "block": [encode_block(ids, vocab_size)],
                }
            )
            offset += len(ids)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    blocks = map_texts(texts.orderBy(*sort_keys), encode_partition, _BLOCKS_SCHEMA)
    blocks.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
    manifest = {
        "tokenizer": Path(tokenizer_file).name,
        "tokenizer_sha256": vocabulary_digest(tokenizer_broadcast.value),
        "end_id": eos_id,
        "part_tokens": list(_count_tokens_per_part(_read_blocks(spark, path)).items()),
    }
    filesystem.write_bytes(spark, f"{path}/{MANIFEST}", json.dumps(manifest).encode())


def _tokenize_batches(
    batches: Batches, encoder: Encoder, eos_id: int, chunk_tokens: int
) -> Iterator[_TokenChunk]:
    for batch in batches:
        text_ids, text_lengths = encoder.encode(batch["text"])
        ids = np.insert(text_ids.astype(np.uint32), np.cumsum(text_lengths), eos_id)
        lengths = text_lengths + 1
        offsets = lengths_to_offsets(lengths)
        for chunk in split_by_size(lengths, chunk_tokens):
            # Copy the doc ids; a slice would keep the whole batch, including its texts, in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][chunk]])
            yield doc_ids, lengths[chunk], ids[
                offsets[chunk.start] : offsets[chunk.stop]
            ]


def _coalesce_chunks(
    chunks: Iterator[_TokenChunk], block_tokens: int
) -> Iterator[_TokenChunk]:
    """Merge consecutive chunks until they reach `block_tokens` tokens."""

    def concat_chunks(buffer: list[_TokenChunk]) -> _TokenChunk:
        doc_ids, lengths, ids = zip(*buffer, strict=True)
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    buffer, n_tokens = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_tokens += len(chunk[-1])
        if n_tokens >= block_tokens:
            block, buffer, n_tokens = concat_chunks(buffer), [], 0
            yield block
    if buffer:
        yield concat_chunks(buffer)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(path)


def _count_tokens_per_part(blocks: DataFrame) -> dict[int, int]:
    return dict(sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect()))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, stream offset `start`, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt block fails the read, as does a
    missing or duplicated file if the manifest is present. One count per file is collected to the
    driver.
    """
    blocks = _read_blocks(spark, path)
    sizes = _count_tokens_per_part(blocks)
    manifest = filesystem.read_bytes(spark, f"{path}/{MANIFEST}")
    expected_sizes = (
        sizes if manifest is None else dict(json.loads(manifest)["part_tokens"])
    )
    if mismatches := sizes.items() ^ expected_sizes.items():
        raise CorruptBlockError(
            f"Part {min(mismatches)[0]} of {path} differs from the manifest."
        )
    part_starts = dict(zip(sizes, accumulate(sizes.values(), initial=0), strict=False))

    def decode_partition(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids = decode_block(row["block"].as_py())
            lengths = row["lengths"].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "The documents' lengths do not add up to the block's."
                )
            buffers = map(
                pa.py_buffer, ((offsets * ids.itemsize).astype(np.int32), ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": part_starts[row["part"].as_py()]
                    + row["offset"].as_py()
                    + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(lengths), [None, *buffers]
                    ),
                }
            )

    distribute_library(spark)
    return blocks.mapInArrow(decode_partition, _DOCUMENTS_SCHEMA)
