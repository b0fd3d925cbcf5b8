"""Tests for lossless round trips and corruption detection in the range coder and token files."""

import json
import random
import struct
from hashlib import sha256
from pathlib import Path
from shutil import copyfile, copytree, ignore_patterns
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmill.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from reelmill.llm.token_files import read_token_files, write_token_files
from reelmill.llm.tokenization import DEFAULT_TOKENIZER, resolve_vocabulary_path
from reelmill.session import settings as session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

TOKENIZER_FILE = resolve_vocabulary_path(DEFAULT_TOKENIZER)


def bits_per_id(ids, vocab_size):
    block = encode_block(np.asarray(ids), vocab_size)
    assert decode_block(block).tolist() == list(ids)
    return 8 * len(block) / max(len(ids), 1)


@given(
    st.sampled_from([1, 2, 300, 70_000, MAX_VOCABULARY]),
    st.integers(0, 1600),
    st.randoms(),
)
@settings(deadline=None, max_examples=25)
def test_any_block_round_trips(vocab_size, count, rng):
    samples = np.random.default_rng(rng.getrandbits(32)).zipf(1.3, count)
    bits_per_id((-samples % vocab_size).tolist(), vocab_size)


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(0), 60_000
    assert bits_per_id(rng.integers(4096, size=count), 4096) > 12
    assert bits_per_id(rng.integers(16, size=count) * 100, 4096) < 4.5
    assert bits_per_id(np.resize(rng.permutation(256), count), 4096) < 1

    # Each id has eight successors, but a pair of ids almost always determines the next one.
    cycle = np.concatenate([rng.permutation(128) for _ in range(8)])
    assert bits_per_id(np.resize(cycle[:-3], count), 4096) < 2


def test_detects_corruption_anywhere_in_a_block():
    block = encode_block(np.arange(50) % 7, 7)
    # Simulate block corruption.
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    corrupt_content = block[:12] + b"\0\0\0\0" + block[16:-4]
    corrupt_with_valid_crc = corrupt_content + struct.pack("<I", crc32(corrupt_content))
    for corrupt_block in [*bit_flipped_blocks, block[:-1], b"", corrupt_with_valid_crc]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="between"):
        encode_block(np.array([7]), 7)


def test_files_contain_all_documents_in_id_order(spark, tmp_path):
    rng = random.Random(0)
    path = str(tmp_path / "tokens")
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randrange(300)) for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows += [rows[-1], rows[-1], (2**62, "the largest id")]
    docs = add_conflicting_columns(
        documents(spark, [(None, "no id"), *rows]), "start", "ids", "part"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, path, TOKENIZER_FILE, block_tokens=1500)
    blocks_df = spark.read.parquet(path)
    assert blocks_df.count() > blocks_df.select("part").distinct().count() > 1

    reference_tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    reference_tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for doc_id, text in [*sorted(rows), (None, "no id")]:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert (
        sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
        == expected
    )

    # Simulate corruption by dropping the first byte of each block.
    blocks_df.withColumn("block", F.substring("block", 2, 10**9)).write.parquet(
        f"{path}-damaged"
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{path}-damaged").collect()


def test_detects_missing_or_duplicate_files(spark, tmp_path):
    intact_dir = tmp_path / "whole"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, enumerate("abcd")), str(intact_dir), TOKENIZER_FILE
        )
    largest_file = max(
        intact_dir.glob("part-*.parquet"), key=lambda file: (file.stat().st_size, file)
    )

    # Simulate one output with a missing part file and one with a duplicate.
    copytree(intact_dir, tmp_path / "lost", ignore=ignore_patterns(largest_file.name))
    copyfile(largest_file, copytree(intact_dir, tmp_path / "doubled") / "again.parquet")
    for name in ("lost", "doubled"):
        with pytest.raises(CorruptBlockError, match="manifest"):
            read_token_files(spark, str(tmp_path / name))

    manifest = json.loads((intact_dir / "_manifest.json").read_text())
    assert (
        manifest["tokenizer_sha256"]
        == sha256(Path(TOKENIZER_FILE).read_bytes()).hexdigest()
    )
    assert (manifest["end_id"], sum(size for _, size in manifest["part_tokens"])) == (
        2,
        8,
    )


def test_empty_input_yields_no_documents(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), TOKENIZER_FILE)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
