"""Tokenization with a `tokenizers` file, encoding each distinct word about once per worker."""

import os
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelmill.llm.arrays import lengths_to_offsets
from reelmill.llm.word_cache import RaggedArray, WordCache
from reelmill.llm.words import Words, byte_class, classify_bytes, to_utf8_buffer
from reelmill.llm.workers import text_udf

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WHITESPACE = byte_class(rb"[\x20\x09-\x0D]")
# All non-ASCII whitespace starts with one of the four UTF-8 lead bytes excluded here.
_STARTS_NON_WHITESPACE = byte_class(rb"[^\x00-\x20\xC2\xE1\xE2\xE3]")
_WORDS_PER_CALL = 64


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def vocabulary_digest(content: str) -> str:
    """Return the SHA-256 digest that identifies a vocabulary in stored results."""
    return sha256(content.encode()).hexdigest()


def _always_starts_token(data: bytes) -> np.ndarray:
    """Flag the last byte of whitespace runs; the byte-level regex always splits before it."""
    return (
        classify_bytes(data, _WHITESPACE)[:-1]
        & classify_bytes(data, _STARTS_NON_WHITESPACE)[1:]
    )


class Encoder:
    """Produces the same token IDs as `tokenizers` does on whole texts, without special tokens.

    Special token strings in the input are treated as ordinary text. A plain byte-level tokenizer
    encodes words independently of context, so they are cached; other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._id_type = np.min_scalar_type(self.vocabulary_size)
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = (
            WordCache(self._encode_words, self._id_type) if self._is_plain() else None
        )

    def _is_plain(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            and None not in map(self._tokenizer.token_to_id, ByteLevel.alphabet())
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return flattened token IDs and the token count per text. Nulls are treated as empty."""
        if self._cache is None:
            return self._encode_strings(texts.fill_null("").to_pylist())
        data, text_starts = to_utf8_buffer(texts)
        is_boundary = _always_starts_token(data)
        is_boundary[text_starts[text_starts > 0] - 1] = False
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        words = Words(
            data, offsets[:-1], offsets[1:], np.searchsorted(offsets, text_starts)
        )
        ids, lengths = self._cache.lists_of(words)
        return ids, np.diff(lengths_to_offsets(lengths)[words.bounds])

    def _encode_strings(self, strings: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), self._id_type
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        """Encode words in concatenated chunks (a third cheaper) and split IDs by byte offset."""
        data = b"".join([*words, b" "])
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        is_chunk_start = ~_always_starts_token(data)[offsets[:-1]]
        is_chunk_start[::_WORDS_PER_CALL] = True
        splits = offsets[np.append(is_chunk_start, True)].tolist()
        ids, _ = self._encode_strings(
            [data[start:end].decode() for start, end in pairwise(splits)]
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Return the number of tokens in `text`, or 0 if it is null."""
    definition = broadcast_file(spark, tokenizer_file)

    def count_tokens(texts: pa.Array) -> pa.Array:
        _, lengths = encoder_for(definition.value).encode(texts)
        return pa.array(lengths)

    return text_udf(spark, count_tokens, "bigint")(text)
