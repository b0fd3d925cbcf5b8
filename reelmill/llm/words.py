"""Flat-array representation of the words in a batch of texts, for vectorized processing.

Words are compared by their 64-bit hashes unless stated otherwise.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelmill.llm.arrays import parent_indices, mix64


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
"""ASCII letters and digits, plus all non-ASCII characters."""

_CHUNK_BYTES = 8
_LONGEST_CHUNKED_WORD = 4 * _CHUNK_BYTES
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT_MASK = np.uint64(0xFFFF)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes, right-padded with spaces, and the text offsets.

    Nulls are treated as empty.
    """
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    content = memoryview(data or b"")[offsets[0] : offsets[-1]]
    return b"".join([content, b" " * _CHUNK_BYTES]), offsets - offsets[0]


def classify_bytes(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.translate(table), bool)


class Fingerprints(NamedTuple):
    """Each word window's `start`, and the `position` and `value` of its minimum n-gram hash."""

    start: np.ndarray
    position: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class Words:
    """Words as byte ranges in `data`. Text `t` contains words `bounds[t]:bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> "Words":
        """Split each text into maximal runs of `word_bytes`. A null text has no words."""
        separated = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, " ")
        data, text_starts = to_utf8_buffer(separated)
        is_word_byte = classify_bytes(data, word_bytes)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def place(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.seeded_hashes(0)

    def seeded_hashes(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds produce independent hashes."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        state = (lengths + (seed << 32)).view(np.uint64) * _ODD_MULTIPLIER
        state = mix64(
            state ^ (chunks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        )
        pending = np.flatnonzero(lengths > _CHUNK_BYTES)
        for offset in range(_CHUNK_BYTES, _LONGEST_CHUNKED_WORD, _CHUNK_BYTES):
            remaining = lengths[pending] - offset
            chunk = chunks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            state[pending] = mix64(state[pending] ^ chunk)
            pending = pending[remaining > _CHUNK_BYTES]
        long_word_hashes = [
            xxh3_64_intdigest(word, seed) for word in self.spelled(pending)
        ]
        state[pending] = np.array(long_word_hashes, np.uint64)
        return state

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the words at `indices` as bytes."""
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in spans]

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as Arrow strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = map(pa.py_buffer, (offsets.astype(np.int32), self.data))
        words_and_separators = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
        return words_and_separators.take(2 * indices)

    def grams(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        state = self.hashes.copy()
        for shift in range(1, ngram_size):
            state *= _ODD_MULTIPLIER
            state[:-shift] += self.hashes[shift:] * (self.room[:-shift] > shift)
        return mix64(state)

    def winnow(self, ngram_size: int, window_size: int) -> Fingerprints:
        """Select the minimum n-gram hash in each window of `window_size` words, leftmost on ties.

        The selection depends only on the window's words, so two texts that share a window also
        share its fingerprint (Schleimer, Wilkerson and Aiken, 2003).
        """
        if not 1 <= ngram_size <= window_size <= _SHIFT_MASK:
            raise ValueError(
                f"Cannot winnow grams of {ngram_size} words in windows of {window_size}."
            )
        ngram_hashes = self.grams(ngram_size)
        ranks = ngram_hashes & ~_SHIFT_MASK
        min_ranks = ranks.copy()
        for shift in range(1, window_size - ngram_size + 1):
            np.minimum(
                min_ranks[:-shift],
                ranks[shift:] | np.uint64(shift),
                out=min_ranks[:-shift],
            )
        start = np.flatnonzero(self.room >= window_size)
        position = start + (min_ranks[start] & _SHIFT_MASK).view(np.int64)
        return Fingerprints(start, position, ngram_hashes[position])
