"""A fixed-size cache of per-word results, effective because most words in a corpus repeat."""

from collections.abc import Callable

import numpy as np

from reelmill.llm.arrays import lengths_to_offsets, concat_ranges
from reelmill.llm.words import Words

RaggedArray = tuple[np.ndarray, np.ndarray]
"""One list of numbers per word, stored as the flattened values and the length of each list."""

_CHECK_SEED = 1
_VALUES_PER_SLOT = 6


class WordCache:
    """Direct-mapped cache that calls `compute` only for cache misses.

    One hash of a word selects its slot, and a second, independent hash verifies that the slot holds
    that word. On a collision the newest word evicts the old entry. The cache is cleared when full.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], RaggedArray],
        dtype: type,
        slot_bits: int = 21,
    ):
        self._compute = compute
        self._slot_shift = np.uint64(64 - slot_bits)
        slot_dtype = np.dtype(
            [("check", np.uint64), ("start", np.uint32), ("length", np.uint32)]
        )
        self._slots = np.zeros(1 << slot_bits, slot_dtype)
        self._capacity = _VALUES_PER_SLOT << slot_bits
        self._values = np.empty(self._capacity, dtype)
        self._used = 0

    def lists_of(self, words: Words) -> RaggedArray:
        """Return each word's list of values, computing and caching any that are missing."""
        if self._used >= self._capacity:
            self._slots[:] = 0
            self._used = 0
        slots = (words.hashes >> self._slot_shift).view(np.int64)
        checksums = words.seeded_hashes(_CHECK_SEED)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["check"] != checksums)
        if len(misses):
            _, first, inverse = np.unique(
                checksums[misses], return_index=True, return_inverse=True
            )
            new_idx = misses[first]
            new_entries = self._append(
                checksums[new_idx], *self._compute(words.spelled(new_idx))
            )
            self._slots[slots[new_idx]] = new_entries
            entries[misses] = new_entries[inverse]
        lengths = entries["length"].astype(np.int64)
        return self._values.take(concat_ranges(entries["start"], lengths)), lengths

    def _append(
        self, checksums: np.ndarray, values: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        start, end = self._used, self._used + len(values)
        if end > len(self._values):
            self._values = np.concatenate([self._values[:start], values])
        self._values[start:end] = values
        self._used = end
        entries = np.empty(len(checksums), self._slots.dtype)
        entries["check"], entries["length"] = checksums, lengths
        entries["start"] = start + lengths_to_offsets(lengths)[:-1]
        return entries
