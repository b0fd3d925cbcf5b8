"""MinHash LSH Forest: signatures stored as paths in prefix tries (Bawa, Condie and Ganesan, 2005).

Each text has one path per tree, with one MinHash label per level. A path is packed into a 64-bit
integer as the tree index followed by one byte per label. Sorting the integers therefore puts them
in trie order, with the texts under each node forming a contiguous run of equal prefixes. Two texts
with Jaccard similarity s share a prefix of length d in a given tree with probability s ** d.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.arrays import (
    distinct,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    build_struct_array,
)
from reelmill.llm.words import Words

LEVELS = 7
SKETCH_SCHEMA = "struct<n_shingles: bigint, paths: array<bigint>, probe_depth: int>"

_LABEL_BITS = 8
_MAX_TREES = 128
_HALF_HASH_BITS = np.uint64(32)


def prefix_shift(depth: int) -> int:
    """Return the right shift that reduces a path to its node at `depth`."""
    return (LEVELS - depth) * _LABEL_BITS


def tree_shift(depth: int) -> int:
    """Return the right shift that extracts the tree index from a node at `depth`."""
    return depth * _LABEL_BITS


@dataclass(frozen=True)
class MinHashForest:
    """An LSH forest with a Jaccard `threshold` and a target `recall` for pairs at that threshold.

    A shingle is `shingle_words` consecutive lower-cased words, or all words of a shorter text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        if not 1 <= self.trees <= _MAX_TREES or self.expected_recall(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot serve; at most {_MAX_TREES} fit a path."
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at `depth` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def depth_for(self, probe_counts: Mapping[int, int]) -> int:
        """Return the greatest depth at which expected and measured recall meet the target, or 1.

        `probe_counts` maps each `probe_depth` to the number of corpus texts with that depth.
        """
        depth = LEVELS
        while depth > 1:
            n_recalled = sum(
                count
                for probe_depth, count in probe_counts.items()
                if probe_depth >= depth
            )
            if self.expected_recall(depth) >= self.recall:
                if n_recalled >= self.recall * sum(probe_counts.values()):
                    break
            depth -= 1
        return depth

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle, including duplicates."""
        words = Words.of(pc.utf8_lower(texts))
        is_start = words.room >= self.shingle_words
        is_start[words.bounds[:-1][words.counts > 0]] = True
        return words.owner[is_start], words.grams(self.shingle_words)[is_start]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text. Texts without words have no shingles or paths.

        A text's probe is a copy with as many shingles removed as the threshold allows.
        `probe_depth` is the length of the longest prefix that the two share in any tree.
        """
        sizes, signatures, probe_signatures = self._signatures(texts)
        nonempty_idx = np.flatnonzero(sizes)
        paths = np.repeat(
            np.arange(self.trees, dtype=np.uint64)[:, None], len(nonempty_idx), axis=1
        )
        for level_hashes in signatures:
            label = mix64(level_hashes.astype(np.uint64)) >> np.uint64(64 - _LABEL_BITS)
            paths = paths << np.uint64(_LABEL_BITS) | label
        probe_depth = np.zeros(len(texts), np.int32)
        probe_depth[nonempty_idx] = (
            np.logical_and.accumulate(signatures == probe_signatures)
            .sum(axis=0)
            .max(axis=0)
        )
        return build_struct_array(
            n_shingles=sizes,
            paths=build_list_array(
                np.repeat(nonempty_idx, self.trees),
                paths.T.ravel().view(np.int64),
                len(texts),
            ),
            probe_depth=probe_depth,
        )

    def node_digests(self, texts: pa.Array, depth: int) -> pa.Array:
        """Hash the full MinHash values of the first `depth` levels for each text and tree."""
        sizes, signatures, _ = self._signatures(texts)
        digests = np.arange(self.trees, dtype=np.uint64)[:, None] << _HALF_HASH_BITS
        for level_hashes in signatures[:depth]:
            digests = mix64(digests ^ level_hashes)
        text_idx = np.repeat(np.flatnonzero(sizes), self.trees)
        return build_list_array(text_idx, digests.T.ravel().view(np.int64), len(texts))

    def _signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count, plus the `_minima` of non-empty texts."""
        text_idx, hashes = self._shingles(texts)
        keys = distinct(
            text_idx.view(np.uint64) << _HALF_HASH_BITS | hashes >> _HALF_HASH_BITS
        )
        sizes = np.bincount(
            (keys >> _HALF_HASH_BITS).view(np.int64), minlength=len(texts)
        )
        return sizes, *self._minima(keys.astype(np.uint32), sizes[sizes > 0])

    def _minima(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the MinHash values of texts and their probes, indexed by level, tree and text."""
        starts = lengths_to_offsets(sizes)[:-1]
        probe_sizes = np.ceil(sizes * self.threshold).astype(np.int64)
        # Reduce each text in two segments. Clamp the second to start within the text even if empty.
        segment_starts = np.column_stack(
            [starts, starts + np.minimum(probe_sizes, sizes - 1)]
        ).ravel()
        seeds = np.arange(1, LEVELS * self.trees + 1, dtype=np.uint64)
        minima = np.empty((len(seeds), len(segment_starts)), np.uint32)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(
            minima, mix64(seeds).astype(np.uint32) | 1, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), segment_starts, out=row
            )
        minima = minima.reshape(LEVELS, self.trees, len(sizes), 2)
        signatures = np.minimum(minima[..., 0], minima[..., 1])
        return signatures, np.where(probe_sizes < sizes, minima[..., 0], signatures)

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        text_idx, hashes = self._shingles(texts)
        split_points = np.searchsorted(text_idx, np.arange(1, len(texts)))
        return [
            distinct(shingles)
            for shingles in np.split(hashes.view(np.int64), split_points)
        ]

    def holders(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index: distinct shingles, posting list offsets and text indices."""
        text_idx, hashes = self._shingles(texts)
        order = np.argsort(hashes, kind="stable")
        order = order[run_starts(hashes[order], text_idx[order])]
        starts = run_starts(hashes[order])
        return (
            hashes[order[starts]].view(np.int64),
            np.append(starts, len(order)),
            text_idx[order],
        )

    def typical_shingles(self, texts: pa.Array) -> np.ndarray:
        """Return the shingles that occur in more than half of the texts."""
        shingles, doc_freq = np.unique(
            np.concatenate(self._shingle_sets(texts)), return_counts=True
        )
        return shingles[2 * doc_freq > len(texts)]

    def are_in_core(self, texts: pa.Array, centres: pa.Array) -> pa.Array:
        """Check whether each text is within Jaccard distance (1 - threshold) / 2 of its centre.

        A centre is a set of shingles; a null centre gives False. By the triangle inequality, any
        two texts this close to the same centre meet the similarity threshold.
        """

        def is_close(shingles: np.ndarray, centre: pa.ListScalar) -> bool:
            if not centre.is_valid:
                return False
            n_shared = len(np.intersect1d(shingles, centre.values, assume_unique=True))
            return (
                n_shared / (len(shingles) + len(centre) - n_shared)
                >= (1 + self.threshold) / 2
            )

        return pa.array(map(is_close, self._shingle_sets(texts), centres), pa.bool_())

    def verified_partners(
        self,
        texts: pa.Array,
        paths: np.ndarray,
        depth: int,
        min_candidate_idx: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (text index, match indices, exact Jaccard similarities) for texts with matches.

        Candidates must share a prefix of length `depth` with the text and have an index no lower
        than its entry in `min_candidate_idx`.
        """
        order = np.argsort(paths, axis=None)
        sorted_prefixes = paths.ravel()[order] >> prefix_shift(depth)
        leaf_text_idx = order // self.trees
        prefixes = paths >> prefix_shift(depth)
        leaf_starts = np.searchsorted(sorted_prefixes, prefixes)
        leaf_counts = np.searchsorted(sorted_prefixes, prefixes, "right") - leaf_starts

        similarity_index = _SimilarityIndex(*self._shingles(texts), len(texts))
        for text_idx in np.flatnonzero(min_candidate_idx < len(texts)).tolist():
            collisions = np.flatnonzero(
                np.bincount(
                    leaf_text_idx[
                        concat_ranges(leaf_starts[text_idx], leaf_counts[text_idx])
                    ]
                )
            )
            candidates = collisions[collisions >= min_candidate_idx[text_idx]]
            similarity = similarity_index.jaccard(text_idx, candidates)
            is_similar = similarity >= self.threshold
            if is_similar.any():
                yield text_idx, candidates[is_similar], similarity[is_similar]


class _SimilarityIndex:
    """Exact Jaccard index over `count` texts, built from each shingle's text index and hash.

    Each text is stored as a delta (`_quirks`): the symmetric difference between its shingles and
    the majority shingle set. Two texts have the same symmetric difference as their deltas, so
    near-duplicates are cheap to compare.
    """

    def __init__(self, text: np.ndarray, hashes: np.ndarray, count: int):
        vocabulary, shingle_ids = np.unique(hashes, return_inverse=True)
        vocab_size = len(vocabulary)
        pair_keys = distinct(text * vocab_size + shingle_ids)
        self._sizes = np.bincount(pair_keys // vocab_size, minlength=count)

        majority_shingles = np.flatnonzero(
            2 * np.bincount(pair_keys % vocab_size) > count
        )
        majority_keys = np.add.outer(
            np.arange(count) * vocab_size, majority_shingles
        ).ravel()
        text_idx, self._quirks = np.divmod(
            np.setxor1d(pair_keys, majority_keys, assume_unique=True), vocab_size
        )
        self._n_quirks = np.bincount(text_idx, minlength=count)
        self._first_quirk = lengths_to_offsets(self._n_quirks)
        self._owners = np.sort(self._quirks * count + text_idx) % count
        self._n_owners = np.bincount(self._quirks, minlength=vocab_size)
        self._first_owner = lengths_to_offsets(self._n_owners)

    def jaccard(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        delta = self._quirks[
            self._first_quirk[text_idx] : self._first_quirk[text_idx + 1]
        ]
        postings = self._owners[
            concat_ranges(self._first_owner[delta], self._n_owners[delta])
        ]
        delta_overlap = np.bincount(postings, minlength=len(self._sizes))[candidates]
        n_differing = len(delta) + self._n_quirks[candidates] - 2 * delta_overlap
        total_size = self._sizes[text_idx] + self._sizes[candidates]
        return (total_size - n_differing) / (total_size + n_differing)
