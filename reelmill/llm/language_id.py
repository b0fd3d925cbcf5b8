"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language assigns a probability to every subword piece. A word's probability is the sum over all
of its segmentations, computed with the forward algorithm. Piece probabilities are learned by
expectation-maximisation on the same lattices (Kudo, 2018); the vocabulary itself never changes.
"""

from base64 import b64decode
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_starts,
    build_struct_array,
)
from reelmill.llm.columns import pack_input_row, unpack_input_row, sanitize_text
from reelmill.llm.tokenization import broadcast_file
from reelmill.llm.word_cache import RaggedArray, WordCache
from reelmill.llm.words import Words
from reelmill.llm.workers import SLICE_BYTES, Batches, map_texts, text_udf
from reelmill.workspace import materialize_phase, release

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
MAX_LANGUAGES = 256
"""Enforced because the model, which holds one probability per language and piece, is broadcast."""

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,31}"
"""Longer runs of letters, as in scripts written without spaces, are split into several words."""
_SINGLE_BYTE_SHARE = 0.03
"""Probability mass reserved for the 256 single-byte pieces, so no word has zero probability."""
_PSEUDO_COUNT = 1e-3
_SCALE_PER_BYTE = 100.0
"""Keeps all sums within float64 range, given the word length limit and byte probability floor."""


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


class _VocabularyTrie:
    """A trie of the pieces in a rank-file vocabulary, plus all single bytes."""

    def __init__(self, rank_file: str):
        file_pieces = (
            b64decode(line.split()[0])
            for line in rank_file.splitlines()
            if line.strip()
        )
        self.spellings = sorted(
            {*file_pieces, *(bytes([value]) for value in range(256))} - {b""}
        )
        self.lengths = np.array([len(piece) for piece in self.spellings])
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.spellings:
            node = -1
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children))
            terminal_nodes.append(node)
        self._children = pd.Index(children)
        self._piece_at = np.full(len(children), -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def occurrences(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and id of each piece in `data` that fits within `remaining_bytes`."""
        offsets = np.flatnonzero(remaining_bytes > 0)
        nodes, depth = np.full(len(offsets), -1), 0
        match_offsets = [offsets[:0]]
        match_ids = [offsets[:0]]
        while len(offsets):
            nodes = self._children.get_indexer(nodes * 256 + data[offsets + depth])
            depth += 1
            piece_ids = np.where(nodes >= 0, self._piece_at[nodes], -1)
            match_offsets.append(offsets[piece_ids >= 0])
            match_ids.append(piece_ids[piece_ids >= 0])
            is_active = (nodes >= 0) & (remaining_bytes[offsets] > depth)
            offsets = offsets[is_active]
            nodes = nodes[is_active]
        return np.concatenate(match_offsets), np.concatenate(match_ids)


@lru_cache(maxsize=1)
def _get_vocabulary_trie(rank_file: str) -> _VocabularyTrie:
    return _VocabularyTrie(rank_file)


class _SegmentationLattice:
    """A lattice of all segmentations of a batch of words, each prefixed with a space.

    There is a node before every byte and at the end of each word. Each edge is a matched piece.
    """

    def __init__(self, trie: _VocabularyTrie, words: list[bytes]):
        self.lengths = np.fromiter(map(len, words), np.int64) + 1
        offsets = lengths_to_offsets(self.lengths + 1)
        word_idx = parent_indices(self.lengths + 1)
        self.first = offsets[:-1]
        self.last = offsets[1:] - 1
        self._room = self.last[word_idx] - np.arange(offsets[-1])
        data = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8)
        self.source, self.piece = trie.occurrences(data, self._room)
        self.target = self.source + trie.lengths[self.piece]
        self.word = word_idx[self.source]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Sum the path weights from the word's start to each node, with one column per model."""
        return self._sweep(
            weights, self.first, self.source, self.target, -self._room[self.source]
        )

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Sum the path weights from each node to the end of its word."""
        return self._sweep(
            weights, self.last, self.target, self.source, self._room[self.target]
        )

    def _sweep(self, weights, start_nodes, sources, targets, edge_levels) -> np.ndarray:
        sums = np.zeros((len(self._room), *weights.shape[1:]))
        sums[start_nodes] = 1
        order = np.argsort(edge_levels.astype(np.int16), kind="stable")
        for start, end in pairwise([*run_starts(edge_levels[order]), len(order)]):
            edges = order[start:end]
            sums[targets[edges]] += sums.take(sources[edges], axis=0) * weights.take(
                edges, axis=0
            )
        return sums


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language models. `probabilities` has a row per piece and a column per language."""

    languages: tuple[str, ...] = field(compare=False)
    rank_file: str = field(compare=False, repr=False)
    probabilities: np.ndarray = field(compare=False, repr=False)
    identity: str = field(default_factory=lambda: uuid4().hex)

    @property
    def pieces(self) -> list[bytes]:
        """The vocabulary pieces, in the row order of `probabilities`."""
        return _get_vocabulary_trie(self.rank_file).spellings

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Return the log probability of each word in each language."""
        trie = _get_vocabulary_trie(self.rank_file)
        lattice = _SegmentationLattice(trie, words)
        scale = (_SCALE_PER_BYTE**trie.lengths)[lattice.piece, None]
        sums = lattice.forward(self.probabilities.take(lattice.piece, axis=0) * scale)
        return (
            np.log(sums[lattice.last])
            - np.log(_SCALE_PER_BYTE) * lattice.lengths[:, None]
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of each row's full `text`, and its `score`.

        The score is the posterior probability under a uniform prior. Ties are broken by language
        name. Null texts and texts without letters get `und` and 0, as do all texts if the model
        has no languages. Only `text` is read. Duplicate rows get identical results, and empty
        input gives empty output. Input columns are preserved unless an output column has the same
        name.
        """
        spark = docs.sparkSession
        model = spark.sparkContext.broadcast(self)
        predict_udf = text_udf(
            spark,
            lambda texts: _predict_languages(model.value, texts),
            "struct<lang_pred: string, score: double>",
            slice_bytes=SLICE_BYTES // max(2, len(self.languages) // 2),
        )
        prediction = predict_udf(F.array_join(_extract_words(sanitize_text()), " "))
        return unpack_input_row(
            pack_input_row(docs, prediction.alias("found")),
            "found.lang_pred",
            "found.score",
        )


@lru_cache(maxsize=1)
def _get_word_score_cache(model: LanguageModel) -> WordCache:
    def score_words(words: list[bytes]) -> RaggedArray:
        scores = model.log_probabilities(words).astype(np.float32)
        return scores.ravel(), np.full(len(words), len(model.languages))

    return WordCache(score_words, np.float32, slot_bits=20)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    n_languages = len(model.languages)
    best_idx = np.full(len(texts), n_languages)
    scores = np.zeros(len(texts))
    if n_languages and len(words):
        has_words = words.counts > 0
        word_log_probs, _ = _get_word_score_cache(model).lists_of(words)
        starts = words.bounds[:-1][has_words]
        log_probs = np.add.reduceat(
            word_log_probs.reshape(-1, n_languages), starts, dtype=np.float64
        )
        best_idx[has_words] = log_probs.argmax(axis=1)
        scores[has_words] = 1 / np.exp(
            log_probs - log_probs.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return build_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(best_idx),
        score=scores,
    )


def train_language_model(
    docs: DataFrame, rank_file: str, iterations: int = 3
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null `lang` or no letters.

    `rank_file` lists one base64-encoded piece per line. The corpus is scanned once to count words
    per language, including duplicate rows. The EM iterations then run on the distinct words.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_file(spark, rank_file)
    word = F.explode(_extract_words(sanitize_text())).alias("text")
    labelled_words = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), word
    )
    word_counts = materialize_phase(
        labelled_words.groupBy("lang", "text").count(), "word-counts"
    )
    language_rows = (
        word_counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"A model of over {MAX_LANGUAGES} languages is not supported.")
    languages = tuple(sorted(lang for (lang,) in language_rows))

    trie = _get_vocabulary_trie(vocabulary.value)
    probabilities = _normalise_counts(
        np.zeros((len(trie.lengths), len(languages))), trie
    )
    for _ in range(iterations if languages else 0):
        expected_counts = _compute_expected_counts(
            word_counts, languages, vocabulary, probabilities
        )
        probabilities = _normalise_counts(expected_counts, trie)
    release(word_counts)
    return LanguageModel(languages, vocabulary.value, probabilities)


def _normalise_counts(expected_counts: np.ndarray, trie: _VocabularyTrie) -> np.ndarray:
    smoothed = expected_counts + _PSEUDO_COUNT
    floor = (trie.lengths == 1)[:, None] * (_SINGLE_BYTE_SHARE / 256)
    return ((1 - _SINGLE_BYTE_SHARE) * smoothed / smoothed.sum(axis=0) + floor).astype(
        np.float32
    )


def _compute_expected_counts(
    word_counts: DataFrame,
    languages: tuple[str, ...],
    vocabulary: Broadcast,
    probabilities: np.ndarray,
) -> np.ndarray:
    """Run the E-step: compute expected piece counts per language over all word segmentations."""
    broadcast_probs = word_counts.sparkSession.sparkContext.broadcast(
        probabilities.ravel()
    )

    def accumulate_counts(batches: Batches) -> Batches:
        trie = _get_vocabulary_trie(vocabulary.value)
        totals = np.zeros(len(broadcast_probs.value))
        scale = _SCALE_PER_BYTE**trie.lengths
        for batch in batches:
            lattice = _SegmentationLattice(
                trie, batch["text"].cast(pa.binary()).to_pylist()
            )
            language_idx = pd.Index(languages).get_indexer(batch["lang"].to_pandas())
            cell_idx = lattice.piece * len(languages) + language_idx[lattice.word]
            weights = broadcast_probs.value[cell_idx] * scale[lattice.piece]
            forward_sums = lattice.forward(weights)
            backward_sums = lattice.backward(weights)
            edge_mass = (
                forward_sums[lattice.source] * weights * backward_sums[lattice.target]
            )
            word_weights = batch["count"].to_numpy() / forward_sums[lattice.last]
            np.add.at(totals, cell_idx, edge_mass * word_weights[lattice.word])
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_cells, "expected": totals[nonzero_cells]}
        )

    grouped = map_texts(
        word_counts, accumulate_counts, "cell bigint, expected double"
    ).groupBy("cell")
    cells, sums = grouped.sum("expected").toArrow().columns
    broadcast_probs.destroy()
    expected_counts = np.zeros(probabilities.shape)
    expected_counts.ravel()[cells.to_numpy()] = sums.to_numpy()
    return expected_counts
