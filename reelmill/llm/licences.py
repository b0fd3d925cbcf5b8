"""Detect licences and licence notices using the Dice coefficient over word bigrams.

For sets A and B the coefficient is 2|A & B| / (|A| + |B|). It can reach a threshold t only if
|B| lies between |A|*t/(2-t) and |A|*(2-t)/t. Templates are sorted by size, so each passage's
candidate templates form a contiguous range, which is empty for most passages.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import (
    distinct,
    find_equal_ranges,
    build_list_array,
    concat_ranges,
    run_starts,
    build_struct_array,
)
from reelmill.llm.columns import pack_input_row, unpack_input_row, sanitize_text
from reelmill.llm.licence_templates import STANDARD_TEMPLATES, Template
from reelmill.llm.words import ALPHANUMERIC, Words, byte_class, classify_bytes
from reelmill.llm.workers import text_udf

MIN_DICE = 0.85
MAX_TEMPLATE_CHARS = 16_000_000
"""Size limit for the broadcast templates. The full SPDX list fits several times over."""

# Normalise typography and spelling variants that do not affect a licence's identity.
_NORMALISATION_RULES = (
    (r"\r\n?", "\n"),
    (r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " "),
    (r"\n[ \t#*/;>]+\n", "\n\n"),
    (r"licenc", "licens"),
    (r"https://", "http://"),
    (r" & ", " and "),
)
_SENTENCE_END = byte_class(rb"[.!?]")
_PHRASE_WORDS = 5
_MAX_GAP_WORDS = 20
"""Maximum gap between template phrases within one quotation, to allow for names and dates."""
_BIGRAM_BITS = np.uint64(40)
_MATCHES_SCHEMA = (
    "array<struct<licence: string, dice: double, first_word: bigint, n_words: bigint>>"
)


def load_templates(directory: str) -> list[Template]:
    """Load one template per `<licence>.txt` in a local directory, e.g. a copy of the SPDX texts."""
    files = sorted(Path(directory).glob("*.txt"))
    return [Template(file.stem, file.read_text(encoding="utf-8")) for file in files]


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add the licence `matches` in each row's `text`, plus the best match's `licence` and `dice`.

    Templates are compared with the full text, each paragraph, line and sentence, and each run of
    lines that quotes a template, ignoring case and punctuation. Each passage matches only its
    highest-scoring template. `matches` holds the best passage per licence, ordered by descending
    `dice`. Ties are broken by licence name, then by the earliest and shortest passage. Texts that
    are null, empty or contain no licence get no matches and a null `licence` and `dice`.

    Rows are processed independently, without a shuffle. Duplicate rows get identical results, and
    empty input gives empty output. Input columns are preserved unless an output column has the
    same name.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must be above 0 and at most 1, not {min_dice}.")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan for templates in groups of {MAX_TEMPLATE_CHARS} characters."
        )
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(_TemplateIndex(templates))
    scan_udf = text_udf(
        spark, lambda texts: index.value.matches(texts, min_dice), _MATCHES_SCHEMA
    )
    best_match = F.get("matches", 0)
    return unpack_input_row(
        pack_input_row(docs, scan_udf(sanitize_text()).alias("matches")),
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def _extract_normalised_words(texts: pa.Array) -> Words:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALISATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return Words.of(texts, ALPHANUMERIC)


def _iter_passage_spans(
    words: Words, phrases: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word offsets and lengths for texts, paragraphs, lines, sentences and quotations."""

    def to_word_bounds(byte_offsets: np.ndarray) -> np.ndarray:
        return distinct(
            np.concatenate([words.bounds, np.searchsorted(words.starts, byte_offsets)])
        )

    data = np.frombuffer(words.data, np.uint8)
    line_ends = np.flatnonzero(data == ord("\n"))
    paragraph_ends = line_ends[data[line_ends + 1] == ord("\n")]
    terminators = np.flatnonzero(classify_bytes(words.data, _SENTENCE_END))
    sentence_ends = np.concatenate(
        [terminators[data[terminators + 1] <= ord(" ")], paragraph_ends]
    )
    yield words.bounds[:-1], words.counts
    for bounds in map(
        to_word_bounds, filter(len, (paragraph_ends, line_ends, sentence_ends))
    ):
        yield bounds[:-1], np.diff(bounds)
    yield _find_quotation_spans(words, phrases, to_word_bounds(line_ends))


def _find_quotation_spans(
    words: Words, phrases: np.ndarray, line_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group nearby phrase matches into spans of whole lines. `phrases` must be sorted."""
    _, match_counts = find_equal_ranges(phrases, words.grams(_PHRASE_WORDS))
    positions = np.flatnonzero((match_counts > 0) & (words.room >= _PHRASE_WORDS))
    group_ids = np.cumsum(
        np.diff(positions, prepend=0) > _PHRASE_WORDS + _MAX_GAP_WORDS
    )
    group_starts = run_starts(words.owner[positions], group_ids)
    last_positions = np.maximum.reduceat(positions, group_starts)
    starts = line_bounds[
        np.searchsorted(line_bounds, positions[group_starts], "right") - 1
    ]
    ends = line_bounds[np.searchsorted(line_bounds, last_positions + _PHRASE_WORDS)]
    return starts, ends - starts


def _build_bigram_sets(
    bigrams: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (passage index, bigram) pairs, sorted by passage."""
    (passage_idx,) = np.nonzero(lengths > 1)
    counts = lengths[passage_idx] - 1
    keys = np.repeat(np.arange(len(counts), dtype=np.uint64) << _BIGRAM_BITS, counts)
    mask = (np.uint64(1) << _BIGRAM_BITS) - np.uint64(1)
    keys = distinct(keys | (bigrams[concat_ranges(starts[passage_idx], counts)] & mask))
    return passage_idx[(keys >> _BIGRAM_BITS).view(np.int64)], (keys & mask).view(
        np.int64
    )


class _TemplateIndex:
    """An inverted index from bigrams to templates, with templates numbered by ascending size."""

    def __init__(self, templates: Sequence[Template]):
        words = _extract_normalised_words(
            pa.array([template.text for template in templates], pa.string())
        )
        template_idx, bigrams = _build_bigram_sets(
            words.grams(2), words.bounds[:-1], words.counts
        )
        sizes = np.bincount(template_idx, minlength=len(templates))
        size_order = np.argsort(sizes, kind="stable")
        names = np.array([templates[idx].licence for idx in size_order], object)
        self._sizes = sizes[size_order]
        self._names, self._licence = np.unique(names, return_inverse=True)
        self._phrases = distinct(words.grams(_PHRASE_WORDS))
        self._bigrams = pa.array(distinct(bigrams))
        self._postings = np.sort(
            bigrams * len(templates) + np.argsort(size_order)[template_idx]
        )

    def matches(self, texts: pa.Array, min_dice: float) -> pa.Array:
        words = _extract_normalised_words(texts)
        bigrams = words.grams(2)
        passage_matches = [
            self._best(bigrams, *spans, min_dice)
            for spans in _iter_passage_spans(words, self._phrases)
        ]
        starts, lengths, licence_idx, dice = map(
            np.concatenate, zip(*passage_matches, strict=True)
        )
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1

        order = np.lexsort((lengths, starts, -dice, licence_idx, text_idx))
        best = order[run_starts(text_idx[order], licence_idx[order])]
        best = best[np.lexsort((licence_idx[best], -dice[best], text_idx[best]))]
        match_structs = build_struct_array(
            licence=pa.array(self._names[licence_idx[best]], pa.string()),
            dice=dice[best],
            first_word=(starts - words.bounds[text_idx])[best],
            n_words=lengths[best],
        )
        return build_list_array(text_idx[best], match_structs, len(texts))

    def _best(
        self,
        bigrams: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_dice: float,
    ) -> tuple:
        """Return the start, length, best licence and Dice coefficient of each matching passage."""
        passage_idx, passage_bigrams = _build_bigram_sets(bigrams, starts, lengths)
        sizes = np.bincount(passage_idx, minlength=len(starts))
        min_size_ratio = min_dice / (2 - min_dice)
        template_starts = np.searchsorted(self._sizes, np.floor(sizes * min_size_ratio))
        template_ends = np.searchsorted(
            self._sizes, np.ceil(sizes / min_size_ratio), "right"
        )

        is_indexed = pc.is_in(passage_bigrams, self._bigrams).to_numpy(
            zero_copy_only=False
        )
        candidates = np.flatnonzero(
            is_indexed & (template_starts < template_ends)[passage_idx]
        )
        passage_idx = passage_idx[candidates]
        base_keys = passage_bigrams[candidates] * len(self._sizes)
        posting_starts = np.searchsorted(
            self._postings, base_keys + template_starts[passage_idx]
        )
        counts = (
            np.searchsorted(self._postings, base_keys + template_ends[passage_idx])
            - posting_starts
        )
        pair_keys = self._postings[concat_ranges(posting_starts, counts)]
        pair_keys += np.repeat(passage_idx * len(self._sizes) - base_keys, counts)
        pair_keys, n_shared = np.unique(pair_keys, return_counts=True)
        passage_idx, template_idx = np.divmod(pair_keys, len(self._sizes))

        dice = 2 * n_shared / (sizes[passage_idx] + self._sizes[template_idx])
        licence_idx = self._licence[template_idx]
        matched = np.flatnonzero(dice >= min_dice)
        matched = matched[
            np.lexsort((licence_idx[matched], -dice[matched], passage_idx[matched]))
        ]
        best = matched[run_starts(passage_idx[matched])]
        return (
            starts[passage_idx[best]],
            lengths[passage_idx[best]],
            licence_idx[best],
            dice[best],
        )
