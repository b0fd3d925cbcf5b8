"""Quality rules that measure how far a text's statistics deviate from ordinary prose.

Each text has two histograms: one of character classes, and one of a language's most common words
plus a bucket for all other words. Both are compared with the language's reference by Jensen-Shannon
distance. Markup and all-caps text skew the first; keyword lists and boilerplate skew the second.

Only built-in Spark functions are used. Scoring requires no shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase, punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.columns import (
    INPUT,
    pack_input_row,
    expand_struct_once,
    let,
    unpack_input_row,
    replace_chars,
    words,
)
from reelmill.operators.ordering import top_k_per_group

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
PUNCTUATION_TOKEN = " "
"""Word histogram placeholder for any word that is a single ASCII punctuation character, such as `|`."""
MAX_LANGUAGES = 512
"""Limit on the number of references, since they are embedded in the query plan."""

CHARACTER_CLASSES = (
    "lower case",
    "white space",
    "upper case",
    "digit",
    "punctuation",
    "other",
)
_CLASS_PATTERNS = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"\s+",
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}]+""",
)

_SHARE_STEPS = 1000
_MIN_VARIETY = 3
"""Minimum root type-token ratio, distinct words / sqrt(words). Prose of any length is well above it."""

_REFERENCES_SCHEMA = (
    "array<struct<lang: string, characters: array<double>, words: array<string>, "
    "word_shares: array<double>>>"
)
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LanguageReference:
    """A language's relative frequencies for the `CHARACTER_CLASSES` and for its common `words`."""

    lang: str
    characters: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class DistanceLimit:
    """Maximum distance from a reference for long texts, with extra tolerance for short ones.

    Sampling noise adds divergence (squared distance) inversely proportional to the number of
    observations, so an extra `chance / observations` is allowed. Histograms with fewer than
    `min_observations` are not checked.
    """

    distance: float
    chance: float
    min_observations: int

    def used(self, distance: Column, observations: Column) -> Column:
        """Return the ratio of `distance` to the allowed distance; the text fails above 1."""
        max_distance = F.sqrt(
            self.distance**2 + self.chance / F.greatest(observations, F.lit(1))
        )
        return F.when(
            observations >= self.min_observations, distance / max_distance
        ).otherwise(0.0)


CHARACTER_LIMIT = DistanceLimit(distance=0.28, chance=6.0, min_observations=100)
WORD_LIMIT = DistanceLimit(distance=0.3, chance=5.0, min_observations=MIN_WORDS)


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    max_word_length: int = 5,
    min_language_words: int = 1000,
) -> list[LanguageReference]:
    """Fit one reference per non-null `lang` with at least `min_language_words` words of prose.

    Common words are the most frequent words of up to `max_word_length` characters. These are
    function words, which occur in prose on any topic. `PUNCTUATION_TOKEN` is always included.

    Scans all texts. To keep low-quality text from skewing the references, short and repetitive texts
    are excluded from the word counts, and character shares are medians across texts.
    """
    labelled_docs = docs.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang")
    )
    word_shares = defaultdict(lambda: {PUNCTUATION_TOKEN: 0.0})
    top_words = _find_most_common_words(
        labelled_docs, common_words, max_word_length, min_language_words
    )
    for lang, _, word, share in sorted(_collect_bounded(top_words, common_words)):
        word_shares[lang][word] = share
    char_medians = _compute_median_character_shares(
        labelled_docs.filter(F.col("lang").isin(*word_shares))
    )
    return [
        LanguageReference(
            lang,
            [n / sum(medians) for n in medians],
            [*word_shares[lang]],
            [*word_shares[lang].values()],
        )
        for lang, medians in sorted(_collect_bounded(char_medians, 1))
        if any(medians)
    ]


def _collect_bounded(df: DataFrame, rows_per_language: int) -> list:
    rows = df.limit(MAX_LANGUAGES * rows_per_language + 1).collect()
    if len(rows) > MAX_LANGUAGES * rows_per_language:
        raise ValueError(
            f"References for over {MAX_LANGUAGES} languages are not supported."
        )
    return rows


def _find_most_common_words(
    labelled_docs: DataFrame, top_k: int, max_length: int, min_total: int
) -> DataFrame:
    n_words = F.size("words")
    n_distinct = F.size(F.array_distinct("words"))
    is_prose = (n_words >= MIN_WORDS) & (n_distinct >= _MIN_VARIETY * F.sqrt(n_words))
    counts = (
        labelled_docs.select("lang", words(F.col("text")).alias("words"))
        .select("lang", F.explode(F.when(is_prose, F.col("words"))).alias("word"))
        .groupBy(
            "lang",
            F.when(
                F.length("word") <= max_length, _normalise_punctuation(F.col("word"))
            ).alias("word"),
        )
        .count()
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    return (
        top_k_per_group(
            counts, "lang", [F.isnull("word"), F.desc("count"), "word"], top_k
        )
        .filter(F.isnotnull("word"))
        .join(totals.filter(F.col("total") >= min_total), "lang")
        .select("lang", "rank", "word", F.col("count") / F.col("total"))
    )


def _normalise_punctuation(word: Column) -> Column:
    return F.when(word.isin(*punctuation), PUNCTUATION_TOKEN).otherwise(word)


def _compute_median_character_shares(labelled_docs: DataFrame) -> DataFrame:
    """Compute per-language medians, quantizing shares first to bound the exact median's state."""
    shares = let(
        _strip_common_chars(F.col("text")),
        lambda stripped: _character_shares(F.col("text"), stripped),
    )
    quantized_shares = F.transform(
        shares, lambda share: F.rint(share * _SHARE_STEPS).cast("int")
    )
    medians = (F.median(F.col("steps")[i]) for i in range(len(CHARACTER_CLASSES)))
    return (
        labelled_docs.filter(F.length("text") >= CHARACTER_LIMIT.min_observations)
        .select("lang", expand_struct_once(F.struct(quantized_shares.alias("steps"))))
        .groupBy("lang")
        .agg(F.array(*medians))
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    character_limit: DistanceLimit = CHARACTER_LIMIT,
    word_limit: DistanceLimit = WORD_LIMIT,
) -> DataFrame:
    """Add counts, reference distances and pass/fail flags for each row's `text`.

    n_words          runs of characters other than ASCII whitespace
    word_chars       code points in those words
    n_symbols        characters in `SYMBOLS`
    n_dup_lines      non-blank lines that duplicate an earlier line
    n_repeat_words   words covered by a trigram that occurs more than once in the text
    base_failed      fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` repeated
    kept             not `base_failed`, and within both limits for at least one reference
    nearest_lang     language of the best-matching reference, with ties broken by name
    char_distance, word_distance   distances from that reference, between 0 and 1

    If `references` is omitted, they are fitted on `docs`. A row's `lang` may be wrong or null; if it
    names a language with no reference, the word limit is skipped. Null text is treated as empty and
    fails. If there are no references, the distances are null and only the base rules apply.
    Duplicate rows get identical results, and empty input gives empty output. Input columns are
    preserved unless an output column has the same name.
    """
    references = fit_references(docs) if references is None else references
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text_parts = F.struct(
        words(text).alias("words"), _strip_common_chars(text).alias("unusual")
    )
    profile = let(
        text_parts,
        lambda parts: _build_text_profile(text, parts.words, parts.unusual, references),
    )
    nearest = _find_nearest_reference(references, character_limit, word_limit)
    is_unsupported_lang = (
        ~F.col("lang").cast("string").isin(*(ref.lang for ref in references))
    )
    profiled_docs = pack_input_row(
        docs, is_unsupported_lang.alias("is_foreign"), expand_struct_once(profile)
    )
    scored_docs = profiled_docs.select(
        INPUT, *_BASE_COUNTS, expand_struct_once(nearest)
    )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return unpack_input_row(
        scored_docs,
        *_BASE_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & (F.zeroifnull("used") <= 1)).alias("kept"),
        "nearest_lang",
        "char_distance",
        "word_distance",
    )


def _build_text_profile(
    text: Column,
    tokens: Column,
    stripped_text: Column,
    references: Sequence[LanguageReference],
) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": _count_chars(stripped_text, SYMBOLS),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_chars": F.length(text),
    }
    vocabulary = sorted(
        {*punctuation, *(word for ref in references for word in ref.words)}
    )
    common_tokens = F.transform(
        F.filter(tokens, lambda word: word.isin(*vocabulary)), _normalise_punctuation
    )
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        _character_shares(text, stripped_text).alias("characters"),
        _count_values(common_tokens).alias("common"),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting hashes packed with positions is cheap; the few candidates are then compared exactly.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def pack(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32) + start

    def unpack(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    packed_hashes = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), pack)
    candidates = _find_duplicates(
        packed_hashes, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    trigrams = F.transform(F.array_distinct(candidates), unpack)
    starts = F.array_distinct(
        _find_duplicates(trigrams, lambda a, b: a.words == b.words)["start"]
    )
    return F.when(
        F.size(tokens) > 3, let(F.sort_array(starts), count_covered_words)
    ).otherwise(0)


def _find_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return each element that has a duplicate, once or twice. Duplicates must be adjacent when sorted."""

    def find_adjacent_matches(sorted_values: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(sorted_values))
        pair_starts = F.filter(
            indices,
            lambda i: is_match(F.get(sorted_values, i), F.get(sorted_values, i + 1)),
        )
        return F.flatten(
            F.transform(
                pair_starts, lambda i: F.array(sorted_values[i], sorted_values[i + 1])
            )
        )

    return let(F.sort_array(values), find_adjacent_matches)


def _count_values(values: Column) -> Column:
    """Return a map from each distinct value to its number of occurrences."""

    def count_runs(sorted_values: Column) -> Column:
        def build_count_map(run_ends: Column) -> Column:
            lengths = F.transform(
                run_ends, lambda end, i: end - F.nvl(F.get(run_ends, i - 1), F.lit(0))
            )
            return F.map_from_arrays(
                F.transform(run_ends, lambda end: sorted_values[end - 1]), lengths
            )

        def run_end_or_zero(value: Column, i: Column) -> Column:
            return F.when(value == F.get(sorted_values, i + 1), 0).otherwise(i + 1)

        return let(
            F.array_remove(F.transform(sorted_values, run_end_or_zero), 0),
            build_count_map,
        )

    return let(F.sort_array(values), count_runs)


def _strip_common_chars(text: Column) -> Column:
    """Remove a-z and spaces, which cheaply reduces most prose to a tenth of its length."""
    return F.regexp_replace(text, f"[{ascii_lowercase} ]+", "")


def _character_shares(text: Column, stripped_text: Column) -> Column:
    """Compute character class shares by removing each class in turn and counting what was removed."""

    def count_classes(remaining: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return F.array(F.length(remaining))

        def count_and_recurse(next_remaining: Column) -> Column:
            removed_count = F.array(F.length(remaining) - F.length(next_remaining))
            return F.concat(removed_count, count_classes(next_remaining, patterns[1:]))

        return let(F.regexp_replace(remaining, patterns[0], ""), count_and_recurse)

    def compute_shares(counts: Column) -> Column:
        n_chars, n_spaces = counts[0], counts[1]
        common_counts = F.array(n_chars - F.length(stripped_text) - n_spaces, n_spaces)
        other_counts = count_classes(stripped_text, _CLASS_PATTERNS)
        divisor = F.greatest(n_chars, F.lit(1))
        return F.zip_with(
            common_counts, other_counts, lambda a, b: F.coalesce(a + b, b) / divisor
        )

    return let(F.array(F.length(text), _count_chars(text, " ")), compute_shares)


def _count_chars(text: Column, ascii_characters: str) -> Column:
    return F.octet_length(text) - F.octet_length(replace_chars(text, ascii_characters))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def divergence_term(p: Column, q: Column) -> Column:
        kl_terms = p * F.log2(2 * p / (p + q)) + q * F.log2(2 * q / (p + q))
        return F.when((p > 0) & (q > 0), kl_terms).otherwise(p + q)

    return F.sqrt(
        F.greatest(_array_sum(F.zip_with(left, right, divergence_term)) / 2, F.lit(0.0))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _with_remainder(shares: Column) -> Column:
    return let(shares, lambda values: F.concat(values, F.array(1 - _array_sum(values))))


def _find_nearest_reference(
    references: Sequence[LanguageReference],
    character_limit: DistanceLimit,
    word_limit: DistanceLimit,
) -> Column:
    def score_reference(reference: Column) -> Column:
        def get_word_share(word: Column) -> Column:
            return F.coalesce(F.col("common")[word], F.lit(0)) / F.greatest(
                "n_words", F.lit(1)
            )

        def build_score_struct(distances: Column) -> Column:
            word_limit_ratio = word_limit.used(distances[1], F.col("n_words"))
            limit_ratio = F.greatest(
                character_limit.used(distances[0], F.col("n_chars")),
                F.when(F.col("is_foreign"), 0.0).otherwise(word_limit_ratio),
            )
            return F.struct(
                (limit_ratio > 1).alias("is_too_far"),
                (distances[0] + distances[1]).alias("total_distance"),
                reference["lang"].alias("nearest_lang"),
                limit_ratio.alias("used"),
                distances[0].alias("char_distance"),
                distances[1].alias("word_distance"),
            )

        word_shares = (
            F.transform(reference["words"], get_word_share),
            reference["word_shares"],
        )
        char_distance = jensen_shannon_distance(
            F.col("characters"), reference["characters"]
        )
        word_distance = jensen_shannon_distance(*map(_with_remainder, word_shares))
        return let(F.array(char_distance, word_distance), build_score_struct)

    reference_array = F.from_json(
        F.lit(json.dumps([asdict(ref) for ref in references])), _REFERENCES_SCHEMA
    )
    return F.array_min(F.transform(reference_array, score_reference))
