"""Tests for the quality rules against plain Python, synthetic junk and labelled documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmill.llm import queries
from reelmill.llm.model_files import load_references, save_references
from reelmill.llm.quality import (
    PUNCTUATION_TOKEN,
    DistanceLimit,
    LanguageReference,
    fit_references,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    add_conflicting_columns,
)
from tests.support import rows_of

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    words, text = split(text), text or ""
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    lines = [line for line in text.split("\n") if split(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def distance(left, right):
    mixture = [(p + q) / 2 for p, q in zip(left, right, strict=True)]
    pairs = (
        pair
        for distribution in (left, right)
        for pair in zip(distribution, mixture, strict=True)
    )
    return math.sqrt(sum(p * math.log2(p / m) for p, m in pairs if p) / 2)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    return [
        (generate_text(rng, rng.randrange(50, 400), lang), lang)
        for lang in ["en", "de", "ru"] * 25
    ]


def test_base_metrics_match_plain_python(spark):
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(100)]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab#< \n\n\r", k=size)) for size in range(150)
    ]
    texts += [" ".join(unique_words[:size]) for size in (49, 50)]
    texts += [
        " ".join(["a"] * repeats + unique_words[repeats:]) for repeats in (50, 51)
    ]
    # Long enough to cause 32-bit hash collisions between distinct trigrams.
    texts.append(generate_text(rng, 250_000))
    rows = [*enumerate(texts), (None, "a a a a"), (None, "a a a a")]
    quality_df = evaluate_quality(
        add_conflicting_columns(documents(spark, rows), "kept", "N_WORDS", "used"), []
    )
    expected = [
        (n, *compute_base_metrics(text), not compute_base_metrics(text)[-1])
        for n, text in rows
    ]
    assert rows_of(quality_df.select("doc_id", *METRIC_COLUMNS, "kept")) == expected


def test_distances_match_jensen_shannon_and_limits_skip_short_texts(spark):
    reference_distribution = [0.5, 0.2, 0.1, 0.1, 0.1, 0.0]
    references = [
        LanguageReference(lang, reference_distribution, ["ab", "zz"], [0.25, 0.25])
        for lang in ("y", "x")
    ]
    text = " ".join(f"ab C{n},|" for n in range(10, 40))
    docs = documents(spark, [(1, text)])
    row = evaluate_quality(docs, references).first()
    char_distribution = [count / len(text) for count in (60, 59, 30, 60, 30, 30)]
    assert row.char_distance == pytest.approx(
        distance(char_distribution, reference_distribution)
    )
    assert row.word_distance == pytest.approx(
        distance([0.5, 0, 0.5], [0.25, 0.25, 0.5])
    )
    assert (row.nearest_lang, row.kept) == ("x", False)

    lenient_limit = DistanceLimit(distance=1, chance=0, min_observations=0)
    for min_observations, expected_kept in ((60, False), (61, True)):
        assert (
            evaluate_quality(
                docs, references, lenient_limit, DistanceLimit(0.1, 0, min_observations)
            )
            .first()
            .kept
            == expected_kept
        )


def test_drops_junk_and_keeps_prose_regardless_of_language_label(spark, corpus):
    rng = random.Random(2)
    words = generate_text(rng, 200).split()
    # Synthetic low-quality documents.
    junk_texts = [
        " ".join(f"{word}$$$" for word in words),
        " ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(str(rng.randrange(10**6)) for _ in words),
        *["buy now " * 2000] * 40,
    ]
    clean_rows = [
        *corpus,
        (generate_text(rng, 90, "de"), "en"),
        (generate_text(rng, 90, "ru"), None),
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([*clean_rows, *((text, "en") for text in junk_texts)])
    ]
    retained_df = (
        evaluate_quality(documents(spark, rows))
        .filter("kept")
        .select("doc_id", "nearest_lang")
    )
    assert rows_of(retained_df) == list(
        enumerate([*(lang for _, lang in corpus), "de", "ru"])
    )


def test_fit_references_skips_languages_with_insufficient_text(spark, corpus):
    rows = [(1, *row) for row in corpus if row[1] == "de"] + [(2, corpus[0][0], "rare")]
    (reference,) = fit_references(documents(spark, rows), common_words=8)
    assert reference.lang == "de"
    assert set(reference.words) == {
        PUNCTUATION_TOKEN,
        *"der die und in den von zu das".split(),
    }
    assert sum(reference.characters) == pytest.approx(1)
    assert (
        evaluate_quality(documents(spark, rows), [reference])
        .filter("NOT kept")
        .isEmpty()
    )
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_filter_plan_has_no_python_udfs_shuffles_or_duplicate_expressions(
    spark, medium_dir, capsys
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    evaluate_quality(
        docs, [LanguageReference("x", [1, 0, 0, 0, 0, 0], ["a"], [0.1])]
    ).filter("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("RLIKE(") == 1


def test_filter_results_match_quality_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    quality_df = queries.quality_divergence(spark, medium_dir).filter(
        ~F.col("base_failed")
    )
    rows = quality_df.join(labels_df, "doc_id").collect()
    assert all(row.kept for row in rows if row.quality)
    # Junk just above the minimum length may pass within the tolerance for sampling noise.
    junk_rows = [row for row in rows if not row.quality and row.n_words > 60]
    assert junk_rows and not any(row.kept for row in junk_rows)


def test_references_round_trip_through_save_and_load(spark, tmp_path):
    path = str(tmp_path / "references.json")
    with pytest.raises(FileNotFoundError):
        load_references(spark, path)
    references = [
        LanguageReference("ru", [1 / 6] * 6, [PUNCTUATION_TOKEN, "что"], [0.0, 1 / 30])
    ]
    save_references(spark, references, path)
    assert load_references(spark, path) == references
