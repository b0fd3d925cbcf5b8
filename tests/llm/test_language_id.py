"""Tests for the forward algorithm against brute-force segmentation, and for held-out accuracy."""

import math
import random

import numpy as np
import pytest

from reelmill.llm import queries
from reelmill.llm.language_id import DEFAULT_VOCABULARY, train_language_model
from reelmill.llm.model_files import load_language_model, save_language_model
from reelmill.llm.tokenization import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows_of

VOCABULARY = resolve_vocabulary_path(DEFAULT_VOCABULARY)
LANGUAGES = ("de", "en", "ru")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 200, lang), lang) for n, lang in enumerate(LANGUAGES * 8)
    ]
    invalid_rows = [
        (None, "no label", None),
        (None, "123", "digits"),
        (None, None, "nothing"),
    ]
    return add_conflicting_columns(documents(spark, [*rows, *invalid_rows])).coalesce(2)


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, VOCABULARY)


def test_word_probability_sums_over_all_segmentations(model):
    piece_probs = dict(
        zip(model.pieces, model.probabilities.astype(float), strict=True)
    )

    def brute_force_probability(suffix: bytes):
        split_points = (
            n for n in range(1, len(suffix) + 1) if suffix[:n] in piece_probs
        )
        return (
            sum(
                piece_probs[suffix[:n]] * brute_force_probability(suffix[n:])
                for n in split_points
            )
            if suffix
            else 1
        )

    words = [
        word.encode() for word in ("a", "thering", "schüung", "что", "漢字", "aaaaaaaa")
    ]
    assert model.languages == LANGUAGES
    assert model.probabilities.sum(axis=0, dtype=float) == pytest.approx(1)
    assert model.log_probabilities(words) == pytest.approx(
        np.log([brute_force_probability(b" " + w) for w in words])
    )
    assert np.isfinite(model.log_probabilities([("𠀀" * 32).encode()])).all()


def test_more_iterations_increase_likelihood(training, model):
    words = (
        " ".join(row.text for row in training.filter("lang = 'en'").collect())
        .encode()
        .split()
    )
    baseline = train_language_model(training, VOCABULARY, iterations=1)
    assert (
        model.log_probabilities(words)[:, 1].sum()
        > baseline.log_probabilities(words)[:, 1].sum()
    )


def test_predicts_unseen_and_edge_case_texts(spark, model):
    rng = random.Random(1)
    expected = {generate_text(rng, 8, lang).upper(): lang for lang in LANGUAGES * 20}
    expected[
        f"{generate_text(rng, 20_000, 'en')} {generate_text(rng, 200_000, 'de')}"
    ] = "de"
    expected |= {text: "und" for text in (None, "", " \n", "12 + 3 🎬", "\u0301")}
    rows = [
        (None, text, "misleading") for text in [*expected, *EDGE_CASE_TEXTS[3:]] * 2
    ]
    predictions = model.predict(
        add_conflicting_columns(documents(spark, rows), "score")
    ).collect()

    assert len(predictions) == 2 * len(
        {(row.text, row.lang_pred, row.score) for row in predictions}
    )
    for row in predictions:
        assert row.lang_pred in (
            [expected[row.text]] if row.text in expected else LANGUAGES
        )
        assert row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
    assert model.predict(documents(spark, [])).collect() == []


def test_saved_model_round_trips_and_validates_vocabulary(
    spark, training, model, tmp_path
):
    path = str(tmp_path / "languages.npz")
    other_vocabulary = tmp_path / "other.tiktoken"
    save_language_model(spark, model, path)
    loaded = load_language_model(spark, path, VOCABULARY)
    expected_df, actual_df = (
        m.predict(training)["doc_id", "lang_pred"] for m in (model, loaded)
    )
    assert rows_of(actual_df) == rows_of(expected_df)
    assert np.array_equal(loaded.probabilities, model.probabilities)

    other_vocabulary.write_text("YQ== 0")
    with pytest.raises(ValueError, match="another vocabulary"):
        load_language_model(spark, path, str(other_vocabulary))
    with pytest.raises(FileExistsError):
        save_language_model(spark, model, path)


def test_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")]).coalesce(1)
    prediction = (
        train_language_model(docs_df, VOCABULARY, iterations=1).predict(docs_df).first()
    )
    assert prediction.lang_pred == "a" and math.isclose(prediction.score, 0.5)
    untrained = train_language_model(documents(spark, []), VOCABULARY)
    assert (
        rows_of(untrained.predict(docs_df).select("lang_pred", "score"))
        == [("und", 0.0)] * 2
    )


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    masked_label = "if(crc32(string(doc_id)) % 5 = 0, 'hidden', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", masked_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = queries.language_predictions(spark, str(tmp_path)).filter(
        "held_out"
    )
    pairs = rows_of(predictions_df.join(docs_df, "doc_id").select("lang", "lang_pred"))
    assert len(pairs) > 150
    assert sum(lang == lang_pred for lang, lang_pred in pairs) > 0.98 * len(pairs)
