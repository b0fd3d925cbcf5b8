"""Tests that token ledger totals match a full recount across updates, retries and crashes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmill.llm.columns import words
from reelmill.llm.token_ledger import COUNTS, TokenLedger, count_tokens
from reelmill.llm.tokenization import (
    DEFAULT_TOKENIZER,
    token_count,
    resolve_vocabulary_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, split, add_conflicting_columns
from tests.support import frame, make_empty_batches, opened_batches, outage, rows_of


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


@pytest.fixture
def counts(spark):
    return lambda *rows: add_conflicting_columns(
        frame(spark, COUNTS.columns, rows), "n_docs", "batch"
    )


def test_counts_match_reference_tokenizer(spark):
    path = resolve_vocabulary_path(DEFAULT_TOKENIZER)
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    text_col = F.col("text")
    counters = {
        "bpe": token_count(spark, text_col, path),
        "words": F.size(words(text_col)),
    }
    docs = add_conflicting_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "counts", "tokenizer"
    )
    assert rows_of(count_tokens(docs, counters)) == [
        (doc_id, None, None, version, len(tokens))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for version, tokens in (
            ("bpe", reference_tokenizer.encode(text or "")),
            ("words", split(text)),
        )
    ]
    assert count_tokens(documents(spark, []), counters).collect() == []


def test_totals_match_full_recount_after_every_batch(spark, ledger, counts):
    rng, current_rows = random.Random(0), []
    column_values = (
        [None, *range(9)],
        ["a", "b", None],
        ["en", None],
        ["v1", "v2"],
        [None, 0, 5, 2**40],
    )
    for batch_id in range(3):
        rows = [tuple(map(rng.choice, column_values)) for _ in range(12)]
        rows.append(rows[0])
        deleted_ids = [*rng.sample(column_values[0], 3), 77, 77]
        upsert_keys = {(row[0], row[3]) for row in rows}
        current_rows = [
            r
            for r in current_rows
            if r[0] not in deleted_ids and (r[0], r[3]) not in upsert_keys
        ]
        current_rows += rows

        assert ledger.commit(
            batch_id, counts(*rows), frame(spark, {"doc_id": "int"}, zip(deleted_ids))
        )
        doc_counts, token_counts = Counter(row[1:4] for row in current_rows), Counter()
        for row in current_rows:
            token_counts[row[1:4]] += row[4] or 0
        assert set(rows_of(ledger.totals())) == {
            (*key, doc_counts[key], token_counts[key]) for key in doc_counts
        }


def test_batch_is_applied_exactly_once_across_a_crash(spark, tmp_path, ledger, counts):
    assert ledger.totals().collect() == []
    first_batch_df = counts((1, "web", "en", "v1", 10), (2, "web", "de", "v1", 7))
    assert ledger.commit(1, first_batch_df)
    with outage(tmp_path / "totals"), pytest.raises(ConnectionError):
        ledger.commit(5, counts((2, "web", "en", "v1", 4)))
    assert rows_of(ledger.totals()) == [
        ("web", "de", "v1", 1, 7),
        ("web", "en", "v1", 1, 10),
    ]

    restarted_ledger = TokenLedger(spark, str(tmp_path))
    assert restarted_ledger.commit(6)
    assert not restarted_ledger.commit(5, first_batch_df)
    assert not restarted_ledger.commit(1, first_batch_df)
    assert rows_of(restarted_ledger.totals()) == [("web", "en", "v1", 2, 14)]
    assert rows_of(restarted_ledger.deltas(5)) == [
        ("web", "de", "v1", -1, -7),
        ("web", "en", "v1", 1, 4),
    ]
    with pytest.raises(ValueError, match="older"):
        restarted_ledger.commit(3, first_batch_df)


def test_retry_opens_only_retried_and_latest_batches(tmp_path, ledger):
    for table in ("entries", "totals"):
        make_empty_batches(tmp_path / table / "changes", range(200))
    with opened_batches(tmp_path) as opened_batch_ids:
        assert not ledger.commit(7)
    assert opened_batch_ids == {7, 199}
