"""Tests for the array kernels and the cached tokenizer against reference implementations."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm.arrays import lengths_to_offsets
from reelmill.llm.tokenization import (
    DEFAULT_TOKENIZER,
    Encoder,
    resolve_vocabulary_path,
)
from reelmill.llm.word_cache import WordCache
from reelmill.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, split, strings

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab's1. \n\t\r\x00\x1f\x85\xa0é\u1680\u2003\u3000漢🎬", max_size=60
)
TEXT_LIST_STRATEGY = st.lists(
    st.none() | EDGE_CASE_TEXT_STRATEGY | st.text(max_size=60), min_size=1, max_size=6
)


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_words_match_python_split_and_hash_by_content(texts):
    words = Words.of(strings(["left out", *texts])[1:])
    expected = [word for text in texts for word in split(text)]
    assert words.strings(np.arange(len(words))).to_pylist() == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    hashes = words.hashes.tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_words_differing_by_one_byte_have_distinct_hashes():
    variants = [
        "a" * i + "b" + "a" * (size - i - 1) for size in range(50) for i in range(size)
    ]
    variants += ["\x00" * size for size in range(1, 50)]
    assert len(set(Words.of(strings(variants)).hashes)) == len(variants)


@given(st.lists(st.text("abc", max_size=30), min_size=1, max_size=4), st.integers(1, 4))
@settings(deadline=None)
def test_identical_windows_select_the_same_fingerprint(texts, ngram_size):
    words = Words.of(strings(" ".join(text) for text in texts))
    fingerprint_by_window = {}
    fingerprints = words.winnow(ngram_size, 4)
    assert len(fingerprints.start) == sum(max(0, len(text) - 3) for text in texts)
    for start, position, value in zip(*fingerprints, strict=True):
        window = tuple(words.spelled(np.arange(start, start + 4)))
        assert 0 <= position - start <= 4 - ngram_size
        assert fingerprint_by_window.setdefault(window, (position - start, value)) == (
            position - start,
            value,
        )


@given(st.lists(TEXT_LIST_STRATEGY, max_size=5))
@settings(deadline=None)
def test_cache_returns_correct_values_after_repeated_overflow(batches):
    def encode_as_bytes(words):
        return np.frombuffer(b"".join(words), np.uint8), np.array(
            [len(word) for word in words]
        )

    cache = WordCache(encode_as_bytes, np.uint8, slot_bits=2)
    for texts in batches * 2:
        values, _ = cache.lists_of(Words.of(strings(texts)))
        assert values.tobytes().decode() == "".join(
            word for text in texts for word in split(text)
        )


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_vocabulary_path(request.param)).read_text(
        encoding="utf-8"
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return Encoder(tokenizer_json), reference_tokenizer


def assert_same_token_ids(encoders, texts):
    cached_encoder, reference_tokenizer = encoders
    ids, lengths = cached_encoder.encode(strings(texts))
    actual = [
        doc_tokens.tolist()
        for doc_tokens in np.split(ids, lengths_to_offsets(lengths)[1:-1])
    ]
    assert actual == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@given(texts=TEXT_LIST_STRATEGY)
@settings(deadline=None, max_examples=400)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    assert_same_token_ids(encoders, texts)


def test_encoder_handles_edge_case_texts(encoders):
    assert_same_token_ids(encoders, EDGE_CASE_TEXTS * 2)
