"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.tables import DOCUMENT_SCHEMA
from tests.support import frame

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "\x00\x1c\x1f a\x85b\xa0c\u2028d\u3000 e",
    "İSTANBUL ǅ ſ Straße e\u0301 🎬🎬 漢字かな",
    "x" * 70_000,
    "it's  <|endoftext|>\n\n\n  'll 12,5  ",
]

_LANGUAGES = {
    "en": ("the of and to a in is that", "th er on an re he ing ly wh st"),
    "de": ("der die und in den von zu das", "sch ung ein keit ü ch ver ge ß tz"),
    "ru": ("и в не на я что он с", "ст но то ов ен ра ко ли по ть"),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random text that mixes a language's stopwords with synthetic words."""
    stopwords, syllables = (entry.split() for entry in _LANGUAGES[lang])
    synthetic_words = ["".join(parts) for parts in product(syllables, repeat=3)]
    return " ".join(
        rng.choice(stopwords if rng.random() < 0.35 else synthetic_words)
        for _ in range(num_words)
    )


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of `text` with `num_edits` random words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def strings(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(texts, pa.string())


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None, None, None)[: len(DOCUMENT_SCHEMA)] for row in rows],
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map columns with the given names and some internal or edge-case ones, to test collisions."""
    internal_names = (
        "input",
        "found",
        "digest",
        "key",
        "words",
        "_salt",
        "_rows",
        "a.b",
        "count",
    )
    return df.withColumns(
        dict.fromkeys((*names, *internal_names), F.create_map(F.lit(1), F.lit(2)))
    )
