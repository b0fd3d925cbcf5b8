"""Save and load models fitted on one corpus, so later batches are scored consistently.

Each model is one small file on any Spark-readable storage. Existing files are never overwritten.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict
from io import BytesIO
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from reelmill import filesystem
from reelmill.llm.language_id import LanguageModel
from reelmill.llm.quality import LanguageReference
from reelmill.llm.tokenization import vocabulary_digest


def save_references(
    spark: SparkSession, references: Sequence[LanguageReference], path: str
) -> None:
    """Save the language references used by the quality rules as JSON."""
    content = json.dumps(
        [asdict(ref) for ref in references], indent=2, ensure_ascii=False
    )
    filesystem.write_bytes(spark, path, content.encode())


def load_references(spark: SparkSession, path: str) -> list[LanguageReference]:
    """Load the language references written by `save_references`."""
    return [
        LanguageReference(**fields) for fields in json.loads(_read_bytes(spark, path))
    ]


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a language model as a NumPy archive, storing only the digest of its vocabulary."""
    archive = BytesIO()
    np.savez_compressed(
        archive,
        languages=json.dumps(model.languages),
        vocabulary_sha256=vocabulary_digest(model.rank_file),
        probabilities=model.probabilities,
    )
    filesystem.write_bytes(spark, path, archive.getvalue())


def load_language_model(
    spark: SparkSession, path: str, rank_file: str
) -> LanguageModel:
    """Load a model written by `save_language_model`. `rank_file` must match its training vocabulary."""
    vocabulary = Path(rank_file).read_text(encoding="utf-8")
    with np.load(BytesIO(_read_bytes(spark, path))) as archive:
        if archive["vocabulary_sha256"].item() != vocabulary_digest(vocabulary):
            raise ValueError(
                f"{path} was trained with another vocabulary than {rank_file}."
            )
        languages = tuple(json.loads(archive["languages"].item()))
        return LanguageModel(languages, vocabulary, archive["probabilities"])


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    content = filesystem.read_bytes(spark, path)
    if content is None:
        raise FileNotFoundError(path)
    return content
