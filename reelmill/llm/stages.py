"""Pipeline stages that wrap the operators. Each takes a session, documents and a corpus directory.

All stages except `encode` return documents. Columns outside `tables.DOCUMENT_SCHEMA` are ignored
regardless of name, texts may be of any length, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm import tables
from reelmill.llm.columns import sanitize_text, replace_chars, words
from reelmill.llm.decontamination import find_contamination
from reelmill.llm.mixing import mix_sources, repeat_copies
from reelmill.llm.near_duplicates import JaccardJoin, text_digest
from reelmill.llm.quality import SYMBOLS, evaluate_quality
from reelmill.llm.tables import DOCUMENT_SCHEMA
from reelmill.llm.token_files import read_token_files, write_token_files
from reelmill.llm.tokenization import DEFAULT_TOKENIZER, resolve_vocabulary_path
from reelmill.operators.ordering import min_row_per_key
from reelmill.workspace import materialize, make_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def word_count() -> Column:
    """Return the word count, used as the document size when mixing sources."""
    return F.size(words(F.col("text")))


def plain_text_ratio() -> Column:
    """Return a cheap quality weight in [0, 1]: the fraction of bytes not in digits or markup."""
    plain_text = replace_chars(F.col("text"), f"{SYMBOLS}!0123456789")
    return F.try_divide(F.octet_length(plain_text), F.octet_length("text"))


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules, including duplicates. Drop null and empty texts."""
    return (
        evaluate_quality(docs.select(*DOCUMENT_SCHEMA))
        .filter("kept")
        .select(*DOCUMENT_SCHEMA)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, with one row per id.

    Texts without words never match and are kept. Rows with a null id cannot be clustered, so they
    are deduplicated by exact text.
    """
    key_cols = ["doc_id", "digest"]
    clusters = JaccardJoin(docs).classes()
    canonical_docs = materialize(
        clusters.filter(F.col("doc_id") == F.col("class_id")), "firsts"
    )
    hashed_docs = docs.select(
        *DOCUMENT_SCHEMA, text_digest(sanitize_text()).alias("digest")
    )
    return (
        min_row_per_key(hashed_docs, key_cols)
        .join(canonical_docs, key_cols, "left")
        .filter(F.isnotnull("class_id") | F.isnull("doc_id"))
        .select(*DOCUMENT_SCHEMA)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that share an n-gram with the corpus benchmark. Keep null and empty texts."""
    flagged = find_contamination(
        docs.select(*DOCUMENT_SCHEMA), tables.benchmark(spark, data_dir)
    )
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENT_SCHEMA)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample sources, including the null source, to match `SOURCE_WEIGHTS`.

    Upsampled documents keep their id. Null and empty texts have size 0 and are sampled as usual.
    """
    mixed = mix_sources(
        docs.select(*DOCUMENT_SCHEMA), word_count(), plain_text_ratio(), SOURCE_WEIGHTS
    )
    return repeat_copies(mixed).select(*DOCUMENT_SCHEMA)


def encode(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each row's token ids, then read back its `start`, `n_tokens` and `ids_crc32`.

    Duplicate rows are all written, null ids sort last, and a null text encodes to just the EOS
    token. Without `output_dir`, the files are scratch data that lasts until the application ends.
    """
    path = f"{output_dir}/tokens" if output_dir else make_scratch_path(spark, "tokens")
    write_token_files(
        docs, path, resolve_vocabulary_path(DEFAULT_TOKENIZER, tokenizer_dir)
    )
    return token_index(spark, path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return `start`, `n_tokens` and `ids_crc32` for each document in the token files at `path`."""
    tokenized_docs = read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
