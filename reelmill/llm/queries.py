"""Predefined reports that each apply one production operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm import stages, tables
from reelmill.llm.decontamination import find_contamination
from reelmill.llm.language_id import DEFAULT_VOCABULARY, train_language_model
from reelmill.llm.licences import scan_licences
from reelmill.llm.mixing import mix_sources
from reelmill.llm.near_duplicates import JaccardJoin
from reelmill.llm.quality import evaluate_quality
from reelmill.llm.substring_dedup import remove_repeated_spans
from reelmill.llm.tokenization import resolve_vocabulary_path
from reelmill.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from reelmill.workspace import materialize

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
HOLD_OUT_EVERY = 5


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all licences detected in it."""
    scanned_docs = scan_licences(tables.documents(spark, data_dir))
    return scanned_docs.select(
        "doc_id",
        "licence",
        "dice",
        F.size("matches").cast("bigint").alias("n_licences"),
        F.array_join("matches.licence", ",").alias("licences"),
    )


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the nearest language, and pass/fail flags."""
    scored_docs = evaluate_quality(tables.documents(spark, data_dir))
    return scored_docs.drop("text", "lang", "source", "n_chars")


def token_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as range-coded token ids, then read it back and hash each document."""
    docs = tables.documents(spark, data_dir)
    return stages.encode(
        spark, docs, data_dir, output_dir=output_dir, tokenizer_dir=tokenizer_dir
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching URL rule and verdict. Unmatched pages are allowed by default."""
    verdicts = apply_url_rules(
        tables.pages(spark, data_dir), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of overlapping words and matched benchmark items."""
    docs = tables.documents(spark, data_dir)
    items = tables.benchmark(spark, data_dir)
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A fifth, selected by id hash, are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_EVERY == 0
    docs = tables.documents(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    vocabulary_path = resolve_vocabulary_path(DEFAULT_VOCABULARY, tokenizer_dir)
    model = train_language_model(docs.filter(~F.col("held_out")), vocabulary_path)
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count."""
    return JaccardJoin(tables.documents(spark, data_dir)).classes().drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = tables.documents(spark, data_dir)
    metrics = (
        stages.word_count().alias("size"),
        stages.plain_text_ratio().alias("quality"),
    )
    doc_metrics = materialize(docs.select("doc_id", "source", *metrics), "measures")
    mixed_docs = mix_sources(
        doc_metrics, F.col("size"), F.col("quality"), stages.SOURCE_WEIGHTS
    )
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated_docs = remove_repeated_spans(tables.documents(spark, data_dir))
    kept_sha256 = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_docs.select("doc_id", "n_words", "n_removed", kept_sha256)
