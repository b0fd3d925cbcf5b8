"""Per-stage and end-to-end pipeline tests, plus checks of reports against equivalent SQL."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmill.llm import queries, queries_sql, stages
from reelmill.llm.tables import DOCUMENT_SCHEMA
from reelmill.llm.token_files import read_token_files
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    add_conflicting_columns,
)
from tests.support import frame, rows_of

BENCHMARK_TEXT = generate_text(random.Random(9), 25)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    frame(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "name", ["url_verdicts", "benchmark_overlap", "repeated_spans"]
)
def test_report_matches_equivalent_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        sql_result = connection.sql(getattr(queries_sql, name.upper()))
        columns = sql_result.columns
        expected = sorted(sql_result.fetchall())
    report_df = getattr(queries, name)(spark, medium_dir)
    assert (report_df.columns, rows_of(report_df)) == (columns, expected)


def test_token_files_reflect_all_pipeline_stages(spark, corpus_dir):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(rng, 100), "en", "a" if n < 10 else "b") for n in range(70)
    ]
    # Synthetic documents that the pipeline should drop.
    rejected_texts = [
        generate_text(rng, 100).replace(" ", "### "),
        "too short",
        clean_rows[0][1],
        make_near_duplicate(rng, clean_rows[1][1], 1),
        f"{generate_text(rng, 75)} {BENCHMARK_TEXT}",
    ]
    rows = clean_rows + [
        (100 + n, text, "en", "a") for n, text in enumerate(rejected_texts)
    ]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")

    corpus_pipeline.main([corpus_dir, corpus_dir])
    index_rows = spark.read.parquet(f"{corpus_dir}/index").collect()
    copies = Counter(row.doc_id for row in index_rows)
    # Source a would get 5/7 of the budget but is capped at three epochs; b fills the other 4000 words.
    assert [copies.pop(doc_id) for doc_id in range(10)] == [3] * 10
    assert len(copies) == copies.total() == 40
    assert max(copies) < 70
    stored_df = read_token_files(spark, f"{corpus_dir}/tokens").drop("ids")
    assert rows_of(stored_df) == sorted(row[:3] for row in index_rows)


def test_resumed_run_skips_completed_stages(spark, corpus_dir, monkeypatch):
    output_dir = f"{corpus_dir}/training"
    docs_path = f"{corpus_dir}/documents.parquet"
    calls = []
    documents(spark, enumerate(["a", "b", "c", "d"])).write.parquet(docs_path)

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            text_expr = (
                F.raise_error("made-up crash") if calls == [0, 1] else F.col("text")
            )
            return docs.filter(F.col("doc_id") != doc_id).withColumn(
                "text", text_expr.cast("string")
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), ("", stages.encode)],
    )
    with pytest.raises(Exception, match="made-up crash"):
        corpus_pipeline.main([corpus_dir, output_dir, "--resumable"])
    for _ in range(2):
        index_df = corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir)
        assert rows_of(index_df.drop("ids_crc32")) == [(2, 0, 2), (3, 2, 2)]
    assert calls == [0, 1, 1]

    with pytest.raises(ValueError, match="neither empty"):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, corpus_dir)
    documents(spark, [(4, "e")]).write.mode("append").parquet(docs_path)
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir)


EXPECTED_RETAINED_IDS = {
    stages.filter_quality: [20, 20, None, None],
    stages.drop_near_duplicates: [*range(len(EDGE_CASE_TEXTS)), 20, None],
}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, stage):
    rng = random.Random(1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text(rng, 30_000))] * 2,
        *[(None, generate_text(rng, 60))] * 2,
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "kept", "class_id", "contaminated", "copies"
    )
    result_df = stage(spark, docs, corpus_dir)
    assert stage is stages.encode or result_df.dtypes == list(DOCUMENT_SCHEMA.items())
    expected = EXPECTED_RETAINED_IDS.get(stage, [doc_id for doc_id, _ in rows])
    assert [doc_id for (doc_id,) in rows_of(result_df.select("doc_id"))] == expected
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []
