"""From a raw corpus to training tokens: filter, deduplicate, decontaminate, mix and encode.

spark-submit corpus_pipeline.py /data/corpus /data/training [--resumable]
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import filesystem
from reelmill.llm import stages, tables
from reelmill.llm.run_folder import RunFolder
from reelmill.llm.token_files import write_token_files
from reelmill.llm.tokenization import DEFAULT_TOKENIZER, resolve_vocabulary_path
from reelmill.session import estimate_size_in_bytes, get_spark_session
from reelmill.workspace import materialize_phase, run_and_release_intermediates, release

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.decontaminate),
    ("source_mix", stages.mix),
    ("token_blocks", stages.encode),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the token file index.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. Token files are written to `output_dir` if given.
    """
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"output_dir": output_dir} if stage is stages.encode else {}
        previous_docs = docs
        docs = _stored(partial(stage, spark, docs, sf_dir, **options), name)
        release(previous_docs)
    return docs


def _stored(stage: Callable[[], DataFrame], name: str) -> DataFrame:
    return run_and_release_intermediates(lambda: materialize_phase(stage(), name))


def run_with_checkpoints(
    spark: SparkSession, corpus: str, output_dir: str
) -> DataFrame:
    """Run the pipeline like `run`, checkpointing each stage's output and the index in `output_dir`.

    After a failure, a rerun resumes from the first incomplete stage. It is rejected if the corpus
    path or size has changed.
    """
    docs, tokenizer_file = tables.documents(spark, corpus), resolve_vocabulary_path(
        DEFAULT_TOKENIZER
    )
    inputs = {
        "corpus": filesystem.qualify_path(spark, corpus),
        "document_bytes": estimate_size_in_bytes(docs),
        "benchmark_bytes": estimate_size_in_bytes(tables.benchmark(spark, corpus)),
    }
    run_folder = RunFolder(spark, output_dir, inputs)
    for name, stage in STAGES[:-1]:
        docs = run_folder.table(f"stages/{name}", partial(stage, spark, docs, corpus))
    tokens = run_folder.step(
        "tokens", lambda path: write_token_files(docs, path, tokenizer_file)
    )
    return run_folder.table("index", partial(stages.token_index, spark, tokens))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the index alongside the token files."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the new subfolders tokens and index")
    parser.add_argument(
        "--resumable",
        action="store_true",
        help="keep the stages, and skip those already there",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    spark = get_spark_session("corpus pipeline")
    if args.resumable:
        index_df = run_with_checkpoints(spark, args.corpus, args.output)
    else:
        index_df = run(spark, args.corpus, output_dir=args.output)
        index_df.write.parquet(f"{args.output}/index")
    index_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
