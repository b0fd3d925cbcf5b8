"""Schemas and readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.schemas import ColumnTypes, to_ddl

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_COLUMNS = ("item_id", "text")
PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: ColumnTypes
) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(f"{data_dir}/{table}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return _read(spark, data_dir, "documents", DOCUMENT_SCHEMA)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the URLs of crawled pages."""
    return _read(spark, data_dir, "pages", PAGE_SCHEMA)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items to exclude from training data. `item_id` may be of any type."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select(
        *BENCHMARK_COLUMNS
    )
