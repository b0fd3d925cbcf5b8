"""Jobs that ingest the text export into typed tables and report on rejected records."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmill import batch
from reelmill.operators import parsing
from reelmill.operators.cleaning import clean_star_schema
from reelmill.operators.frames import union_labelled
from reelmill.schemas import MOVIE_LINE, RATING_LINE, USER_LINE, LineFormat, StarSchema
from reelmill.session import run_concurrently
from reelmill.sinks.store import Store
from reelmill.sources.landing import Landing
from reelmill.sources.text import read_lines, restore_export, restore_files
from reelmill.workspace import materialize

log = logging.getLogger(__name__)


def _ingest(
    archive_df: DataFrame, line_format: LineFormat, store: Store, name: str
) -> DataFrame:
    observation = Observation()
    lines_df = read_lines(store.spark, restore_files(archive_df)).observe(
        observation, F.count("*").alias("n")
    )
    stored_df = store.save(name, parsing.parse(lines_df, line_format))
    log.info(
        "%s: read %d lines, kept %d rows", name, observation.get["n"], stored_df.count()
    )
    return stored_df


def ingest_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the well-formed lines of the tab-separated rating files as a typed table."""
    archive_df = Landing(spark, data_dir).rating_lines
    return _ingest(archive_df, RATING_LINE, Store(spark, output_dir), "parsed_ratings")


def ingest_movies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the IDs and titles from the ISO-8859-1 movie files as a typed table."""
    archive_df = Landing(spark, data_dir).movie_lines
    return _ingest(archive_df, MOVIE_LINE, Store(spark, output_dir), "parsed_movies")


def ingest_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the well-formed lines of the pipe-separated user files as a typed table."""
    archive_df = Landing(spark, data_dir).user_lines
    return _ingest(archive_df, USER_LINE, Store(spark, output_dir), "parsed_users")


def explode_genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre flags in the movie files into one row per movie and genre."""
    files = restore_files(Landing(spark, data_dir).movie_lines)
    return parsing.parse_genres(read_lines(spark, files))


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with their raw bytes and rejection reason for later repair."""
    landing = Landing(spark, data_dir)
    diagnostics = {
        "rating_lines": parsing.parse_with_diagnostics(
            landing.rating_lines, RATING_LINE
        ),
        "movie_lines": parsing.parse_with_diagnostics(landing.movie_lines, MOVIE_LINE),
        "user_lines": parsing.parse_with_diagnostics(landing.user_lines, USER_LINE),
    }
    columns = ["line_no", "reason", "field_count", F.col("line").cast("binary")]
    lines_df = union_labelled(
        {name: df.select(*columns) for name, df in diagnostics.items()}, "source"
    )
    malformed_df = lines_df.filter(F.isnotnull("reason"))
    stored_df = Store(spark, output_dir).save(
        "malformed_lines", malformed_df, key=["source", "line_no"]
    )
    return stored_df.drop("line")


def title_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-ASCII titles with their detected encoding, recovering those encoded as UTF-8."""
    audit_df = parsing.audit_title_encodings(Landing(spark, data_dir).movie_lines)
    return audit_df.select("line_no", "encoding", "title", "latin1_title")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a load by counting the raw lines, parsed rows and clean rows of each dataset."""
    export = restore_export(Landing(spark, data_dir))
    raw_star = batch.raw_lines(spark, export)
    typed_star = batch.read_star_schema(spark, export)
    parsed_star = StarSchema(
        *run_concurrently(spark, lambda df: materialize(df, "parsed"), typed_star)
    )
    stages = {
        "raw_lines": raw_star,
        "parsed_rows": parsed_star,
        "clean_rows": clean_star_schema(parsed_star),
    }

    def count_by_dataset(star: StarSchema) -> DataFrame:
        counts = {name: df.groupBy().count() for name, df in star._asdict().items()}
        return union_labelled(counts, "dataset")

    counts_df = union_labelled(
        {stage: count_by_dataset(star) for stage, star in stages.items()}, "stage"
    )
    return counts_df.groupBy("dataset").pivot("stage", list(stages)).sum("count")
