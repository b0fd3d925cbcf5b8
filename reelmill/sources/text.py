"""Headerless delimited text files, read as a single `line` column of undecoded bytes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.ordering import row_index_in_partition
from reelmill.schemas import MOVIE_LINE
from reelmill.session import run_concurrently
from reelmill.sources.landing import Landing
from reelmill.workspace import make_scratch_path

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class TextExport:
    """The three input paths of a batch. Each may be a file, a directory or a glob pattern.

    For temporary copies, `origin` names the source and identifies the run's inputs instead.
    """

    ratings: str
    movies: str
    users: str
    movie_encoding: str = MOVIE_LINE.encoding
    origin: str | None = None


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of the text files at `path`, including blank lines."""
    return spark.read.schema("line string").text(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the `line` column as text files that round-trip byte for byte.

    The reader strips one byte-order mark (BOM) from the start of each file, so an extra BOM is
    prepended when a file's first line starts with one.
    """
    line = F.col("line").cast("string")
    needs_extra_bom = (row_index_in_partition() == 0) & line.startswith(
        _BYTE_ORDER_MARK
    )
    escaped_line = F.when(
        needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)
    lines.select(escaped_line).write.option("maxRecordsPerFile", 0).text(path)


def restore_files(lines: DataFrame) -> str:
    """Write archived lines as text files on shared storage, and return their path."""
    path = make_scratch_path(lines.sparkSession, "export")
    write_lines(lines, path)
    return path


def restore_export(landing: Landing) -> TextExport:
    """Rebuild the original text export from the three tables of archived lines."""
    archives = [landing.rating_lines, landing.movie_lines, landing.user_lines]
    return TextExport(
        *run_concurrently(landing.spark, restore_files, archives), origin=landing.folder
    )
