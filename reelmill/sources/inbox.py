"""Streaming file sources backed by inbox directories."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmill import filesystem
from reelmill.schemas import LOADED_RATING, USER_UPDATE, ColumnTypes, to_ddl
from reelmill.sources.text import write_lines


@dataclass(frozen=True)
class InboxFormat:
    """The file format and schema of incoming files."""

    file_format: str
    columns: ColumnTypes

    def stream(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the files under `path` recursively, oldest file first.

        The directory is created if it does not exist.
        """
        filesystem.make_folder(spark, path)
        reader = spark.readStream.format(self.file_format).schema(to_ddl(self.columns))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path, recursiveFileLookup=True)

    def deliver(self, df: DataFrame, path: str, name: str | None = None) -> None:
        """Atomically publish `df` as a new subdirectory of `path`."""
        # Spark's readers skip names that begin with an underscore.
        staging_path = f"{path}/_draft_{uuid4().hex}"
        if self.file_format == "text":
            write_lines(df, staging_path)
        else:
            df.select(*self.columns).write.format(self.file_format).save(staging_path)
        filesystem.rename(
            df.sparkSession, staging_path, f"{path}/{name or uuid4().hex}"
        )


RATING_FILES = InboxFormat("parquet", LOADED_RATING)
RATING_TEXT_FILES = InboxFormat("text", {"line": "string"})
UPDATE_FILES = InboxFormat("parquet", USER_UPDATE)
