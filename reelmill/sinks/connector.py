"""Write results to an external database using any Spark connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.frames import empty
from reelmill.operators.joins import null_safe_join_condition
from reelmill.sinks.spec import TableSpec
from reelmill.sinks.store import WriteVerificationError, verify_unique_keys
from reelmill.workspace import stored_briefly

_MISSING_DATA_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class Connector:
    """A Spark data source and its options. `{table}` in an option value expands to the table name.

    Writes use append mode, so database tables must already exist. `upserts` indicates that the
    target has primary keys and replaces the existing row on a key conflict.
    """

    source: str
    options: Mapping[str, str]
    upserts: bool = False

    def _options(self, spec: TableSpec) -> dict[str, str]:
        return {
            name: value.replace("{table}", spec.name)
            for name, value in self.options.items()
        }

    def write(self, spec: TableSpec, df: DataFrame) -> None:
        """Cast `df` to the table schema and write it without duplicating existing keys.

        If the target does not support upserts, only missing rows are appended. If any of their keys
        already exists with different values, raise `ValueError` without writing anything.
        """
        if self.upserts:
            self._append(spec, spec.conform(df))
            return
        existing_df = self._present(df.sparkSession, spec)
        with stored_briefly(
            df.sparkSession, spec.conform(df).subtract(existing_df)
        ) as new_df:
            if not new_df.join(
                existing_df,
                null_safe_join_condition(new_df, existing_df, spec.key),
                "left_semi",
            ).isEmpty():
                raise ValueError(
                    f"{spec.name}: the target cannot replace rows; use a new one."
                )
            self._append(spec, new_df)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the table with its columns in schema order."""
        return spec.conform(spark.read.load(format=self.source, **self._options(spec)))

    def confirm(self, spec: TableSpec, expected_df: DataFrame) -> None:
        """Verify that the table contains every row of `expected_df` and has no duplicate keys."""
        actual_df = self.read(expected_df.sparkSession, spec)
        if missing_count := spec.conform(expected_df).exceptAll(actual_df).count():
            raise WriteVerificationError(
                f"{spec.name}: {missing_count} rows are missing or differ"
            )
        verify_unique_keys(spec, actual_df)

    def _append(self, spec: TableSpec, df: DataFrame) -> None:
        df.write.format(self.source).options(**self._options(spec)).save(mode="append")

    def _present(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        try:
            return self.read(spark, spec)
        except AnalysisException as error:
            if error.getCondition() not in _MISSING_DATA_ERRORS:
                raise
            return empty(spark, spec.columns)
