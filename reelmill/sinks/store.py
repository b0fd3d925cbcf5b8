"""Result tables stored as plain Parquet and registered in the Spark catalog for SQL clients.

Parquet has no `MERGE`, and overwriting a path that the same query reads destroys its data. Each
write therefore puts the changed buckets in a new directory, then points the catalog at the new set
of paths. Readers see either the old version or the new one, never a partial write.
"""

import json
import logging
import re
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import filesystem
from reelmill.operators.frames import empty, union_all
from reelmill.operators.joins import anti_join
from reelmill.operators.ordering import latest_per_key, top_k
from reelmill.schemas import to_ddl
from reelmill.sinks.buckets import BucketedVersions
from reelmill.sinks.spec import TableSpec
from reelmill.workspace import make_scratch_path, stored_briefly

log = logging.getLogger(__name__)

WRITTEN_BY_COL = "written_by"
"""Metadata column outside the declared schema: the table version that last wrote each row."""

_KEY_PROPERTY = "primary_key"
_EMPTY_DIR = "_empty"
_SPEC_FILE = f"{_EMPTY_DIR}/_spec.json"
_DROPPED_MARKER = "_dropped"
_DESCRIBE_COLUMNS = {
    "result_table": "string",
    "column_name": "string",
    "position": "int",
    "data_type": "string",
    "is_key": "boolean",
    "row_count": "bigint",
}


class WriteVerificationError(RuntimeError):
    """Raised when the data read back from a table does not match what was written."""


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z0-9_]+", name):
        raise ValueError(
            f"Names consist of lower-case letters, digits and underscores: {name!r}"
        )
    return f"`{name}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def verify_unique_keys(spec: TableSpec, rows: DataFrame) -> None:
    """Raise `WriteVerificationError` if `rows` contains duplicate keys."""
    if (
        duplicate_count := rows.groupBy(*spec.key)
        .count()
        .filter(F.col("count") > 1)
        .count()
    ):
        raise WriteVerificationError(
            f"{spec.name}: {duplicate_count} keys are stored more than once"
        )


def _drop_catalog_entry(
    spark: SparkSession, name: str, unless: str | None = None
) -> None:
    """Drop a catalog entry without deleting files. Entries of table type `unless` are kept."""
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else unless
    )
    if table_type == "MANAGED":
        raise ValueError(f"Dropping the managed table {name} would delete its files.")
    if table_type != unless:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


class StoredTable:
    """A table in a `Store`, created on open if it does not exist.

    The table directory is the source of truth for its definition and data. The catalog entry is
    refreshed from it on open, so an entry left missing or stale by a crash is recoverable.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, catalog_name: str
    ):
        self.spec = spec
        self.catalog_name = catalog_name
        self._spark, self._path = spark, path
        columns = {**spec.columns, WRITTEN_BY_COL: "int"}
        bucket_by = [*spec.key, *spec.columns][0]
        self._versions = BucketedVersions(
            spark, path, columns, bucket_by, spec.bucketing
        )

        existing_spec = _read_table_spec(spark, path)
        if existing_spec is None:
            spec_fields = {
                name: getattr(spec, name) for name in ("name", "columns", "key")
            }
            content = json.dumps(
                spec_fields | {"properties": dict(spec.properties)}, indent=2
            )
            filesystem.write_bytes(spark, f"{path}/{_SPEC_FILE}", content.encode())
        elif (existing_spec.columns, existing_spec.key) != (spec.columns, spec.key):
            raise ValueError(
                f"{spec.name} exists with other columns or another key: {existing_spec}"
            )
        self._register()

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first write."""
        return self._versions.latest() or 0

    def read(self, *, with_origin: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        df = self._versions.read()
        return df if with_origin else df.drop(WRITTEN_BY_COL)

    def preview(self, columns: Sequence[str], limit: int = 10) -> DataFrame:
        """Return `columns` for the first `limit` rows in key order, numbered by `position`."""
        return top_k(self.read(), self.spec.key, limit, "position").select(
            "position", *columns
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Update rows with matching keys and insert new ones. No rows are deleted.

        Only the affected buckets are read and rewritten. Incoming rows are deduplicated by key,
        keeping the row that sorts highest. `version` lets several tables share one run ID and must
        be greater than the table's current version.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to upsert by.")
        version = self._next_version(version)
        deduplicated_df = latest_per_key(
            self._stamped(rows, version), self.spec.key, by=[]
        )
        if not self._versions.folders():
            self._versions.replace(version, deduplicated_df)
        else:
            with stored_briefly(self._spark, deduplicated_df) as source_df:
                self._versions.rewrite(
                    version,
                    source_df,
                    lambda target_df: anti_join(
                        target_df, source_df, self.spec.key
                    ).unionByName(source_df),
                )
        self._register()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        version = self._next_version(None)
        self._versions.replace(version, self._stamped(rows, version))
        self._register()

    def confirm(self, rows: DataFrame) -> int:
        """Verify that the last write stored exactly `rows`, and return the row count.

        Compares row counts and checksums, which takes two scans and avoids shuffling the rows.
        """
        written_df = self.read(with_origin=True).filter(
            F.col(WRITTEN_BY_COL) == self.version
        )
        checksum = F.sum(F.xxhash64(*self.spec.columns).cast("decimal(38,0)"))
        expected, actual = union_all(
            df.agg(F.count("*").alias("rows"), checksum.alias("checksum"))
            for df in (self.spec.conform(rows), written_df)
        ).collect()
        if expected != actual:
            raise WriteVerificationError(
                f"{self.spec.name}: wrote {expected}, read back {actual}"
            )
        return actual["rows"]

    def superseded_folders(self) -> list[str]:
        """Return superseded data paths, which can be deleted once no reader is using them."""
        return self._versions.superseded_folders()

    def _next_version(self, requested: int | None) -> int:
        current = self.version
        if requested is not None and requested <= current:
            raise ValueError(
                f"{self.spec.name} is at version {current}; cannot write {requested}."
            )
        return current + 1 if requested is None else requested

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        return self.spec.conform(rows).withColumn(WRITTEN_BY_COL, F.lit(version))

    def _register(self) -> None:
        """Register a single data directory as an external table, or several as a view."""
        spark = self._spark
        name = self.catalog_name
        columns = self.spec.columns
        properties = {_KEY_PROPERTY: ",".join(self.spec.key), **self.spec.properties}
        properties_sql = ", ".join(
            f"{_quote_literal(k)} = {_quote_literal(v)}" for k, v in properties.items()
        )
        paths = list(self._versions.folders().values()) or [
            f"{self._path}/{_EMPTY_DIR}"
        ]
        _drop_catalog_entry(
            spark, name, unless="VIEW" if len(paths) > 1 else "EXTERNAL"
        )
        if len(paths) > 1:
            relative_paths = ",".join(
                path.removeprefix(f"{self._path}/") for path in paths
            )
            path_glob = f"{self._path}/{{{relative_paths}}}".replace("`", "``")
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({properties_sql}) "
                f"AS SELECT {', '.join(f'`{col_name}`' for col_name in columns)} FROM parquet.`{path_glob}`"
            )
        elif (
            spark.catalog.tableExists(name)
            and dict(spark.table(name).dtypes) == columns
        ):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(paths[0])}")
        else:
            _drop_catalog_entry(spark, name)
            spark.sql(
                f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet "
                f"LOCATION {_quote_literal(paths[0])} TBLPROPERTIES ({properties_sql})"
            )


def _read_table_spec(spark: SparkSession, path: str) -> TableSpec | None:
    content = filesystem.read_bytes(spark, f"{path}/{_SPEC_FILE}")
    if content is None:
        return None
    spec_fields = json.loads(content)
    return TableSpec(**spec_fields | {"key": tuple(spec_fields["key"])})


class Store:
    """A namespace of tables under one location.

    If `location` is omitted, tables use scratch storage for the lifetime of the application.
    If `namespace` is omitted, it is derived from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.location = filesystem.qualify_path(
            spark, location or make_scratch_path(spark, "store")
        )
        self.namespace = (
            namespace or f"reelmill_{sha256(self.location.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.namespace)} "
            f"LOCATION {_quote_literal(self.location)}"
        )

    def table(self, spec: TableSpec) -> StoredTable:
        """Open a table, creating it if it does not exist. Existing data is preserved."""
        catalog_name = self._catalog_name(spec.name)
        return StoredTable(self.spark, spec, self._path(spec.name), catalog_name)

    def find(self, name: str) -> StoredTable | None:
        """Open a table using its stored spec, or return None if it does not exist."""
        spec = _read_table_spec(self.spark, self._path(name))
        return spec and self.table(spec)

    def upsert(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Upsert `rows` into a table, creating it if needed, and read back the full table."""
        table = self.table(spec)
        table.upsert(rows)
        return table.read()

    def save(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table `name` with `rows` and read it back."""
        table = self.table(TableSpec(name, dict(rows.dtypes), tuple(key)))
        table.replace(rows)
        return table.read()

    def report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Save, log and return a small DataFrame of job metrics."""
        saved_df = self.save(name, metrics_df)
        for row in saved_df.collect():
            log.info("%s: %s", name, row.asDict())
        return saved_df

    def drop(self, name: str) -> None:
        """Drop a table if it exists, keeping its files. Recreating it yields an empty table."""
        _drop_catalog_entry(self.spark, self._catalog_name(name))
        path = self._path(name)
        if _read_table_spec(self.spark, path):
            filesystem.write_bytes(self.spark, f"{path}/{_DROPPED_MARKER}", b"")

    def table_names(self) -> list[str]:
        """Return the sorted names of the catalog tables in this namespace."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.namespace)}"
        ).collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def describe(self) -> DataFrame:
        """Return one row of catalog metadata per column of each table, with the table's row count."""
        descriptions = map(self._describe_table, self.table_names())
        return union_all([empty(self.spark, _DESCRIBE_COLUMNS), *descriptions])

    def _describe_table(self, name: str) -> DataFrame:
        catalog_name = self._catalog_name(name)
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {catalog_name}").collect()
        )
        key_columns = properties.get(_KEY_PROPERTY, "").split(",")
        df = self.spark.table(catalog_name)
        column_structs = (
            F.struct(
                *map(F.lit, (name, col_name, position, dtype, col_name in key_columns))
            )
            for position, (col_name, dtype) in enumerate(df.dtypes, start=1)
        )
        row_count_df = df.groupBy().count()
        return row_count_df.select(F.inline(F.array(*column_structs)), "count").toDF(
            *_DESCRIBE_COLUMNS
        )

    def _path(self, name: str) -> str:
        """Return the table path: `<name>`, or `<name>.2` etc. if earlier generations were dropped."""
        path, generation = f"{self.location}/{name}", 1
        while filesystem.glob_exists(self.spark, f"{path}/{_DROPPED_MARKER}"):
            generation += 1
            path = f"{self.location}/{name}.{generation}"
        return path

    def _catalog_name(self, name: str) -> str:
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"
