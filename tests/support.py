"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reelmill import filesystem
from reelmill.schemas import ColumnTypes, to_ddl
from reelmill.session import get_spark_session
from reelmill.sinks.batches import BatchStore
from tests.odd_tables import TABLE_SCHEMAS, to_arrow

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "VARCHAR[]": "array<string>"}


class Result(NamedTuple):
    columns: list[tuple[str, str]]
    rows: list


def start_spark(warehouse_dir: Path) -> SparkSession:
    session = get_spark_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
            ),
            # Lets the sessions of a JobPool share their generated classes.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            # Far from UTC, to expose any result that depends on the time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def frame(spark: SparkSession, schema: ColumnTypes, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows), to_ddl(schema))


def _sort_key(row: tuple) -> list:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [non_floats, [f"{value:.7g}" for value in row if isinstance(value, float)]]


def rows_of(table: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls last."""
    rows = map(tuple, table.collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_result(table: DataFrame) -> Result:
    return Result(table.dtypes, table.collect())


def run_duckdb_query(sql: str, data_dir: str) -> Result:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        relation = conn.sql(sql)
        dtypes = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        )
        return Result(
            list(zip(relation.columns, dtypes, strict=True)), relation.fetchall()
        )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_result(actual: Result, expected: Result) -> None:
    assert actual.columns == expected.columns, f"{actual.columns} != {expected.columns}"
    assert len(actual.rows) == len(
        expected.rows
    ), f"{len(actual.rows)} != {len(expected.rows)}"
    sorted_rows = (sorted(result.rows, key=_sort_key) for result in (actual, expected))
    for row, expected_row in zip(*sorted_rows, strict=True):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{tuple(row)} != {tuple(expected_row)}"


@contextmanager
def outage(folder: Path, *, after_writing: bool = False) -> Iterator[None]:
    """Make every batch write under `folder` fail, before it starts or just after it completes."""
    original_write = BatchStore.write

    def failing_write(store: BatchStore, batch_id: int, df: DataFrame) -> None:
        should_fail = f"{folder}/" in f"{store.path}/"
        if after_writing or not should_fail:
            original_write(store, batch_id, df)
        if should_fail:
            raise ConnectionError("made-up outage")

    with patch.object(BatchStore, "write", failing_write):
        yield


def make_empty_batches(
    folder: Path, batch_ids: Iterable[int], finished: bool = True
) -> None:
    for batch_id in batch_ids:
        attempt_dir = folder / f"batch={batch_id}" / "attempt=a"
        attempt_dir.mkdir(parents=True)
        if finished:
            (attempt_dir / "_SUCCESS").touch()


@contextmanager
def opened_batches(under: Path) -> Iterator[set[int]]:
    """Record the IDs of the committed batches that are listed in the directory `under`.

    Other paths are ignored because `JobPool` jobs access their own batches concurrently.
    """
    original_glob, batch_ids = filesystem.glob, set()

    def glob_spy(spark: SparkSession, pattern: str) -> list[str]:
        paths = original_glob(spark, pattern)
        tracked_paths = (path for path in paths if f"{under}/" in path)
        batch_dirs = (
            path.split("/")[-3] for path in tracked_paths if path.endswith("_SUCCESS")
        )
        batch_ids.update(
            int(batch_dir.removeprefix("batch=")) for batch_dir in batch_dirs
        )
        return paths

    with patch.object(filesystem, "glob", glob_spy):
        yield batch_ids


class JobPool:
    """Run jobs concurrently ahead of their tests, since one small job leaves most cores idle."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._threads = ThreadPoolExecutor(max_workers=4)
        self._started: dict[tuple, Future] = {}

    def start(
        self, job: Callable, data_dir: str, spark_conf: dict | None = None
    ) -> Future:
        key = (job, data_dir, str(spark_conf))
        if key not in self._started:
            self._started[key] = self._threads.submit(
                self._run, job, data_dir, spark_conf or {}
            )
        return self._started[key]

    def _run(self, job: Callable, data_dir: str, spark_conf: dict) -> Result:
        session = self._spark.newSession()
        for name, value in spark_conf.items():
            session.conf.set(name, value)
        return collect_result(job(session, data_dir))

    def close(self) -> None:
        self._threads.shutdown(cancel_futures=True)
