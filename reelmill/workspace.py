"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared folder set by `spark.checkpoint.dir`, in a per-application
subfolder that is deleted when the application ends.
"""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary, WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from reelmill import filesystem
from reelmill.session import settings

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_phase_lock = Lock()
_active_phase_counts: Counter[SparkSession] = Counter()
_phase_settings: dict[SparkSession, ExitStack] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], bool]] = (
    WeakKeyDictionary()
)
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar(
    "tables of the innermost scratch scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reelmill-"))
    return configured_dir or sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return _make_application_folder(
        spark, spark.sparkContext.applicationId, get_shared_folder(spark)
    )


@cache
def _make_application_folder(
    spark: SparkSession, application_id: str, parent: str
) -> str:
    return filesystem.create_app_temp_folder(
        spark, parent, f"reelmill-{application_id}"
    )


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_get_application_folder(spark)}/{label}-{uuid4().hex[:12]}"


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    package_dir = Path(__file__).parent
    is_archive = not package_dir.is_dir()
    if is_archive or spark.sparkContext in _contexts_with_package:
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_scratch_path(spark, 'library')}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet on shared storage and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics. Downstream steps read only the columns they need.
    """
    return _materialize_table(rows.sparkSession, rows, label)


def materialize_phase(rows: DataFrame, label: str) -> DataFrame:
    """Run `materialize` with eager cleanup of the phase's shuffle files.

    Phases may run concurrently; the last to finish restores the session's cleanup setting.
    """
    spark = rows.sparkSession
    with _phase_lock:
        if not _active_phase_counts[spark]:
            _phase_settings[spark] = ExitStack()
            _phase_settings[spark].enter_context(
                settings(spark, {_SHUFFLE_CLEANUP_CONF_KEY: "true"})
            )
        _active_phase_counts[spark] += 1
    try:
        return materialize(rows, label)
    finally:
        with _phase_lock:
            _active_phase_counts[spark] -= 1
            if not _active_phase_counts[spark]:
                del _active_phase_counts[spark]
                _phase_settings.pop(spark).close()


def _materialize_table(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    folder, cleanup = filesystem.create_temp_folder(
        spark, _get_application_folder(spark), label
    )
    try:
        rows.write.parquet(f"{folder}/rows")
    except Exception:
        cleanup()
        raise
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _cleanup_callbacks[table] = cleanup
    _scoped_tables.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. No pending plan may still need them.

    Any other DataFrame is ignored.
    """
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


def is_materialized(table: DataFrame | None) -> bool:
    """Return whether `table` came from `materialize` and has not been released."""
    return table is not None and table in _cleanup_callbacks


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table that this thread materialized inside the block."""
    tables: list[DataFrame] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release(*tables)


def run_and_release_intermediates(compute: Callable[[], DataFrame]) -> DataFrame:
    """Call `compute`, return its materialized result and release its intermediate tables."""
    with scratch_scope():
        result = compute()
        _scoped_tables.get().remove(result)
    _scoped_tables.get([]).append(result)
    return result


def replace_materialized(
    previous_table: DataFrame, rows: DataFrame, label: str
) -> DataFrame:
    """Materialize `rows`, then release `previous_table`. Intended for iterative computations."""
    table = materialize(rows, label)
    release(previous_table)
    return table


@contextmanager
def stored_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the block, reading them back through `spark`."""
    table = _materialize_table(spark, rows, "batch")
    try:
        yield table
    finally:
        release(table)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
