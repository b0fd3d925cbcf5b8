"""Tests for table sinks: upserts, write failures, catalog entries and append-only layouts."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from reelmill.schemas import RATING
from reelmill.session import settings
from reelmill.sinks.batches import BatchStore
from reelmill.sinks.buckets import BucketingPolicy
from reelmill.sinks.changes import ChangelogTable
from reelmill.sinks.connector import Connector
from reelmill.sinks.monthly import MonthlyPartitionedTable
from reelmill.sinks.spec import TableSpec
from reelmill.sinks.store import Store, WriteVerificationError
from tests.support import frame, rows_of

NOTES_SPEC = TableSpec("notes", {"id": "int", "note": "string"}, key=("id",))
BUCKETED_NOTES_SPEC = replace(NOTES_SPEC, bucketing=BucketingPolicy(fewest=8))
SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "the team's store"))


@pytest.fixture
def notes(spark):
    return lambda *rows: frame(spark, {"id": "bigint", "note": "string"}, rows)


def get_parquet_mtimes(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_upsert_updates_and_inserts_but_never_deletes(spark, store, notes):
    table = store.table(NOTES_SPEC)
    table.upsert(notes((1, "old"), (2, "old")))
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(notes((2, None), (3, "a"), (3, "b")))
    assert rows_of(table.read(with_origin=True)) == [
        (1, "old", 1),
        (2, None, 3),
        (3, "b", 3),
    ]
    assert rows_of(snapshot_df) == [(1, "old"), (2, "old")]
    assert len(table.superseded_folders()) == 2


def test_catalog_table_reflects_latest_version(spark, store, notes):
    table = store.table(NOTES_SPEC)
    assert rows_of(spark.table(table.catalog_name)) == []
    for note in ("first", "second"):
        table.upsert(notes((1, note)))
        assert rows_of(spark.table(table.catalog_name)) == [(1, note)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_fails_write_and_leaves_table_readable(spark, store, notes, ansi):
    store.upsert(NOTES_SPEC, notes((1, "kept")))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(SPARK_JOB_ERRORS, match="cannot hold 3000000000"):
            store.upsert(NOTES_SPEC, notes((1, "lost"), (3_000_000_000, "too large")))
    assert rows_of(store.table(NOTES_SPEC).read()) == [(1, "kept")]
    assert rows_of(store.upsert(NOTES_SPEC, notes((2, "new")))) == [
        (1, "kept"),
        (2, "new"),
    ]


def test_upsert_raises_on_missing_column(store, notes):
    with pytest.raises(AnalysisException):
        store.upsert(NOTES_SPEC, notes((1, "a")).drop("note"))


def test_reopening_table_with_different_schema_raises(store):
    store.table(NOTES_SPEC)
    with pytest.raises(ValueError, match="columns"):
        store.table(TableSpec("notes", {"id": "bigint"}, key=("id",)))


@pytest.mark.parametrize(
    "other",
    [
        TableSpec("notes", {"no": "int", "note": "string"}, ("no",)),
        replace(NOTES_SPEC, key=("note",)),
    ],
)
def test_table_spec_is_validated_without_catalog_entry(spark, store, notes, other):
    store.upsert(NOTES_SPEC, notes((1, "a")))
    with pytest.raises(ValueError, match="other columns or another key"):
        Store(spark, store.location, namespace="another_process").table(other)


def test_dropped_table_is_empty_when_recreated(spark, store, notes):
    for spec in (NOTES_SPEC, NOTES_SPEC, replace(BUCKETED_NOTES_SPEC, key=("note",))):
        assert rows_of(store.table(spec).read()) == []
        store.upsert(spec, notes((1, "a"), (2, "b"), (3, "c")))
        store.drop("notes")
        store.drop("notes")
        assert (store.table_names(), store.find("notes")) == ([], None)


def corrupt_other_buckets(directory: Path, key: int) -> dict[Path, bytes]:
    """Corrupt every bucket except the one containing `key` and return the original file bytes."""
    files = list(get_parquet_mtimes(directory))
    key_buckets = {
        file.parent.name
        for file in files
        if key in pq.read_table(file)["id"].to_pylist()
    }
    originals = {
        file: file.read_bytes() for file in files if file.parent.name not in key_buckets
    }
    for file, content in originals.items():
        # Simulate corruption, but preserve the Parquet footer, which holds the schema.
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(content), b"\xff"))
        file.with_name(f".{file.name}.crc").unlink()
    return originals


def test_single_key_upsert_reads_and_rewrites_one_bucket(spark, store, tmp_path, notes):
    table = store.table(BUCKETED_NOTES_SPEC)
    table.upsert(notes(*((key, "old") for key in range(100))))
    originals = corrupt_other_buckets(tmp_path, 7)
    mtimes_before = get_parquet_mtimes(tmp_path)
    table.upsert(notes((7, "new")))
    (new_file,) = get_parquet_mtimes(tmp_path).keys() - mtimes_before.keys()
    assert len(originals) == 7 and pq.read_table(new_file).num_rows < 25

    for file, content in originals.items():
        file.write_bytes(content)
    expected = [(key, "new" if key == 7 else "old") for key in range(100)]
    assert rows_of(table.read()) == rows_of(spark.table(table.catalog_name)) == expected
    assert rows_of(store.describe())[0] == ("notes", "id", 1, "int", True, 100)
    assert len(table.superseded_folders()) == 1


def test_single_key_changelog_batch_reads_and_rewrites_one_bucket(
    spark, tmp_path, notes
):
    table = ChangelogTable(spark, str(tmp_path), BUCKETED_NOTES_SPEC, snapshot_every=2)
    for batch_id in range(2):
        table.write(batch_id, notes(*((key, str(batch_id)) for key in range(100))))
    corrupt_other_buckets(tmp_path, 7)
    mtimes_before = get_parquet_mtimes(tmp_path)
    key_df = notes((7, "")).select("id")
    table.write(2, notes((7, "2")))
    table.write(3, notes(), deletes=key_df)
    assert (
        len(
            {
                file.parent.name
                for file in get_parquet_mtimes(tmp_path).keys() - mtimes_before.keys()
            }
        )
        == 1
    )
    history = [
        rows_of(table.read(before=batch_id, only=key_df)) for batch_id in range(1, 5)
    ]
    assert history == [[(7, "0")], [(7, "1")], [(7, "2")], []]


def test_bucket_count_grows_with_table_size(store, notes):
    table = store.table(
        replace(NOTES_SPEC, bucketing=BucketingPolicy(target_bytes=20_000))
    )
    bucket_counts = []
    for num_rows in (10, 20, 3000, 12_000):
        table.upsert(
            notes(*((key, str(num_rows * key)) for key in range(num_rows))).coalesce(1)
        )
        bucket_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
        assert rows_of(table.read()) == [
            (key, str(num_rows * key)) for key in range(num_rows)
        ]
    assert (
        1 == bucket_counts[0] == bucket_counts[1] < bucket_counts[2] < bucket_counts[3]
    )


def test_confirm_detects_mismatched_rows(store, notes):
    table = store.table(NOTES_SPEC)
    table.upsert(notes((1, "earlier")))
    table.upsert(notes((2, "a"), (3, "b")))
    assert table.confirm(notes((3, "b"), (2, "a"))) == 2
    with pytest.raises(WriteVerificationError):
        table.confirm(notes((2, "b"), (3, "a")))


def test_missing_catalog_entry_is_rebuilt_from_storage(spark, store, notes):
    store.upsert(NOTES_SPEC, notes((1, "a")))
    spark.sql(f"DROP TABLE {store.namespace}.notes")
    assert store.table_names() == []

    Store(spark, store.location).table(NOTES_SPEC)
    assert rows_of(store.describe()) == [
        ("notes", "id", 1, "int", True, 1),
        ("notes", "note", 2, "string", False, 1),
    ]


def test_drop_rejects_managed_table_to_avoid_deleting_files(spark, store):
    spark.range(1).write.saveAsTable(f"{store.namespace}.managed")
    with pytest.raises(ValueError, match="managed"):
        store.drop("managed")


def test_drop_rejects_sql_injection_in_table_name(store):
    with pytest.raises(ValueError, match="Names"):
        store.drop("notes`; DROP TABLE other")


def test_partial_batch_is_ignored_and_committed_batch_is_immutable(
    spark, tmp_path, notes
):
    batch_store = BatchStore(spark, str(tmp_path), {"id": "bigint", "note": "string"})
    partial_writer = notes((1, "half")).write
    partial_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "batch=0" / "attempt=crashed"))
    assert rows_of(batch_store.read()) == []
    batch_store.write(0, notes((1, "whole")))
    batch_store.write(0, notes((1, "again")))
    assert rows_of(batch_store.read(numbered=True)) == [(1, "whole", 0)]


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_changelog_table_matches_reference_dict(spark, tmp_path, notes, snapshot_every):
    table = ChangelogTable(spark, str(tmp_path), NOTES_SPEC, snapshot_every)
    batches = [
        ({1: "a", 2: "b"}, []),
        ({3: "c"}, [1, 9]),
        ({2: None}, []),
        ({1: "d"}, [3]),
        ({}, [2]),
    ]
    states = [{}]
    for batch_id, (upserts, deletes) in enumerate(batches):
        table.write(
            batch_id, notes(*upserts.items()), notes(*((key, None) for key in deletes))
        )
        states.append(
            {k: v for k, v in (states[-1] | upserts).items() if k not in deletes}
        )
    for batch_id, state in enumerate(states):
        assert dict(rows_of(table.read(before=batch_id))) == state
    assert rows_of(table.read(before=4, only=notes((2, "")).select("id"))) == [
        (2, None)
    ]

    active_files = table.read().inputFiles() + table.read(before=4).inputFiles()
    superseded = [Path(directory).name for directory in table.superseded_folders()]
    assert len(superseded) == (5 if snapshot_every == 2 else 0)
    assert not {Path(file).parent.name for file in active_files}.intersection(
        superseded
    )


def test_merge_writes_only_month_partitions_with_new_rows(spark, tmp_path):
    january = (1, 1, 3.0, 0)
    february = (1, 1, 3.0, 31 * 86_400)
    undated = (1, 1, 3.0, -1)
    end_of_january = (2, 1, 3.0, 31 * 86_400 - 1)
    table = MonthlyPartitionedTable(spark, str(tmp_path))
    table.merge(frame(spark, RATING, [january, february]))
    february_mtimes = get_parquet_mtimes(tmp_path / "month=1970-02")

    incoming_df = frame(
        spark, RATING, [february, end_of_january, end_of_january, undated]
    )
    table.merge(incoming_df)
    assert get_parquet_mtimes(tmp_path / "month=1970-02") == february_mtimes
    counts_df = table.read().groupBy("month").count()
    assert rows_of(counts_df) == [("1970-01", 2), ("1970-02", 1), ("undated", 1)]

    all_mtimes = get_parquet_mtimes(tmp_path)
    table.merge(incoming_df)
    assert get_parquet_mtimes(tmp_path) == all_mtimes


@pytest.mark.parametrize("source", ["orc", "json"])
def test_connector_round_trip(spark, tmp_path, notes, source):
    connector = Connector(source, {"path": f"{tmp_path}/{{table}}"})
    df = notes((1, "é"), (2, ""))
    connector.write(NOTES_SPEC, df)
    connector.confirm(NOTES_SPEC, df)
    assert connector.read(spark, NOTES_SPEC).dtypes == list(NOTES_SPEC.columns.items())
    assert (tmp_path / "notes").is_dir()
    with pytest.raises(WriteVerificationError):
        connector.confirm(NOTES_SPEC, df.withColumn("note", F.lit("other")))


def test_repeated_connector_writes_do_not_duplicate_keys(spark, tmp_path, notes):
    connector = Connector("orc", {"path": f"{tmp_path}/{{table}}"})
    connector.write(NOTES_SPEC, notes((1, "a")))
    connector.write(NOTES_SPEC, notes((1, "a"), (2, None)))
    with pytest.raises(ValueError, match="cannot replace"):
        connector.write(NOTES_SPEC, notes((2, "changed"), (3, "new")))
    assert rows_of(connector.read(spark, NOTES_SPEC)) == [(1, "a"), (2, None)]

    misconfigured_connector = replace(connector, upserts=True)
    misconfigured_connector.write(NOTES_SPEC, notes((1, "a")))
    with pytest.raises(WriteVerificationError, match="more than once"):
        misconfigured_connector.confirm(NOTES_SPEC, notes((1, "a")))
