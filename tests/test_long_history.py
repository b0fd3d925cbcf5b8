"""Tests that a table with a long history is opened without scanning all its versions."""

from reelmill.sinks.batches import BatchStore
from reelmill.sinks.changes import ChangelogTable
from reelmill.sinks.spec import TableSpec
from tests.support import frame, make_empty_batches, opened_batches, rows_of

SPEC = TableSpec("counts", {"id": "bigint", "n": "bigint"}, key=("id",))


def test_uncommitted_batches_are_skipped(spark, tmp_path):
    make_empty_batches(tmp_path, [-1, 0, 9, 10])
    make_empty_batches(tmp_path, [5, 11], finished=False)
    store = BatchStore(spark, str(tmp_path), SPEC.columns)
    assert [store.last(before) for before in (None, 10, 9, 0, -1)] == [
        10,
        9,
        0,
        -1,
        None,
    ]
    assert sorted(store.finished(since=0, before=10)) == [0, 9]
    assert sorted(store.finished()) == [-1, 0, 9, 10]


def test_batches_before_latest_snapshot_are_not_accessed(spark, tmp_path):
    make_empty_batches(tmp_path / "counts" / "changes", range(103))
    make_empty_batches(tmp_path / "counts" / "snapshots", range(20, 101, 20))
    table = ChangelogTable(spark, str(tmp_path), SPEC)
    with opened_batches(tmp_path) as accessed_ids:
        assert (table.last(), table.has(102), table.has(103)) == (102, True, False)
        table.write(103, frame(spark, SPEC.columns, [(1, 2)]))
        assert rows_of(table.read()) == [(1, 2)]
    assert accessed_ids == set(range(100, 104))
