"""Tests that each job with a reference SQL query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from reelmill.cli import jobs
from tests.support import assert_same_result, run_duckdb_query

SETTINGS = {
    "medium_dir": {},
    "odd_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty_dir": {},
}


def statement(name: str) -> str | None:
    module = f"{jobs()[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


CASES = [
    pytest.param(name, data, marks=pytest.mark.runs(job, data, spark_conf))
    for data, spark_conf in SETTINGS.items()
    for name, job in jobs().items()
    if statement(name)
]


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(request, job_pool, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_duckdb_query(statement(name), data_dir)
    assert expected.rows or data == "empty_dir", "the data does not exercise this job"
    assert_same_result(
        job_pool.start(jobs()[name], data_dir, SETTINGS[data]).result(), expected
    )
