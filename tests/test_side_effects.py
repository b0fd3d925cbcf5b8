"""Tests for job side effects: log messages and persisted tables."""

import logging

import pytest

from reelmill.plans import answers, ingest, quality
from reelmill.plans.common_sql import WITH_LANDING
from reelmill.sinks.store import Store
from tests import odd_tables
from tests.support import run_duckdb_query


@pytest.fixture
def logged(caplog):
    caplog.set_level(logging.INFO, "reelmill")
    return caplog


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    return lambda job: job(spark, odd_dir, output_dir=str(tmp_path)).collect()


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Store(spark, str(tmp_path)).find(name).read()


def test_ingest_and_cohort_jobs_log_row_counts(run, logged):
    line_count = len(odd_tables.generate_tables()["user_lines"])
    parsed_count = len(run(ingest.ingest_users))
    under_20_count = len(run(answers.users_under_20))
    assert (
        f"parsed_users: read {line_count} lines, kept {parsed_count} rows"
        in logged.messages
    )
    assert f"users_under_20 holds {under_20_count} users" in logged.messages


def test_clean_star_schema_persists_tables_and_logs_row_counts(
    run, stored, logged, odd_dir
):
    run(quality.clean_star_schema)
    views = {
        "ratings": "counted",
        "movies": "titles",
        "users": "users",
        "movie_genres": "genres",
    }
    row_counts = {
        n: len(run_duckdb_query(f"{WITH_LANDING} FROM {v}", odd_dir).rows)
        for n, v in views.items()
    }
    assert {name: stored(f"clean_{name}").count() for name in views} == row_counts
    assert any(str(row_counts) in message for message in logged.messages)


def test_malformed_lines_are_stored_byte_for_byte(run, stored):
    reported_rows = run(ingest.quarantine_malformed_lines)
    tables = odd_tables.generate_tables()
    quarantined_rows = stored("malformed_lines").collect()
    assert len(quarantined_rows) == len(reported_rows) > 0
    for row in quarantined_rows:
        (line,) = (
            line for line_no, *_, line in tables[row.source] if line_no == row.line_no
        )
        assert row.line == (line if isinstance(line, bytes) else line.encode())


def test_full_batch_rerun_is_idempotent(run):
    first_result = run(answers.full_batch_rerun)
    assert {row.written_by for row in first_result} <= {1, 2}
    assert set(run(answers.full_batch_rerun)) == set(first_result)
