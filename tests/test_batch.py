"""End-to-end tests for the batch pipeline and CLI, using synthetic text files."""

import gzip
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest

from reelmill import batch, publishing, removal
from reelmill.cli import jobs, main
from reelmill.sinks.store import Store
from reelmill.sources.inbox import RATING_FILES
from reelmill.sources.landing import Landing
from reelmill.sources.text import TextExport
from tests.support import frame, outage, rows_of

EXPECTED = {
    "average_movie_ratings": [(1, "Café (1990)", 3.9608, 51), (2, "Dust", 5.0, 1)],
    "top_ten_movies": [(1, 2, "Dust", 5.0, 1), (2, 1, "Café (1990)", 3.9608, 51)],
    "user_favourite_genres": [(1, 19, "F", "pupil", "05201", 50, "Action", 50)],
    "users_under_20": [(1, 19, "F", "pupil", "05201")],
    "scientists_30_40": [(2, 40, "M", "Scientist", "A1B")],
}


@pytest.fixture
def export(tmp_path):
    ratings = [f"1\t1\t4\t{ts}" for ts in range(50)]
    ratings += [
        "1\t1\t4.0\t+0",
        "2\t1\t2\t0",
        "2\t2\t5\t0",
        "9\t2\t1\t0",
        "2\t9\t1\t0",
        "oops",
    ]
    (tmp_path / "ratings").mkdir()
    (tmp_path / "ratings" / "all.gz").write_bytes(
        gzip.compress("\n".join(ratings).encode())
    )
    (tmp_path / "movies").write_bytes(b"1|Caf\xe9 (1990)||||0|1|1\n2|Dust\n")
    (tmp_path / "users").write_text(
        "1|19|F|pupil|05201\n2|40|M|Scientist|A1B\n3|0|M|none|\n"
    )
    return TextExport(
        *(str(tmp_path / name) for name in ("ratings", "movies", "users"))
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "results"))


def read_all_tables(store):
    return {
        name: rows_of(table.read())
        for name, table in batch.set_up_result_tables(store).items()
    }


def test_run_writes_tables_returns_report_and_registers_views(spark, export, store):
    report = batch.run_batch(export, store)
    assert read_all_tables(store) == EXPECTED
    assert report == batch.BatchReport(
        run=1,
        raw_lines={"ratings": 56, "movies": 2, "users": 3},
        clean_rows={"ratings": 52, "movies": 2, "users": 2, "movie_genres": 2},
        written_rows={name: len(rows) for name, rows in EXPECTED.items()},
    )
    assert (
        spark.sql("FROM clean_ratings JOIN clean_movie_genres USING (movie_id)").count()
        == 102
    )


@pytest.mark.parametrize(
    ("one_by_one", "unwritten"),
    [(True, list(EXPECTED)[2:]), (False, ["user_favourite_genres"])],
)
def test_resumes_failed_run(spark, export, store, tmp_path, one_by_one, unwritten):
    with outage(tmp_path / "results" / "user_favourite_genres"), pytest.raises(
        ConnectionError
    ):
        batch.run_batch(export, store, one_by_one=one_by_one)
    assert read_all_tables(store) == EXPECTED | {name: [] for name in unwritten}

    restarted_store = Store(spark, store.location, namespace="restarted")
    assert list(batch.resume_batch(export, restarted_store).written_rows) == unwritten
    assert batch.resume_batch(export, restarted_store) is None
    assert read_all_tables(restarted_store) == EXPECTED


def test_run_failing_before_first_write_resumes_with_same_inputs(export, store):
    batch.run_batch(export, store)
    new_export = replace(export, ratings=f"{export.ratings}-later")
    Path(new_export.ratings).write_text("2\t2\t1.26\t0\n")
    failure = patch.object(
        batch, "answers_from", side_effect=ConnectionError("made-up outage")
    )
    with failure, pytest.raises(ConnectionError):
        batch.run_batch(new_export, store, thresholds=batch.Thresholds(decimals=1))

    with pytest.raises(ValueError, match="other inputs"):
        batch.resume_batch(export, store)
    assert batch.resume_batch(new_export, store).run == 2
    assert read_all_tables(store)["average_movie_ratings"][1] == (2, "Dust", 1.3, 1)
    assert batch.run_batch(new_export, store, run=2) is None
    assert {table.version for table in batch.set_up_result_tables(store).values()} == {
        2
    }


def test_all_thresholds_are_configurable(spark, export, store, tmp_path):
    thresholds = "--decimals 2 --chart-length 1 --min-ratings 2 --young-below 41 --occupation PUPIL"
    age_limits = "--occupation-min-age 19 --occupation-max-age 19"
    path_args = ["--input", str(tmp_path), "--output", store.location]
    main(["batch", *path_args, *thresholds.split(), *age_limits.split()])
    (pupil,), (scientist,) = EXPECTED["users_under_20"], EXPECTED["scientists_30_40"]
    assert read_all_tables(store) == {
        "average_movie_ratings": [(1, "Café (1990)", 3.96, 51), (2, "Dust", 5.0, 1)],
        "top_ten_movies": [(1, 2, "Dust", 5.0, 1)],
        "user_favourite_genres": [
            (*pupil, 50, "Action", 50),
            (*scientist, 2, "Action", 1),
        ],
        "users_under_20": [pupil, scientist],
        "scientists_30_40": [pupil],
    }


def test_raw_ratings_are_read_once_with_salted_joins(export, store, no_broadcasts):
    original_keep_known = batch.keep_known

    def corrupt_source_then_filter(*args, **kwargs):
        Path(export.ratings, "all.gz").write_bytes(
            b"corruption that is made up for the test"
        )
        return original_keep_known(*args, **kwargs)

    with patch.object(batch, "keep_known", corrupt_source_then_filter):
        assert batch.run_batch(export, store).raw_lines["ratings"] == 56
    assert read_all_tables(store) == EXPECTED


def test_raw_lines_are_counted_when_all_are_rejected(export, store):
    Path(export.users).write_text("not a user\n")
    assert batch.run_batch(export, store).raw_lines == {
        "ratings": 56,
        "movies": 2,
        "users": 1,
    }


def test_publish_cells_is_idempotent(spark, export, store, tmp_path):
    batch.run_batch(export, store)
    cell_store = Store(spark, str(tmp_path / "cells"))
    first, second = (
        {
            name: rows_of(df)
            for name, df in publishing.publish_cells(store, cell_store).items()
        }
        for _ in range(2)
    )
    assert first == second
    assert ("rank_2", "info", "avg_rating", "3.9608") in first["top_ten_movies"]
    assert len(first["user_favourite_genres"]) == 5


def test_failed_user_removal_completes_on_retry(spark, export, store, tmp_path):
    users = frame(spark, {"user_id": "bigint"}, [(1,), (1,), (None,), (404,)])
    with pytest.raises(LookupError):
        removal.remove_users(store, users)
    batch.run_batch(export, store, keep_clean=True)
    with outage(tmp_path / "results" / "top_ten_movies"), pytest.raises(
        ConnectionError
    ):
        removal.remove_users(store, users)

    assert removal.remove_users(store, users)
    assert not removal.remove_users(store, users)
    assert rows_of(store.find("clean_ratings").read()) == [
        (2, 1, 2.0, 0),
        (2, 2, 5.0, 0),
    ]
    assert read_all_tables(store) == EXPECTED | {
        "average_movie_ratings": [(1, "Café (1990)", 2.0, 1), (2, "Dust", 5.0, 1)],
        "top_ten_movies": [(1, 2, "Dust", 5.0, 1), (2, 1, "Café (1990)", 2.0, 1)],
        "user_favourite_genres": [],
        "users_under_20": [],
    }


def test_setup_drops_obsolete_tables(spark, store):
    store.save("test_users", spark.range(3))
    batch.set_up_result_tables(store)
    assert store.table_names() == sorted(EXPECTED)


def test_cli_end_to_end_from_text_files_to_external_sink(
    spark, export, tmp_path, capsys
):
    source = ["--input", str(tmp_path)]
    output = ["--output", str(tmp_path / "results")]

    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    assert "run=1" in run_cli("batch", *source, *output)
    assert "complete" in run_cli("batch", *source, *output, "--resume")
    assert "|1       |Dust " in run_cli(
        "show", "top_ten_movies", *output, "--columns", "title"
    )
    assert "favourite_genre" in run_cli("describe", *output)
    assert "|52 " in run_cli("sql", "SELECT count(*) FROM clean_ratings", *source)
    target = ["--format", "orc", "--option", f"path={tmp_path}/copy/{{table}}"]
    for extra_args in ([], [], ["--cells"]):
        run_cli("publish", *output, *target, *extra_args)
    assert spark.read.orc(f"{tmp_path}/copy/top_movie_cells").count() == 8
    assert (
        rows_of(spark.read.orc(f"{tmp_path}/copy/users_under_20"))
        == EXPECTED["users_under_20"]
    )


def test_cli_runs_jobs_and_streams(spark, small_dir, tmp_path, capsys):
    path_args = ["--data", small_dir, "--output", str(tmp_path / "out")]
    main(["run", "data_quality_counts", *path_args])
    main(["run", "ingest_users", *path_args])
    RATING_FILES.deliver(Landing(spark, small_dir).ratings, str(tmp_path / "inbox"))
    main(["stream", "days", "--inbox", str(tmp_path / "inbox"), *path_args])
    assert "late_count" in capsys.readouterr().out
    output_dirs = {path.name for path in (tmp_path / "out").iterdir()}
    assert {"data_quality_counts", "parsed_users", "days"} <= output_dirs


def test_all_jobs_are_listed_and_documented(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(jobs())

    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in jobs() if f"### {name}\n" not in job_docs] == []
