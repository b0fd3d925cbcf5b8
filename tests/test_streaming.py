"""Tests for streams and incremental loads: batch boundaries, redelivery, late data and recovery."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmill.plans import streams_sql
from reelmill.plans.streams import STREAM_JOBS
from reelmill.schemas import LOADED_RATING, MOVIE, USER
from reelmill.sources.inbox import RATING_FILES
from reelmill.sources.landing import Landing
from reelmill.streaming.activity import DailyRatings, RatingSessions
from reelmill.streaming.ingest import RatingIngest
from reelmill.streaming.loads import IncrementalAverages
from reelmill.streaming.movies import Leaderboard, MovieAverages
from reelmill.streaming.replay import split_into_deliveries, replay
from reelmill.streaming.users import CohortMembers
from tests.support import (
    assert_same_result,
    frame,
    outage,
    collect_result,
    rows_of,
    run_duckdb_query,
)


def day(days_since_epoch: int) -> date:
    return date(1970, 1, 1) + timedelta(days_since_epoch)


def process_available_batches(job):
    job.start(f"{job.folder}/inbox", state_partitions=2).awaitTermination()


def process_batch(job, *rows):
    """Write one batch to the job's inbox, process all available input and return the result."""
    batch_df = frame(job.spark, job.inbox_format.columns, rows)
    job.inbox_format.deliver(batch_df.coalesce(1), f"{job.folder}/inbox")
    process_available_batches(job)
    return rows_of(job.read())


@pytest.fixture
def users(spark):
    return frame(
        spark, USER, [(1, 19, "F", "pupil", ""), (2, 50, "M", "scientist", "")]
    )


@pytest.fixture
def movies(spark):
    return frame(spark, MOVIE, [(movie_id, "Title") for movie_id in range(1, 12)])


parametrize_jobs = pytest.mark.parametrize(
    ("name", "table", "arrival", "statement"),
    [
        ("ingest", "rating_lines", "delivery", "STREAM_INGEST_RATINGS"),
        ("averages", "ratings", "load_date", "STREAM_MOVIE_AVERAGES"),
        ("leaderboard", "ratings", "load_date", "STREAM_TOP_TEN_MOVIES"),
        ("favourites", "ratings", "load_date", "STREAM_FAVOURITE_GENRES"),
        ("cohorts", "user_updates", "update_id", "STREAM_USER_COHORTS"),
        ("days", "ratings", "load_date", "STREAM_DAILY_RATINGS"),
        ("sessions", "ratings", "load_date", "STREAM_RATING_SESSIONS"),
    ],
)


@parametrize_jobs
def test_replay_is_idempotent(
    spark, odd_dir, tmp_path, name, table, arrival, statement
):
    landing = Landing(spark, odd_dir)
    files_per_run = []
    for _ in range(2):
        job = STREAM_JOBS[name](landing, str(tmp_path))
        result_df = replay(
            job, getattr(landing, table), arrival, count=1, state_partitions=1
        )
        files_per_run.append(sorted(tmp_path.rglob("part-*")))
    assert files_per_run[0] == files_per_run[1]
    assert_same_result(
        collect_result(result_df),
        run_duckdb_query(getattr(streams_sql, statement), odd_dir),
    )


def test_replay_resumes_after_small_initial_load_and_uses_all_state_partitions(
    spark, tmp_path
):
    rows = [(1, 1, 4.0, 0, day(0)), (2, 1, 2.0, 0, day(1))]
    job = DailyRatings(spark, str(tmp_path))
    for history in (rows[:1], rows):
        result_df = replay(job, frame(spark, LOADED_RATING, history), "load_date")
    assert rows_of(result_df) == [(day(0), 2, 3.0, 0)]
    state_dir = Path(job.folder, "checkpoint", "state", "0")
    assert len(list(state_dir.glob("[0-9]*"))) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@parametrize_jobs
def test_crash_after_write_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, name, table, arrival, statement
):
    landing = Landing(spark, odd_dir)
    job = STREAM_JOBS[name](landing, str(tmp_path))
    first_df, second_df = split_into_deliveries(
        getattr(landing, table), arrival, count=2
    ).values()
    job.inbox_format.deliver(first_df, f"{job.folder}/inbox")
    process_available_batches(job)
    job.inbox_format.deliver(second_df, f"{job.folder}/inbox")
    with outage(tmp_path, after_writing=True), pytest.raises(
        StreamingQueryException
    ) as exc_info:
        process_available_batches(job)
    exc_info.match("made-up outage")

    restarted_job = STREAM_JOBS[name](landing, str(tmp_path))
    restarted_job.inbox_format.deliver(second_df, f"{job.folder}/inbox")
    process_available_batches(restarted_job)
    expected = run_duckdb_query(getattr(streams_sql, statement), odd_dir)
    assert_same_result(collect_result(restarted_job.read()), expected)


def test_running_stream_picks_up_new_files(spark, tmp_path, users, movies):
    job = MovieAverages(spark, str(tmp_path), users, movies)
    inbox = str(tmp_path / "inbox")
    query = job.start(
        inbox, interval="100 milliseconds", files_per_batch=1, state_partitions=1
    )
    try:
        for rating in (4.0, 4.0, 1.0):
            job.inbox_format.deliver(
                frame(spark, LOADED_RATING, [(1, 1, rating, 0, day(0))]), inbox
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.read()) == [(1, "Title", 2.5, 2)]


def test_two_jobs_can_share_inbox_and_output_location(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    RATING_FILES.deliver(frame(spark, LOADED_RATING, [(1, 1, 4.0, 0, day(0))]), inbox)
    for job in (
        DailyRatings(spark, str(tmp_path)),
        RatingSessions(spark, str(tmp_path)),
    ):
        job.start(inbox, state_partitions=1).awaitTermination()
        assert job.read().count() == 1


def test_leaderboard_removes_top_movie_when_its_average_drops(spark, users, movies):
    job = Leaderboard(spark, None, users, movies)
    leaderboard = process_batch(
        job, *((1, movie_id, 5.0, 0, day(0)) for movie_id in range(1, 12))
    )
    assert [row[1] for row in leaderboard] == list(range(1, 11))
    assert [row[1] for row in process_batch(job, (2, 1, 1.0, 0, day(1)))] == list(
        range(2, 12)
    )


def test_rating_count_can_exceed_int32_outside_top_ten(spark, users, movies):
    job = Leaderboard(spark, None, users, movies)
    large_totals_df = spark.sql(
        f"SELECT 11, 'Title', 1.0, {2**31}, current_date(), {2**31}"
    )
    job.totals.write(-1, large_totals_df.toDF(*job.totals.spec.columns))
    leaderboard = process_batch(
        job, *((1, movie_id, 5.0, 0, day(0)) for movie_id in range(1, 12))
    )
    assert [row[1] for row in leaderboard] == list(range(1, 11))
    assert job.totals.read().filter("movie_id = 11").first().rating_count == 2**31 + 1


def test_late_rating_merges_two_sessions(spark):
    job = RatingSessions(spark, None)
    assert (
        len(process_batch(job, *((1, 1, 2.0, ts, day(0)) for ts in (2000, 5600, 7401))))
        == 3
    )
    assert process_batch(
        job, (1, 1, 5.0, 3800, day(90)), (1, 1, 3.0, 200, day(90))
    ) == [
        (1, 200, 5600, 4, 3.0),
        (1, 7401, 7401, 1, 2.0),
    ]


def test_lateness_is_determined_by_earliest_load_date(spark):
    job = DailyRatings(spark, None)
    on_time = (1, 1, 4.0, 86_399)
    late = (2, 1, 1.0, 86_399)
    process_batch(job, (*on_time, day(8)), (*on_time, day(7)), (*late, day(8)))
    assert process_batch(job, (*on_time, day(400)), (*late, day(400))) == [
        (day(0), 1, 4.0, 1)
    ]
    assert rows_of(job.late_ratings.read()) == [(*late, day(8))]


def test_cohorts_use_event_time_not_arrival_order(spark, users):
    job = CohortMembers(spark, None, users)
    assert rows_of(job.read()) == [("users_under_20", 1, 19, "F", "pupil", "")]
    expected = [("scientists_30_40", 1, 30, "F", "Scientist", "")]
    assert process_batch(job, (1, 1, 30, "F", "Scientist", "", 200)) == expected
    assert (
        process_batch(
            job, (2, 1, 18, "F", "pupil", "", 100), (3, 1, 0, "F", "", "", 300)
        )
        == expected
    )
    changes_df = spark.read.parquet(f"{job.folder}/cohort_members/changes")
    assert rows_of(changes_df.filter("is_deleted").select("cohort")) == [
        ("users_under_20",)
    ]


def test_invalid_lines_are_quarantined_unchanged(spark, users, movies):
    # Synthetic invalid lines, mapped to their expected rejection reasons.
    invalid_lines = {
        "": "empty",
        "1\tx\t3\t0": "bad_movie_id",
        "1\t1\tnan\t0": "missing_value",
        "1\t1\t 6\t0": "rating_out_of_range",
        "9\t1\t3\t0": "unknown_user",
    }
    job = RatingIngest(spark, None, users, movies)
    process_batch(job, ("1\t1\t4\t0",), *((line,) for line in invalid_lines))
    assert process_batch(job, ("+1\t01\t4e0\t0\textra",)) == [(1, 1, 4.0, 0)]
    assert rows_of(job.quarantine.read()) == sorted(invalid_lines.items())


def test_incremental_load_recovers_from_partial_failure(spark, tmp_path, users, movies):
    first_df = frame(spark, LOADED_RATING, [(1, 1, 4.0, 0, day(1))])
    second_df = frame(
        spark, LOADED_RATING, [(1, 1, 4.0, 0, day(99)), (2, 1, 1.0, 0, day(95))]
    )
    job = IncrementalAverages(spark, str(tmp_path), users, movies)
    job.apply(1, first_df)
    with outage(tmp_path / "loads" / "averages"), pytest.raises(ConnectionError):
        job.apply(2, second_df)

    restarted_job = IncrementalAverages(spark, str(tmp_path), users, movies)
    for load_id, load_df in [
        (1, first_df),
        (2, second_df),
        (2, second_df),
        (3, second_df),
    ]:
        restarted_job.apply(load_id, load_df)
    assert rows_of(restarted_job.read()) == [(1, "Title", 2.5, 2, day(95))]
    with pytest.raises(ValueError, match="older"):
        restarted_job.apply(0, first_df)
