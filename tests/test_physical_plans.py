"""Tests for the physical plan properties that jobs need to scale."""

import re

import pytest

from reelmill import batch
from reelmill.cli import jobs
from reelmill.operators.cleaning import valid_ratings
from reelmill.plans import reports
from reelmill.sources.landing import Landing
from reelmill.sources.text import restore_export

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "Python|ExistingRDD|CartesianProduct|BroadcastNestedLoopJoin"
)
REPORTS = [name for name, job in jobs().items() if job.__module__ == reports.__name__]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_in_jvm_and_use_equi_joins(
    spark, small_dir, no_broadcasts, explain, name
):
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        explain(jobs()[name](spark, small_dir))
    )


def test_batch_queries_on_text_input_run_entirely_in_jvm(spark, small_dir, explain):
    raw = batch.read_star_schema(spark, restore_export(Landing(spark, small_dir)))
    for query in batch.QUESTIONS:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(explain(query.answer(raw)))
    assert "TakeOrderedAndProject" in explain(batch.TOP_TEN.answer(raw))
    assert explain(valid_ratings(raw.ratings)).count("split(") == 1


def test_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan = explain(reports.movie_average_history(spark, small_dir))
    assert "GreaterThanOrEqual(rating,1.0)" in plan
    assert "LessThanOrEqual(ts,4102444799)" in plan
    assert "load_date" not in plan


@pytest.mark.parametrize(
    "job", [reports.top_movies_per_genre, reports.user_activity_summary]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, explain, job):
    assert re.search(r"row_number\(\), \d+, Partial", explain(job(spark, small_dir)))
