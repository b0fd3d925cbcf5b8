"""Jobs that build the five standard result tables from text files, individually or as a batch.

The landing zone archives the text export as tables of raw lines, so these jobs first restore it to
files. To run on existing files, call `reelmill.batch` directly.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import batch, publishing, removal
from reelmill.operators.cells import CELL_KEY
from reelmill.operators.cleaning import clean_users
from reelmill.operators.frames import union_labelled
from reelmill.operators.parsing import parse
from reelmill.operators.users import SCIENTISTS, UNDER_20, Cohort
from reelmill.schemas import USER_LINE, StarSchema
from reelmill.sinks import results
from reelmill.sinks.store import WRITTEN_BY_COL, Store
from reelmill.sources.landing import Landing
from reelmill.sources.text import TextExport, read_lines, restore_export, restore_files

log = logging.getLogger(__name__)

WIDER_THRESHOLDS = batch.Thresholds(decimals=2, chart_length=25, min_ratings=20)


def _parse_export(spark: SparkSession, data_dir: str) -> StarSchema:
    return batch.read_star_schema(spark, restore_export(Landing(spark, data_dir)))


def _store_result(
    question: batch.QuerySpec,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    result_df = question.answer(_parse_export(spark, data_dir))
    return Store(spark, output_dir).upsert(question.table, result_df)


def _store_cells(
    layout: publishing.CellLayout,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    result_df = layout.question.answer(_parse_export(spark, data_dir))
    return Store(spark, output_dir).upsert(layout.table, layout.cells(result_df))


def _iter_exports(landing: Landing, *delivery_filters: str) -> Iterator[TextExport]:
    """Yield one export per `delivery` filter, with matching ratings and all movies and users."""
    movies = restore_files(landing.movie_lines)
    users = restore_files(landing.user_lines)
    for condition in delivery_filters:
        ratings = restore_files(landing.rating_lines.filter(condition))
        yield TextExport(
            ratings, movies, users, origin=f"{landing.folder} where {condition}"
        )


def _store_cohort(
    cohort: Cohort, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    lines_df = read_lines(spark, restore_files(Landing(spark, data_dir).user_lines))
    members_df = cohort.members(clean_users(parse(lines_df, USER_LINE)))
    stored_df = Store(spark, output_dir).upsert(
        results.cohort_table(cohort), members_df
    )
    log.info("%s holds %d users", cohort.name, stored_df.count())
    return stored_df


def _union_result_tables(store: Store) -> DataFrame:
    """Union the five result tables, with the table name in `result_table` and key in `row_id`."""
    keyed_dfs = {
        name: table.read(with_origin=True).select(
            F.col(table.spec.key[0]).cast("bigint").alias("row_id"), "*"
        )
        for name, table in batch.set_up_result_tables(store).items()
    }
    df = union_labelled(keyed_dfs, "result_table")
    return df.select(
        *df.drop("rank", "user_id", WRITTEN_BY_COL).columns, WRITTEN_BY_COL
    )


def _count_stored_rows(store: Store, count_col: str) -> DataFrame:
    tables = batch.set_up_result_tables(store)
    counts = {
        name: table.read().agg(F.count("*").alias(count_col))
        for name, table in tables.items()
    }
    return union_labelled(counts, "result_table")


def average_movie_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the average rating and rating count for each rated movie."""
    return _store_result(batch.AVERAGES, spark, data_dir, output_dir)


def top_ten_movies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the ten movies with the highest average rating, keyed by rank."""
    return _store_result(batch.TOP_TEN, spark, data_dir, output_dir)


def user_favourite_genres(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the profile and most frequently rated genre of each user with 50 or more ratings."""
    return _store_result(batch.FAVOURITES, spark, data_dir, output_dir)


def users_under_20(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the profiles of all users younger than 20."""
    return _store_cohort(UNDER_20, spark, data_dir, output_dir)


def scientists_30_40(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the profiles of all scientists aged 30 to 40."""
    return _store_cohort(SCIENTISTS, spark, data_dir, output_dir)


def export_top_movie_cells(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the top ten movies as wide-column cells with row keys `rank_1` to `rank_10`."""
    return _store_cells(publishing.TOP_MOVIE_CELLS, spark, data_dir, output_dir)


def export_favourite_genre_cells(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each active user's favourite genre as wide-column cells with row key `user_<id>`."""
    return _store_cells(publishing.FAVOURITE_GENRE_CELLS, spark, data_dir, output_dir)


def full_batch_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the full batch and return all rows read back from the five result tables."""
    store = Store(spark, output_dir)
    batch.run_batch(restore_export(Landing(spark, data_dir)), store)
    return _union_result_tables(store).drop(WRITTEN_BY_COL)


def full_batch_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    last_early_delivery: int = 12,
) -> DataFrame:
    """Run the batch on the early deliveries, then the later ones, upserting into the same tables.

    `written_by` shows which rows the second run overwrote and which it left untouched. The run
    numbers are fixed at 1 and 2, so the job is idempotent.
    """
    landing = Landing(spark, data_dir)
    store = Store(spark, output_dir)
    filters = (
        f"delivery <= {last_early_delivery:d}",
        f"delivery > {last_early_delivery:d}",
    )
    for run, export in enumerate(_iter_exports(landing, *filters), start=1):
        batch.run_batch(export, store, run=run)
    return _union_result_tables(store)


def full_batch_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stop_after: int = 2,
) -> DataFrame:
    """Test recovery by stopping the batch between tables, resuming it, and counting stored rows."""
    export = restore_export(Landing(spark, data_dir))
    store = Store(spark, output_dir)
    batch.run_batch(export, store, batch.QUESTIONS[:stop_after], run=1, one_by_one=True)
    partial_counts_df = _count_stored_rows(store, "rows_at_stop")

    reopened_store = Store(spark, store.location)
    batch.resume_batch(export, reopened_store, one_by_one=True)
    return partial_counts_df.join(
        _count_stored_rows(reopened_store, "rows_at_end"), "result_table"
    )


def publish_answer_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cell_dir: str | None = None,
    later_thresholds: batch.Thresholds = WIDER_THRESHOLDS,
    last_early_delivery: int = 12,
) -> DataFrame:
    """Run the batch twice, syncing the results to a separate wide-column store after each run.

    The first run reads the early deliveries; the second reads all deliveries and applies
    `later_thresholds`. Returns every stored cell, with its value after the first run in
    `earlier_value`. `cell_dir` defaults to `<output_dir>/cells`.
    """
    store = Store(spark, output_dir)
    cell_store = Store(spark, cell_dir or f"{store.location}/cells")
    exports = _iter_exports(
        Landing(spark, data_dir), f"delivery <= {last_early_delivery:d}", "true"
    )

    def run_and_publish(run: int, thresholds: batch.Thresholds) -> DataFrame:
        batch.run_batch(next(exports), store, thresholds=thresholds, run=run)
        return union_labelled(publishing.publish_cells(store, cell_store), "cell_table")

    first_run_df = run_and_publish(1, batch.Thresholds()).withColumnRenamed(
        "cell_value", "earlier_value"
    )
    return run_and_publish(2, later_thresholds).join(
        first_run_df, ["cell_table", *CELL_KEY], "left"
    )


def remove_users(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    below_age: int = 16,
) -> DataFrame:
    """Run the batch, remove users under `below_age` from its tables, and report row outcomes."""
    store = Store(spark, output_dir)
    join_keys = ["result_table", "row_id"]
    batch.run_batch(
        restore_export(Landing(spark, data_dir)), store, run=1, keep_clean=True
    )

    def read_snapshot(alias: str) -> DataFrame:
        return (
            _union_result_tables(store)
            .drop(WRITTEN_BY_COL)
            .select(*join_keys, F.struct("*").alias(alias))
        )

    before_df = read_snapshot("before")
    removal.remove_users(
        store, store.find("clean_users").read().filter(F.col("age") < below_age)
    )
    outcome = (
        F.when(F.isnull("after"), "deleted")
        .when(F.col("after") == F.col("before"), "kept")
        .otherwise("changed")
    )
    return before_df.join(read_snapshot("after"), join_keys, "left").select(
        *join_keys,
        outcome.alias("outcome"),
        "after.movie_id",
        "after.avg_rating",
        "after.rating_count",
    )
