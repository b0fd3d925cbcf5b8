"""Table maintenance jobs: upserts, incremental loads, validation and wide-column cells."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import batch
from reelmill.operators import cells
from reelmill.operators.cleaning import clean_movies, clean_users, valid_ratings
from reelmill.operators.frames import union_labelled
from reelmill.operators.movies import find_stale_statistics, compute_rating_statistics
from reelmill.operators.users import COHORTS, Cohort, apply_updates, get_latest_updates
from reelmill.schemas import USER
from reelmill.session import run_concurrently
from reelmill.sinks import results
from reelmill.sinks.monthly import MonthlyPartitionedTable
from reelmill.sinks.store import WRITTEN_BY_COL, Store
from reelmill.sources.landing import Landing
from reelmill.streaming.loads import IncrementalAverages, iter_quarterly_loads
from reelmill.workspace import materialize, make_scratch_path


def conform_to_sink_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the clean profiles with 32-bit ids and ages, and quarantine rows that overflow."""
    store = Store(spark, output_dir)
    spec = results.NARROW_USER_PROFILES
    users = materialize(clean_users(Landing(spark, data_dir).user_profiles), "users")
    stored = store.upsert(spec, users.filter(spec.fits()))
    overflow = store.save(f"{spec.name}_overflow", users.filter(~spec.fits()), spec.key)
    users_by_status = {
        "stored": stored.withColumn("source_id", F.col("user_id").cast("bigint")),
        "overflow": overflow.withColumnRenamed("user_id", "source_id").drop("age"),
    }
    return union_labelled(users_by_status, "status").select(
        "source_id", "status", *USER
    )


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest profile updates and label each user as kept, replaced or inserted.

    A new table is first seeded with the clean profiles.
    """
    landing = Landing(spark, data_dir)
    table = Store(spark, output_dir).table(results.USER_PROFILES)
    if table.version == 0:
        table.upsert(clean_users(landing.user_profiles))
    existing_users = table.read().select("user_id", F.lit(True).alias("existed"))
    table.upsert(get_latest_updates(landing.user_updates))

    outcome = (
        F.when(F.col(WRITTEN_BY_COL) < table.version, "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    merged = table.read(with_origin=True).join(existing_users, "user_id", "left")
    return merged.select(*USER, outcome.alias("outcome"))


def cohort_rerun_stale_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored cohorts after profile updates, and flag users who no longer qualify.

    Upserts never delete, so rows for former members remain and are marked `stale`.
    """
    landing = Landing(spark, data_dir)
    store = Store(spark, output_dir)
    original_users = materialize(clean_users(landing.user_profiles), "users")
    updated_users = materialize(
        apply_updates(original_users, landing.user_updates), "users"
    )

    def refresh_cohort(cohort: Cohort) -> tuple[str, DataFrame]:
        table = store.table(results.cohort_table(cohort))
        table.upsert(cohort.members(original_users))
        table.upsert(cohort.members(updated_users))
        is_stale = F.col(WRITTEN_BY_COL) < table.version
        return cohort.name, table.read(with_origin=True).select(
            *USER, is_stale.alias("stale")
        )

    return union_labelled(
        dict(run_concurrently(spark, refresh_cohort, COHORTS)), "cohort"
    )


def verify_stored_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stored_before: date = date(2023, 12, 1),
) -> DataFrame:
    """Store movie averages as of a cutoff date, then report those now missing or stale."""
    ratings = Landing(spark, data_dir).ratings
    snapshot_stats = compute_rating_statistics(
        valid_ratings(ratings.filter(F.col("load_date") < stored_before))
    )
    stored_stats = Store(spark, output_dir).upsert(
        results.MOVIE_STATISTICS, snapshot_stats
    )
    current_stats = results.MOVIE_STATISTICS.conform(
        compute_rating_statistics(valid_ratings(ratings))
    )
    return find_stale_statistics(stored_stats, current_stats)


def preview_stored_columns(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each active user's favourite genre and preview the first ten stored rows."""
    table = Store(spark, output_dir).table(results.FAVOURITE_GENRES)
    table.upsert(batch.FAVOURITES.answer(Landing(spark, data_dir).star))
    return table.preview(["user_id", "total_ratings", "favourite_genre", "genre_count"])


def incremental_movie_averages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update stored movie averages one quarterly load at a time, without recomputing history.

    The last load is reapplied to simulate a scheduler retry, which is a no-op.
    """
    landing = Landing(spark, data_dir)
    users = materialize(clean_users(landing.user_profiles).select("user_id"), "users")
    movies = materialize(clean_movies(landing.movies), "movies")
    averages = IncrementalAverages(spark, output_dir, users, movies)
    loads = list(iter_quarterly_loads(landing.ratings))
    for load_id, ratings in loads + loads[-1:]:
        averages.apply(load_id, ratings)
    return averages.read()


def backfill_monthly_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stored_before: date = date(2023, 7, 1),
) -> DataFrame:
    """Store initial ratings by month, backfill later loads, and count rows added per partition."""
    ratings = Landing(spark, data_dir).ratings
    location = output_dir or make_scratch_path(spark, "store")
    table = MonthlyPartitionedTable(spark, f"{location}/ratings_by_month")
    is_before_cutoff = F.col("load_date") < stored_before

    def merge_and_count(df: DataFrame, count_col: str) -> DataFrame:
        table.merge(df)
        return materialize(
            table.read().groupBy("month").count().toDF("month", count_col), "months"
        )

    counts_before = merge_and_count(ratings.filter(is_before_cutoff), "rows_before")
    counts_after = merge_and_count(ratings.filter(~is_before_cutoff), "rows_after")
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    monthly_counts = counts_after.join(counts_before, "month", "left").fillna(0)
    return monthly_counts.select("month", "rows_before", rows_added, "rows_after")


def apply_cell_puts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the latest value of each cell in the wide-column put log."""
    latest_cells = cells.current_cells(Landing(spark, data_dir).cell_puts)
    return Store(spark, output_dir).save(
        "current_cells", latest_cells, ["cell_table", *cells.CELL_KEY]
    )


def scan_cells_limit(
    spark: SparkSession, data_dir: str, *, row_limit: int = 5
) -> DataFrame:
    """Return the latest cells for the first `row_limit` row keys of each wide-column table."""
    return cells.scan_cells(Landing(spark, data_dir).cell_puts, row_limit)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot wide-column profile cells into typed rows, flagging non-integer ages."""
    puts = Landing(spark, data_dir).cell_puts.filter(F.col("cell_table") == "profiles")
    profile_schema = {name: dtype for name, dtype in USER.items() if name != "user_id"}
    return cells.from_cells(cells.current_cells(puts), profile_schema)
