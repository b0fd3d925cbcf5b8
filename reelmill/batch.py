"""Main batch job: reads three text inputs and writes five keyed result tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.stars import MEAN_DECIMALS
from reelmill.operators.cleaning import clean_records, keep_known
from reelmill.operators.frames import count_rows
from reelmill.operators.genres import favourite_genres, genre_counts
from reelmill.operators.joins import fits_broadcast
from reelmill.operators.movies import get_top_movies, movie_averages
from reelmill.operators.parsing import parse, parse_genres
from reelmill.operators.users import SCIENTISTS, UNDER_20
from reelmill.schemas import (
    ACTIVE_USER_MIN_RATINGS,
    MOVIE_LINE,
    RATING_LINE,
    STAR_SCHEMA_KEYS,
    USER_LINE,
    StarSchema,
)
from reelmill.session import run_concurrently
from reelmill.sinks import results
from reelmill.sinks.runs import RunRecords
from reelmill.sinks.spec import TableSpec
from reelmill.sinks.store import Store, StoredTable
from reelmill.sources.text import TextExport, read_lines
from reelmill.views import register_views
from reelmill.workspace import materialize, release

log = logging.getLogger(__name__)

RETIRED_TABLES = ("test_users",)
"""Obsolete tables left by connection tests, dropped during store setup."""


@dataclass(frozen=True)
class Thresholds:
    """Parameters of the five standard queries. Changing them does not affect table names."""

    decimals: int = MEAN_DECIMALS
    chart_length: int = 10
    min_ratings: int = ACTIVE_USER_MIN_RATINGS
    young_below: int = UNDER_20.max_age + 1
    occupation: str = SCIENTISTS.occupation
    occupation_min_age: int = SCIENTISTS.min_age
    occupation_max_age: int = SCIENTISTS.max_age


@dataclass(frozen=True)
class QuerySpec:
    """A query and its target table. A base query (`basis`) shared by several is computed once.

    The base query excludes ratings of unknown movies and, if `joins_users`, from unknown users.
    """

    table: TableSpec
    basis: Callable[[StarSchema, Thresholds], DataFrame]
    pick: Callable[[DataFrame, Thresholds], DataFrame] = lambda df, thresholds: df
    joins_users: bool = True

    def answer(
        self, raw: StarSchema, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Compute this query on its own from raw tables, applying only the cleaning it needs."""
        star = clean_records(raw)
        if not self.joins_users:
            star = star._replace(ratings=keep_known(star.ratings, users=star.users))
        return self.pick(self.basis(star, thresholds), thresholds)


@dataclass(frozen=True)
class BatchReport:
    """Input, cleaned and output row counts of a run. `written_rows` is verified by reading back."""

    run: int
    raw_lines: dict[str, int]
    clean_rows: dict[str, int]
    written_rows: dict[str, int]


def _averages(star: StarSchema, thresholds: Thresholds) -> DataFrame:
    return movie_averages(star.ratings, star.movies, thresholds.decimals)


def _select_top_movies(averages: DataFrame, thresholds: Thresholds) -> DataFrame:
    return get_top_movies(averages, thresholds.chart_length)


def _favourites(star: StarSchema, thresholds: Thresholds) -> DataFrame:
    counts = genre_counts(star.ratings, star.movie_genres, star.movies)
    return favourite_genres(counts, thresholds.min_ratings).join(star.users, "user_id")


def _users(star: StarSchema, thresholds: Thresholds) -> DataFrame:
    return star.users


def _filter_young_users(users: DataFrame, thresholds: Thresholds) -> DataFrame:
    return replace(UNDER_20, max_age=thresholds.young_below - 1).members(users)


def _filter_users_by_occupation(users: DataFrame, thresholds: Thresholds) -> DataFrame:
    age_range = {
        "min_age": thresholds.occupation_min_age,
        "max_age": thresholds.occupation_max_age,
    }
    return replace(SCIENTISTS, occupation=thresholds.occupation, **age_range).members(
        users
    )


AVERAGES = QuerySpec(results.AVERAGE_MOVIE_RATINGS, _averages, joins_users=False)
TOP_TEN = QuerySpec(
    results.TOP_TEN_MOVIES, _averages, _select_top_movies, joins_users=False
)
FAVOURITES = QuerySpec(results.USER_FAVOURITE_GENRES, _favourites)
YOUNG_USERS = QuerySpec(results.USERS_UNDER_20, _users, _filter_young_users)
SCIENTIST_USERS = QuerySpec(
    results.SCIENTISTS_30_40, _users, _filter_users_by_occupation
)
QUESTIONS = (AVERAGES, TOP_TEN, FAVOURITES, YOUNG_USERS, SCIENTIST_USERS)

_PersistFn = Callable[[DataFrame, str], DataFrame]
"""Writes a star schema table under the given name and returns a DataFrame that reads it back."""


def raw_lines(spark: SparkSession, export: TextExport) -> StarSchema:
    """Read the raw input lines for each of the four tables."""
    movies = read_lines(spark, export.movies)
    return StarSchema(
        read_lines(spark, export.ratings),
        movies,
        read_lines(spark, export.users),
        movies,
    )


def read_star_schema(spark: SparkSession, export: TextExport) -> StarSchema:
    """Parse the export into four typed, uncleaned tables, dropping malformed lines."""
    return _parse_tables(raw_lines(spark, export), export)


def _parse_tables(lines: StarSchema, export: TextExport) -> StarSchema:
    movie_format = replace(MOVIE_LINE, encoding=export.movie_encoding)
    return StarSchema(
        ratings=parse(lines.ratings, RATING_LINE),
        movies=parse(lines.movies, movie_format),
        users=parse(lines.users, USER_LINE),
        movie_genres=parse_genres(lines.movie_genres, movie_format),
    )


def _clean_and_persist(raw: StarSchema, persist_fn: _PersistFn) -> StarSchema:
    """Clean like `clean_star_schema` and persist for reuse, scanning the raw ratings only once.

    Dimensions are persisted first so that the stored ratings always have referential integrity.
    """
    star = clean_records(raw)
    movies, users, genres = run_concurrently(
        raw.ratings.sparkSession,
        lambda name: persist_fn(getattr(star, name), name),
        ["movies", "users", "movie_genres"],
    )
    # A salted join makes an extra pass over the fact table, so materialize it in that case.
    can_broadcast = fits_broadcast(users) and fits_broadcast(movies)
    valid_ratings = (
        star.ratings if can_broadcast else materialize(star.ratings, "valid-ratings")
    )
    ratings = persist_fn(
        keep_known(valid_ratings, users=users, movies=movies), "ratings"
    )
    release(valid_ratings)
    return StarSchema(ratings, movies, users, genres)


def _make_persist_fn(store: Store) -> _PersistFn:
    return lambda df, name: store.save(f"clean_{name}", df, STAR_SCHEMA_KEYS[name])


def store_clean_tables(raw: StarSchema, store: Store) -> StarSchema:
    """Clean the four tables and save each as `clean_<name>`, e.g. `clean_ratings`."""
    return _clean_and_persist(raw, _make_persist_fn(store))


def set_up_result_tables(store: Store) -> dict[str, StoredTable]:
    """Create any missing result tables and drop retired ones. Idempotent."""
    for name in RETIRED_TABLES:
        store.drop(name)
    tables = run_concurrently(
        store.spark, store.table, [query.table for query in QUESTIONS]
    )
    return {table.spec.name: table for table in tables}


def run_batch(
    export: TextExport,
    store: Store,
    questions: Sequence[QuerySpec] = QUESTIONS,
    *,
    thresholds: Thresholds = Thresholds(),
    run: int | None = None,
    one_by_one: bool = False,
    keep_clean: bool = False,
) -> BatchReport | None:
    """Run the queries on `export`, upsert the results and verify the writes.

    A run records its inputs before processing. Omitting `run` starts a new run. Passing a run ID
    makes the call idempotent: it writes only the tables not yet written by this run or a later
    one, returns None if there are none, and rejects inputs that differ from the recorded ones.

    Tables are written concurrently, or sequentially in query order if `one_by_one` is set. The
    cleaned tables are registered as SQL views in this session (see `views`), and are also saved to
    the store if `keep_clean` is set.
    """
    spark = store.spark
    tables = set_up_result_tables(store)
    run = _get_last_run_id(store, tables) + 1 if run is None else run
    pending = [query for query in questions if tables[query.table.name].version < run]
    if not pending:
        return None
    run_inputs = {
        "export": export.origin or asdict(export),
        "thresholds": asdict(thresholds),
    }
    RunRecords(store).begin(run, run_inputs)

    lines = _CountedInputs(raw_lines(spark, export))
    persist_fn = _make_persist_fn(store) if keep_clean else materialize
    star = _clean_and_persist(_parse_tables(lines.observed, export), persist_fn)
    register_views(star)
    outputs = answers_from(star, pending, thresholds)

    def write(name: str) -> tuple[str, int]:
        tables[name].upsert(outputs[name], version=run)
        return name, tables[name].confirm(outputs[name])

    written = dict(
        map(write, outputs) if one_by_one else run_concurrently(spark, write, outputs)
    )
    clean_counts = count_rows(star._asdict())
    report = BatchReport(run, lines.counts(clean_counts), clean_counts, written)
    log.info("%s", report)
    return report


def resume_batch(export: TextExport, store: Store, **options) -> BatchReport | None:
    """Resume the most recently started run, or return None if it already completed.

    `export` must match the run's original export. `options` are passed to `run_batch`; thresholds
    default to those recorded for the run and must match them if given.
    """
    options = {"thresholds": get_last_thresholds(store)} | options
    return run_batch(export, store, run=max(RunRecords(store).last(), 1), **options)


def get_last_thresholds(store: Store) -> Thresholds:
    """Return the thresholds of the most recently started run, or the defaults if there is none."""
    records = RunRecords(store)
    return Thresholds(**(records.inputs(records.last()) or {}).get("thresholds", {}))


def _get_last_run_id(store: Store, tables: dict[str, StoredTable]) -> int:
    return max(RunRecords(store).last(), *(table.version for table in tables.values()))


class _CountedInputs:
    """Attaches observations to the three inputs to count their lines as they are read."""

    def __init__(self, lines: StarSchema):
        self._lines = lines._asdict()
        self._seen = {name: Observation() for name in ("ratings", "movies", "users")}
        line_count = F.count("*").alias("lines")
        self.observed = lines._replace(
            **{
                name: self._lines[name].observe(obs, line_count)
                for name, obs in self._seen.items()
            }
        )

    def counts(self, clean_rows: dict[str, int]) -> dict[str, int]:
        """Return the line count of each input.

        Spark loses the observed metrics of a plan that turns out empty, so inputs with no clean
        rows are recounted.
        """
        return {
            name: obs.get["lines"] if clean_rows[name] else self._lines[name].count()
            for name, obs in self._seen.items()
        }


def answers_from(
    star: StarSchema, questions: Sequence[QuerySpec], thresholds: Thresholds
) -> dict[str, DataFrame]:
    """Return the query results by table name, computed from the persisted clean tables.

    The expensive base queries are materialized before the first write, to minimize the window in
    which the result tables hold data from different runs.
    """

    def materialize_base(base_query: Callable) -> tuple[Callable, DataFrame]:
        return base_query, materialize(base_query(star, thresholds), "answer")

    base_dfs = {_users: star.users}
    missing = {query.basis for query in questions} - base_dfs.keys()
    base_dfs.update(
        run_concurrently(star.ratings.sparkSession, materialize_base, missing)
    )
    return {
        query.table.name: query.pick(base_dfs[query.basis], thresholds)
        for query in questions
    }
