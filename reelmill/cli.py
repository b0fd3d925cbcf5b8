"""Command-line interface. See `python -m reelmill --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from reelmill import batch, publishing, removal
from reelmill.operators.cleaning import clean_star_schema
from reelmill.plans import (
    affinity,
    answers,
    estimates,
    ingest,
    inspection,
    learning,
    quality,
    reports,
    storage,
    streams,
)
from reelmill.schemas import MOVIE_LINE
from reelmill.session import get_spark_session
from reelmill.sinks.connector import Connector
from reelmill.sinks.store import Store
from reelmill.sources.landing import Landing
from reelmill.sources.text import TextExport
from reelmill.views import run_sql

PLAN_MODULES = (
    answers,
    ingest,
    quality,
    inspection,
    storage,
    reports,
    estimates,
    affinity,
    learning,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs (the public functions of the plan modules), keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_export(args: argparse.Namespace) -> TextExport:
    paths = (f"{args.input}/{name}" for name in (args.ratings, args.movies, args.users))
    return TextExport(*paths, movie_encoding=args.movie_encoding)


def _build_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.output, args.namespace)


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the five standard queries on text files and store the results."""
    run_fn = batch.resume_batch if args.resume else batch.run_batch
    options = {"keep_clean": args.keep_clean} | ({"run": args.run} if args.run else {})
    overrides = {
        name: getattr(args, name) for name in asdict(batch.Thresholds()) if name in args
    }
    if overrides:
        options["thresholds"] = batch.Thresholds(**overrides)
    print(
        run_fn(_build_export(args), _build_store(spark, args), **options)
        or "The run is already complete."
    )


def _remove(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete users from the stored clean tables and update the five result tables."""
    users_found = removal.remove_users(
        _build_store(spark, args), spark.read.parquet(args.ids)
    )
    print("The users are removed." if users_found else "None of the users was stored.")


def _describe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Set up the five result tables if they are missing, and list their columns and sizes."""
    store = _build_store(spark, args)
    batch.set_up_result_tables(store)
    return store.describe()


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print the first rows of a result table in key order."""
    table = batch.set_up_result_tables(_build_store(spark, args))[args.table]
    return table.preview(args.columns or list(table.spec.columns), args.limit)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the five result tables to an external database and verify the writes."""
    options = dict(option.split("=", 1) for option in args.option)
    connector = Connector(args.format, options, upserts=args.upserts)
    publishing.publish(_build_store(spark, args), connector, as_cells=args.cells)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query on clean_ratings, clean_movies, clean_users and clean_movie_genres."""
    raw = (
        Landing(spark, args.data).star
        if args.data
        else batch.read_star_schema(spark, _build_export(args))
    )
    return run_sql(clean_star_schema(raw), args.text)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates its tables as files arrive in a directory."""
    job = streams.STREAM_JOBS[args.job](Landing(spark, args.data), args.output)
    query = job.start(
        args.inbox, interval=args.interval, files_per_batch=args.files_per_batch
    )
    query.awaitTermination()
    return job.read()


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in job on a directory of landing tables."""
    job = jobs()[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.data, output_dir=args.output)
    result_df = job(spark, args.data)
    return (
        Store(spark, args.output).save(args.job, result_df)
        if args.output
        else result_df
    )


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    for name in ("ratings", "movies", "users"):
        parser.add_argument(
            f"--{name}", default=name, help="file, folder or pattern in --input"
        )
    parser.add_argument("--movie-encoding", default=MOVIE_LINE.encoding)


def _add_command(
    subparsers, action: Callable, *, store: bool = False, rows: int = 0
) -> argparse.ArgumentParser:
    name = action.__name__.lstrip("_")
    parser = subparsers.add_parser(
        name, help=action.__doc__, description=action.__doc__
    )
    parser.set_defaults(action=action)
    if store:
        parser.add_argument(
            "--output", required=True, help="location of the result tables"
        )
        parser.add_argument("--namespace", help="their database in the Spark catalog")
    if rows:
        parser.add_argument("--limit", type=int, default=rows, help="rows to print")
    return parser


def _add_batch_commands(subparsers) -> None:
    parser = _add_command(subparsers, _batch, store=True)
    parser.add_argument("--input", required=True, help="folder of the text export")
    _add_export_options(parser)
    run_group = parser.add_mutually_exclusive_group()
    run_group.add_argument(
        "--resume", action="store_true", help="finish an interrupted run"
    )
    run_group.add_argument(
        "--run", type=int, help="a number that makes the run safe to repeat"
    )
    parser.add_argument(
        "--keep-clean", action="store_true", help="store the clean tables too"
    )
    for name, default in asdict(batch.Thresholds()).items():
        flag = f"--{name.replace('_', '-')}"
        help_text = f"default: {default}"
        parser.add_argument(
            flag, type=type(default), default=argparse.SUPPRESS, help=help_text
        )

    parser = _add_command(subparsers, _remove, store=True)
    parser.add_argument(
        "--ids", required=True, help="Parquet table with a column user_id"
    )

    _add_command(subparsers, _describe, store=True, rows=100)

    parser = _add_command(subparsers, _show, store=True, rows=10)
    parser.add_argument(
        "table", choices=[query.table.name for query in batch.QUESTIONS]
    )
    parser.add_argument("--columns", nargs="+")

    parser = _add_command(subparsers, _publish, store=True)
    parser.add_argument("--format", required=True, help="name of the Spark data source")
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="may contain {table}",
    )
    parser.add_argument(
        "--upserts", action="store_true", help="the target replaces rows by key"
    )
    parser.add_argument(
        "--cells", action="store_true", help="send the two cell tables instead"
    )


def _add_job_commands(subparsers) -> None:
    subparsers.add_parser("jobs", help="List the ready-made jobs.")

    parser = _add_command(subparsers, _run, rows=20)
    parser.add_argument(
        "job", choices=list(jobs()), metavar="job", help="see `reelmill jobs`"
    )
    parser.add_argument("--data", required=True, help="folder of landing tables")
    parser.add_argument("--output", help="where to keep the job's tables")

    parser = _add_command(subparsers, _sql, rows=20)
    parser.add_argument("text")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of landing tables")
    source_group.add_argument("--input", help="folder of the text export")
    _add_export_options(parser)

    parser = _add_command(subparsers, _stream, rows=20)
    parser.add_argument("job", choices=list(streams.STREAM_JOBS))
    parser.add_argument("--data", required=True, help="folder of landing tables")
    parser.add_argument("--inbox", required=True, help="folder in which files arrive")
    parser.add_argument(
        "--output", required=True, help="location of tables and checkpoint"
    )
    parser.add_argument(
        "--interval", help='such as "5 minutes"; default: catch up, then stop'
    )
    parser.add_argument("--files-per-batch", type=int)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Movie-rating analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_batch_commands(subparsers)
    _add_job_commands(subparsers)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    result_df = args.action(get_spark_session(f"reelmill {args.command}"), args)
    if result_df is not None:
        result_df.show(args.limit, truncate=False)
