"""Jobs that inspect the batch's intermediate tables and the contents of a table store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import batch, publishing
from reelmill.operators import quality, users
from reelmill.operators.cleaning import (
    clean_genres,
    clean_records,
    clean_star_schema,
    keep_known,
)
from reelmill.operators.frames import union_labelled
from reelmill.operators.ordering import top_k
from reelmill.schemas import STAR_SCHEMA_KEYS
from reelmill.sinks.connector import Connector
from reelmill.sinks.store import Store
from reelmill.sources.landing import Landing
from reelmill.sources.text import restore_export
from reelmill.workspace import make_scratch_path


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows removed and remaining at each cleaning step."""
    raw_star = Landing(spark, data_dir).star
    clean_star = clean_records(raw_star)
    return quality.compute_cleaning_funnel(
        raw_star.ratings, clean_star.users, clean_star.movies
    )


def clean_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid genre rows and deduplicate by movie and genre."""
    return clean_genres(Landing(spark, data_dir).movie_genres)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile and rating count of each user with 50 or more clean ratings."""
    star = clean_records(Landing(spark, data_dir).star)
    return users.get_active_users(
        keep_known(star.ratings, movies=star.movies), star.users
    )


def preview_rows(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return the first `limit` rows of each clean table, ordered by key, as untruncated JSON."""

    def preview_table(name: str, df: DataFrame) -> DataFrame:
        record = F.to_json(F.struct(*df.columns)).alias("record")
        return top_k(df, STAR_SCHEMA_KEYS[name], limit, "position").select(
            "position", record
        )

    tables = clean_star_schema(Landing(spark, data_dir).star)._asdict()
    previews = {name: preview_table(name, df) for name, df in tables.items()}
    return union_labelled(previews, "dataset")


def describe_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the four clean tables and list their columns, keys and row counts from the catalog."""
    store = Store(spark, output_dir)
    batch.store_clean_tables(Landing(spark, data_dir).star, store)
    return store.describe()


def read_back_results(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    connector: Connector | None = None,
) -> DataFrame:
    """Run the batch, publish its tables through a connector, then read back and summarise them.

    The default connector writes ORC files to scratch storage.
    """
    store = Store(spark, output_dir)
    connector = connector or Connector(
        "orc", {"path": make_scratch_path(spark, "copy") + "/{table}"}
    )
    batch.run_batch(restore_export(Landing(spark, data_dir)), store)
    publishing.publish(store, connector)

    summaries = {}
    for query in batch.QUESTIONS:
        key_col = F.col(query.table.key[0]).cast("bigint")
        summaries[query.table.name] = connector.read(spark, query.table).agg(
            F.count("*").alias("row_count"),
            F.min(key_col).alias("first_key"),
            F.max(key_col).alias("last_key"),
        )
    return union_labelled(summaries, "result_table")
