"""SQL access to the clean star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.schemas import StarSchema
from reelmill.session import repartition_if_large


def register_views(star: StarSchema) -> None:
    """Register temp views `clean_ratings`, `clean_movies`, `clean_users` and `clean_movie_genres`.

    A fifth view, `genre_ratings`, has one row per rating and `genre` of its movie. Prefer it to
    joining ratings and genres in SQL: it avoids skew from heavily rated movies and can be
    grouped by user in bounded memory.
    """
    for name, df in star._asdict().items():
        df.createOrReplaceTempView(f"clean_{name}")
    genres_df = star.movie_genres.groupBy("movie_id").agg(
        F.collect_list("genre").alias("genres")
    )
    joined_df = repartition_if_large(
        lookup_join(star.ratings, genres_df, "movie_id"), "user_id"
    )
    exploded_df = joined_df.withColumn("genre", F.explode("genres")).drop("genres")
    exploded_df.createOrReplaceTempView("genre_ratings")


def run_sql(
    star: StarSchema, query: str, parameters: Mapping | None = None
) -> DataFrame:
    """Run a Spark SQL query on the views, binding `parameters` to markers such as `:genre`."""
    register_views(star)
    return star.ratings.sparkSession.sql(query, args=dict(parameters or {}))
