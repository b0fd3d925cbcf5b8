"""User segmentation with k-means on the genre distribution of each active user's ratings."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.vectors import distance, mean_vector
from reelmill.operators.frames import empty
from reelmill.schemas import ACTIVE_USER_MIN_RATINGS
from reelmill.session import run_concurrently
from reelmill.workspace import materialize

_MEMBERS_SCHEMA = {
    "user_id": "bigint",
    "total_ratings": "bigint",
    "segment": "int",
    "distance": "double",
}
_PROFILES_SCHEMA = {
    "segment": "int",
    "size": "bigint",
    "genres": "array<string>",
    "mean": "array<double>",
}


class Segments(NamedTuple):
    """Each user's segment and distance to its centroid, and each segment's size and centroid."""

    members: DataFrame
    profiles: DataFrame


def fit_user_segments(
    counts: DataFrame,
    k: int = 8,
    min_ratings: int = ACTIVE_USER_MIN_RATINGS,
    num_runs: int = 3,
) -> Segments:
    """Cluster active users with at least one rated genre into `k` segments from `genre_counts`.

    k-means converges to a local optimum, so the lowest-cost model from `num_runs` runs is used.
    """
    spark = counts.sparkSession
    preferences = materialize(
        _build_active_user_preferences(counts, min_ratings), "tastes"
    )
    genre_rows = (
        preferences.select(F.explode(F.map_keys("counts"))).distinct().collect()
    )
    genres = sorted(genre for (genre,) in genre_rows)
    if not genres:
        return Segments(empty(spark, _MEMBERS_SCHEMA), empty(spark, _PROFILES_SCHEMA))

    shares = (
        F.zeroifnull(F.col("counts")[genre]) / F.col("counted") for genre in genres
    )
    features = materialize(
        preferences.select("user_id", "total_ratings", F.array(*shares).alias("mix")),
        "points",
    ).withColumn("features", array_to_vector("mix"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, maxIter=40, tol=1e-3, predictionCol="segment"
        ).fit(features)

    models = run_concurrently(spark, fit_kmeans, range(num_runs))
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )

    profiles = assignments.groupBy("segment").agg(
        F.count("*").alias("size"),
        F.lit(genres).alias("genres"),
        mean_vector(F.col("mix"), len(genres)).alias("mean"),
    )
    profiles = materialize(profiles, "segments")
    members = assignments.join(F.broadcast(profiles), "segment").withColumn(
        "distance", distance(F.col("mix"), F.col("mean"), len(genres))
    )
    return Segments(members.select(*_MEMBERS_SCHEMA), profiles)


def _build_active_user_preferences(counts: DataFrame, min_ratings: int) -> DataFrame:
    has_genre = F.isnotnull("genre")
    entries = F.collect_list(F.when(has_genre, F.struct("genre", "genre_count")))
    per_user = counts.groupBy("user_id").agg(
        F.sum("first_count").alias("total_ratings"),
        F.sum(F.when(has_genre, F.col("genre_count"))).alias("counted"),
        F.map_from_entries(entries).alias("counts"),
    )
    return per_user.filter(
        (F.col("total_ratings") >= min_ratings) & F.isnotnull("counted")
    )
