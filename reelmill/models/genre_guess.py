"""Predict a movie's genre from the other movies that its raters have rated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.schemas import UNKNOWN_GENRE
from reelmill.workspace import materialize

_SMOOTHING = 3
"""Pseudocount of unlabeled movies added per user to shrink their genre preferences."""


def genre_labels(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the `(movie_id, genre)` labels of the given movies, excluding the unknown genre."""
    known_genres = genres.filter(F.col("genre") != UNKNOWN_GENRE).select(
        "movie_id", "genre"
    )
    return known_genres.join(movies, "movie_id", "left_semi")


def most_common_genre(labels: DataFrame) -> str | None:
    """Return the most frequent genre, or None if there are no labels."""
    top_row = labels.groupBy("genre").count().orderBy(F.desc("count"), "genre").first()
    return top_row and top_row["genre"]


def predict_genres(
    interactions: DataFrame, labels: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add `predicted_genre` to `targets`, given distinct user-movie pairs and known labels.

    Labels are propagated from movies to their raters, whose genre preferences act as weighted votes
    on the targets. Votes are divided by the square root of a genre's overall weight, so common
    genres need more evidence but rare ones are not selected on noise. Movies without votes fall
    back to the most common genre.
    """
    weight = 1 / F.count("*").over(Window.partitionBy("movie_id"))
    genre_weights = (
        lookup_join(
            interactions,
            materialize(labels.withColumn("part", weight), "labels"),
            "movie_id",
        )
        .groupBy("user_id", "genre")
        .agg(F.sum("part").alias("seen"))
    )
    user_total = F.sum("seen").over(Window.partitionBy("user_id"))
    preferences = materialize(
        genre_weights.withColumn("vote", F.col("seen") / (user_total + _SMOOTHING)),
        "tastes",
    )
    prevalence = preferences.groupBy("genre").agg(F.sum("seen").alias("prevalence"))

    raters = lookup_join(
        interactions, targets.select("movie_id"), "movie_id", "left_semi"
    )
    votes = (
        lookup_join(raters, preferences, "user_id", traffic=interactions)
        .groupBy("movie_id", "genre")
        .agg(F.sum("vote").alias("votes"))
    )
    score = F.round(F.col("votes") / F.sqrt("prevalence"), 12)
    top_genres = (
        lookup_join(votes, prevalence, "genre", traffic=preferences)
        .groupBy("movie_id")
        .agg(F.min(F.struct(-score, "genre"))["genre"].alias("winner"))
    )
    prediction = F.coalesce("winner", F.lit(most_common_genre(labels))).alias(
        "predicted_genre"
    )
    return targets.join(top_genres, "movie_id", "left").select(
        *targets.columns, prediction
    )


def hit_rates(
    predictions: DataFrame, labels: DataFrame, baseline: str | None
) -> DataFrame:
    """Return one row with the count of evaluated `movies` and the model and baseline hit rates."""
    hits = (
        labels.join(predictions, "movie_id")
        .groupBy("movie_id")
        .agg(
            F.count_if(F.col("genre") == F.col("predicted_genre")).alias("hit"),
            F.count_if(F.col("genre") == F.lit(baseline)).alias("baseline_hit"),
        )
    )
    return hits.agg(
        F.count("*").alias("movies"),
        F.avg("hit").alias("hit_rate"),
        F.avg("baseline_hit").alias("baseline_hit_rate"),
    )
