"""User rating aggregates by genre. A rating counts once for each genre of its movie."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.stars import rounded_mean, star_total
from reelmill.operators.frames import union_all
from reelmill.operators.joins import lookup_join
from reelmill.schemas import ACTIVE_USER_MIN_RATINGS
from reelmill.session import repartition_if_large


def _genre_list() -> Column:
    return F.sort_array(F.collect_set("genre")).alias("genres")


def catalogue(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each cleaned movie with its `title` and a sorted, possibly empty `genres` array."""
    combined = union_all([movies, genres.select("movie_id", "genre")])
    per_movie = combined.groupBy("movie_id").agg(
        F.max("title").alias("title"), _genre_list()
    )
    return per_movie.filter(F.isnotnull("title"))


def with_genres(
    df: DataFrame, genres: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add a sorted, possibly empty `genres` array by joining on `movie_id`."""
    genre_lists = genres.groupBy("movie_id").agg(_genre_list())
    joined = lookup_join(df, genre_lists, "movie_id", "left", traffic)
    return joined.select(*df.columns, F.coalesce("genres", F.array()).alias("genres"))


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode `genres` into one row per `genre`, or one row with a null genre if it is empty.

    `is_first` flags one output row per input row, so input rows can be counted in the same pass.
    """
    exploded = df.select("*", F.posexplode_outer("genres").alias("_copy", "genre"))
    return exploded.withColumn("is_first", F.zeroifnull("_copy") == 0).drop(
        "_copy", "genres"
    )


def genre_counts(
    ratings: DataFrame, genres: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Compute `genre_count`, `star_total` and `first_count` per user and genre.

    A user's `first_count` values sum to their total number of ratings. Ratings of movies without
    genres are grouped under a null genre. If the cleaned `movies` table is provided, the genre
    join also drops ratings of unknown movies.
    """
    if movies is None:
        enriched = with_genres(ratings, genres)
    else:
        enriched = lookup_join(
            ratings, catalogue(movies, genres).drop("title"), "movie_id"
        )
    return (
        explode_genres(repartition_if_large(enriched, "user_id"))
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("genre_count"),
            F.count_if("is_first").alias("first_count"),
            star_total().alias("star_total"),
        )
    )


def _top_genre(*measures: str, among: Column | None = None) -> Column:
    """Aggregate to a struct of the top `genre` and its `measures`, breaking ties by genre name."""
    eligible = F.col("genre").isNotNull() & (F.lit(True) if among is None else among)
    descending = ((-F.col(name)).alias(f"minus_{name}") for name in measures)
    return F.min(F.when(eligible, F.struct(*descending, "genre", *measures)))


def favourite_genres(
    counts: DataFrame, min_ratings: int = ACTIVE_USER_MIN_RATINGS
) -> DataFrame:
    """Return each active user's most-rated genre, if any, from `genre_counts` output."""
    per_user = counts.groupBy("user_id").agg(
        F.sum("first_count").alias("total_ratings"),
        _top_genre("genre_count").alias("top"),
    )
    active_users = per_user.filter(
        (F.col("total_ratings") >= min_ratings) & F.isnotnull("top")
    )
    return active_users.select(
        "user_id",
        "total_ratings",
        F.col("top.genre").alias("favourite_genre"),
        "top.genre_count",
    )


def best_rated_genres(
    counts: DataFrame,
    min_ratings: int = ACTIVE_USER_MIN_RATINGS,
    min_genre_ratings: int = 5,
) -> DataFrame:
    """Return each active user's highest-rated and most-rated genres from `genre_counts` output."""
    count = F.col("genre_count")
    per_user = (
        counts.withColumn("avg_rating", rounded_mean(F.col("star_total"), count))
        .groupBy("user_id")
        .agg(
            F.sum("first_count").alias("total_ratings"),
            _top_genre("genre_count").alias("favourite"),
            _top_genre(
                "avg_rating", "genre_count", among=count >= min_genre_ratings
            ).alias("best"),
        )
    )
    return per_user.filter(
        (F.col("total_ratings") >= min_ratings) & F.isnotnull("best")
    ).select(
        "user_id",
        F.col("best.genre").alias("best_genre"),
        F.col("best.avg_rating").alias("best_avg"),
        F.col("best.genre_count").alias("best_count"),
        F.col("favourite.genre").alias("favourite_genre"),
    )


def genre_ranking(counts: DataFrame) -> DataFrame:
    """Compute each genre's rank and share of ratings per user from `genre_counts` output."""
    user_window = Window.partitionBy("user_id")
    rank_window = user_window.orderBy(F.isnull("genre"), F.desc("genre_count"), "genre")
    ranked = counts.select(
        "user_id",
        "genre",
        "genre_count",
        (F.col("genre_count") / F.sum("first_count").over(user_window)).alias("share"),
        F.row_number().over(rank_window).alias("genre_rank"),
    )
    return ranked.filter(F.isnotnull("genre"))


def favourites_by_occupation(favourites: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the distribution of `favourite_genres` per occupation (case-insensitive)."""
    user_counts = (
        favourites.join(users, "user_id")
        .groupBy(F.lower("occupation").alias("occupation"), "favourite_genre")
        .agg(F.count("*").alias("user_count"))
    )
    occupation_total = F.sum("user_count").over(Window.partitionBy("occupation"))
    return user_counts.withColumn("share", F.col("user_count") / occupation_total)
