"""Average movie ratings and the leaderboard, updated incrementally from per-batch aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.stars import TOTAL_TYPE, rounded_mean, star_total
from reelmill.operators.cleaning import keep_known
from reelmill.operators.frames import union_all
from reelmill.operators.movies import get_top_movies, movie_ranking_order
from reelmill.operators.ordering import top_k
from reelmill.sinks.results import AVERAGE_MOVIE_RATINGS, TOP_TEN_MOVIES
from reelmill.sinks.spec import TableSpec
from reelmill.streaming.job import DeduplicatedRatingsJob
from reelmill.workspace import stored_briefly

LEADERBOARD_SIZE = 10
MOVIE_TOTALS = TableSpec(
    "movie_averages",
    AVERAGE_MOVIE_RATINGS.columns
    | {"rating_count": "bigint", "last_changed": "date", "star_total": TOTAL_TYPE},
    key=("movie_id",),
)


class MovieAverages(DeduplicatedRatingsJob):
    """Maintains each movie's average rating and rating count, using only known users' ratings."""

    name = "averages"

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        users: DataFrame,
        movies: DataFrame,
    ):
        super().__init__(spark, location)
        self._users, self._movies = users, movies
        self.totals = self._table(MOVIE_TOTALS)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Add the batch to the stored totals, upserting only the affected movies."""
        batch_totals_df = (
            keep_known(batch_df, users=self._users)
            .groupBy("movie_id")
            .agg(
                F.count("*").alias("rating_count"),
                star_total().alias("star_total"),
                F.max("load_date").alias("last_changed"),
            )
        )
        stored_df = self.totals.read(
            before=batch_id, only=batch_df.select("movie_id").distinct()
        )
        self.totals.write(
            batch_id,
            self._described(_merge_with_stored_totals(batch_totals_df, stored_df)),
        )

    def _described(self, totals_df: DataFrame) -> DataFrame:
        avg_rating = rounded_mean(F.col("star_total"), F.col("rating_count"))
        return totals_df.withColumn("avg_rating", avg_rating).join(
            self._movies, "movie_id"
        )

    def read(self) -> DataFrame:
        """Return each rated movie's title, average rating and rating count."""
        return AVERAGE_MOVIE_RATINGS.conform(self.totals.read())


def _merge_with_stored_totals(
    batch_totals_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    return batch_totals_df.join(stored_df, "movie_id", "left").select(
        "movie_id",
        *(
            (batch_totals_df[c] + F.zeroifnull(stored_df[c])).alias(c)
            for c in ("rating_count", "star_total")
        ),
        F.greatest(batch_totals_df.last_changed, stored_df.last_changed).alias(
            "last_changed"
        ),
    )


class Leaderboard(MovieAverages):
    """Maintains the ten top-rated movies.

    Each batch's movies are ranked against the previous leaderboard. A full scan of the averages is
    needed only if a top movie drops below the previous cutoff and no updated movie replaces it.
    """

    name = "leaderboard"

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        users: DataFrame,
        movies: DataFrame,
    ):
        super().__init__(spark, location, users, movies)
        self._board = self._table(TOP_TEN_MOVIES)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Update the averages, then upsert the leaderboard by rank."""
        super().apply(batch_id, batch_df)
        columns = list(AVERAGE_MOVIE_RATINGS.columns)
        previous_df = self._board.read(before=batch_id)
        changed_df = self.totals.upserted_by(batch_id)
        candidates = [
            changed_df.select(*columns),
            previous_df.join(changed_df, "movie_id", "left_anti").select(*columns),
            previous_df.filter(F.col("rank") == LEADERBOARD_SIZE).select(
                *columns, F.lit(1).alias("bar")
            ),
        ]
        # `bar` marks a sentinel copy of the previous last-place row, which acts as the cutoff.
        # No unchanged movie outside the leaderboard can rank above it.
        top_movies_df = top_k(
            union_all(candidates), [*movie_ranking_order(), "bar"], LEADERBOARD_SIZE
        )
        with stored_briefly(self.spark, top_movies_df) as leaderboard_df:
            if not leaderboard_df.filter(F.isnotnull("bar")).isEmpty():
                leaderboard_df = get_top_movies(
                    self.totals.read(before=batch_id + 1), LEADERBOARD_SIZE
                )
            self._board.write(batch_id, leaderboard_df)

    def read(self) -> DataFrame:
        """Return the current leaderboard."""
        return self._board.read()
