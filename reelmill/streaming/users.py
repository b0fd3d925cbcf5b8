"""Favourite genres and cohort membership, updated incrementally for the users in each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.frames import union_labelled
from reelmill.operators.genres import favourite_genres, genre_counts
from reelmill.operators.users import COHORTS, Cohort, get_latest_updates
from reelmill.schemas import USER
from reelmill.sinks.results import FAVOURITE_GENRES
from reelmill.sinks.spec import TableSpec
from reelmill.sources.inbox import UPDATE_FILES
from reelmill.streaming.job import DeduplicatedRatingsJob, StreamJob

GENRE_COUNTS = TableSpec(
    "user_genre_counts",
    {
        "user_id": "bigint",
        "genre": "string",
        "genre_count": "bigint",
        "first_count": "bigint",
    },
    key=("user_id", "genre"),
)
COHORT_MEMBERS = TableSpec(
    "cohort_members", {"cohort": "string", **USER}, ("user_id", "cohort")
)

_BOOTSTRAP_BATCH_ID = -1


class FavouriteGenres(DeduplicatedRatingsJob):
    """Maintains each active user's most frequently rated genre.

    Counts are kept for all users, so earlier ratings are included when a user becomes active.
    """

    name = "favourites"

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        users: DataFrame,
        movies: DataFrame,
        genres: DataFrame,
    ):
        super().__init__(spark, location)
        self._users = users
        self._movies = movies
        self._genres = genres
        self._counts = self._table(GENRE_COUNTS)
        self._favourites = self._table(FAVOURITE_GENRES)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Rewrite all genre counts for the users in the batch, then upsert their favourites."""
        batch_counts_df = GENRE_COUNTS.conform(
            genre_counts(batch_df, self._genres, self._movies)
        )
        stored_df = self._counts.read(
            before=batch_id, only=batch_df.select("user_id").distinct()
        )
        sums = (F.sum(name).alias(name) for name in ("genre_count", "first_count"))
        self._counts.write(
            batch_id,
            stored_df.unionByName(batch_counts_df)
            .groupBy(*GENRE_COUNTS.key)
            .agg(*sums),
        )

        favourites_df = favourite_genres(self._counts.upserted_by(batch_id))
        self._favourites.write(batch_id, favourites_df.join(self._users, "user_id"))

    def read(self) -> DataFrame:
        """Return each active user's favourite genre."""
        return self._favourites.read()


class CohortMembers(StreamJob):
    """Maintains cohort membership from an initial `users` snapshot and a stream of profile updates.

    A new table is bootstrapped with the initial members on construction, before any update arrives.
    """

    name = "cohorts"
    inbox_format = UPDATE_FILES

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        users: DataFrame,
        cohorts: Sequence[Cohort] = COHORTS,
    ):
        super().__init__(spark, location)
        self._cohorts = cohorts
        self._members = self._table(COHORT_MEMBERS)
        self.apply(_BOOTSTRAP_BATCH_ID, users)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit the latest profile for each user in the batch. The state is one row per user."""
        return get_latest_updates(stream_df)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert the users who match a cohort and delete the members who no longer match."""
        matched = {cohort.name: cohort.members(batch_df) for cohort in self._cohorts}
        unmatched = {
            cohort.name: batch_df.filter(~cohort.includes()) for cohort in self._cohorts
        }
        deletes_df = self._members.read(
            before=batch_id, only=union_labelled(unmatched, "cohort")
        )
        self._members.write(batch_id, union_labelled(matched, "cohort"), deletes_df)

    def read(self) -> DataFrame:
        """Return one row per cohort and member, with the member's current profile."""
        return self._members.read()
