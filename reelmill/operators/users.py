"""User demographics, profile updates and rating activity."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.stars import mean
from reelmill.functions.text import equals_ignore_case
from reelmill.operators.as_of import as_of_join
from reelmill.operators.cleaning import filter_valid_profiles
from reelmill.operators.frames import union_all
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import latest_per_key, top_k_per_group
from reelmill.schemas import ACTIVE_USER_MIN_RATINGS, USER

_MIN_TIMESTAMP = -(2**63)


@dataclass(frozen=True)
class Cohort:
    """A user segment defined by an inclusive age range and an optional occupation."""

    name: str
    min_age: int
    max_age: int
    occupation: str | None = None

    def includes(self) -> Column:
        """Return the cohort membership predicate. Occupation matching ignores ASCII case."""
        in_age_range = F.col("age").between(self.min_age, self.max_age)
        if self.occupation is None:
            return in_age_range
        return in_age_range & equals_ignore_case(F.col("occupation"), self.occupation)

    def members(self, users: DataFrame) -> DataFrame:
        """Return the profiles in this cohort, including users with no ratings."""
        return users.filter(self.includes())


UNDER_20 = Cohort("users_under_20", min_age=1, max_age=19)
SCIENTISTS = Cohort("scientists_30_40", min_age=30, max_age=40, occupation="scientist")
COHORTS = (UNDER_20, SCIENTISTS)


def age_band() -> Column:
    """Bucket the `age` column into the bands used in reports."""
    age = F.col("age")
    return (
        F.when(age < 20, "1-19")
        .when(age < 30, "20-29")
        .when(age <= 40, "30-40")
        .otherwise("41+")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid profile for each updated user, regardless of arrival order.

    This is a plain aggregation, so it also works on a stream in update mode.
    """
    latest = latest_per_key(
        filter_valid_profiles(updates), ["user_id"], by=["ts", "update_id"]
    )
    return latest.select(*USER)


def apply_updates(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into the cleaned `users`, replacing matched profiles in full."""
    latest_updates = get_latest_updates(updates)
    return latest_updates.unionByName(
        users.join(latest_updates.select("user_id"), "user_id", "left_anti")
    )


def join_profiles_as_of(
    ratings: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the user's profile as of each rating's timestamp, and the `update_id` that set it."""
    valid_updates = (
        filter_valid_profiles(updates).select("ts", "update_id", *USER).distinct()
    )
    initial_profiles = users.withColumn("ts", F.lit(_MIN_TIMESTAMP))
    return as_of_join(
        ratings, union_all([valid_updates, initial_profiles]), key="user_id", time="ts"
    )


def get_active_users(
    ratings: DataFrame, users: DataFrame, min_ratings: int = ACTIVE_USER_MIN_RATINGS
) -> DataFrame:
    """Return the profiles of users with at least `min_ratings` ratings, adding `total_ratings`."""
    totals = ratings.groupBy("user_id").agg(F.count("*").alias("total_ratings"))
    return users.join(totals.filter(F.col("total_ratings") >= min_ratings), "user_id")


def summarise_user_activity(
    ratings: DataFrame, users: DataFrame, min_ratings: int = ACTIVE_USER_MIN_RATINGS
) -> DataFrame:
    """Summarise each user's rating activity, including when they reached `min_ratings` ratings."""
    activity = ratings.groupBy("user_id").agg(
        F.count("*").alias("total_ratings"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    activation_times = (
        top_k_per_group(ratings.select("user_id", "ts"), "user_id", ["ts"], min_ratings)
        .filter(F.col("rank") == min_ratings)
        .select("user_id", F.col("ts").alias("active_since"))
    )
    return (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .join(activation_times, "user_id", "left")
        .fillna(0, ["total_ratings", "movie_count"])
    )


def rank_movies_per_cohort(
    ratings: DataFrame,
    users: DataFrame,
    cohorts: Sequence[Cohort] = COHORTS,
    k: int = 10,
) -> DataFrame:
    """Return each cohort's top `k` movies by rater count, with cohort and overall mean ratings."""
    labels = F.array(*(F.when(cohort.includes(), cohort.name) for cohort in cohorts))
    members = users.select("user_id", F.explode(labels).alias("cohort")).dropna()
    cohort_stats = (
        lookup_join(ratings, members, "user_id")
        .groupBy("cohort", "movie_id")
        .agg(
            F.count_distinct("user_id").alias("rater_count"),
            F.avg("rating").alias("cohort_avg"),
        )
    )
    top_movies = top_k_per_group(
        cohort_stats, "cohort", [F.desc("rater_count"), "movie_id"], k
    )
    overall_means = ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("overall_avg")
    )
    return top_movies.join(overall_means, "movie_id").select(
        "cohort", "rank", "movie_id", "rater_count", "cohort_avg", "overall_avg"
    )


def build_demographic_cube(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate ratings by every subset of age band, gender and occupation.

    `grouped_by` holds the initials of the grouping dimensions, such as `a-o`; rolled-up
    dimensions are set to `all`. Each user belongs to exactly one base cell, so rater counts are
    additive like rating counts, and subtotals are computed from the base cells alone.
    """
    dimensions = {
        "age_band": age_band(),
        "gender": F.col("gender"),
        "occupation": F.lower("occupation"),
    }
    measures = [
        F.sum(name).alias(name) for name in ("rating_count", "rater_count", "stars")
    ]
    per_user = ratings.groupBy("user_id").agg(
        F.count("*").alias("rating_count"),
        F.lit(1).alias("rater_count"),
        F.sum("rating").alias("stars"),
    )
    base_cells = (
        per_user.join(users, "user_id")
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(*measures)
    )
    initials = (
        F.when(F.grouping(name) == 0, name[0]).otherwise("-") for name in dimensions
    )
    cube = base_cells.cube(*dimensions).agg(
        F.concat(*initials).alias("grouped_by"), *measures
    )
    return cube.fillna("all", list(dimensions)).select(
        "grouped_by",
        *dimensions,
        "rating_count",
        "rater_count",
        mean(F.col("stars"), F.col("rating_count")).alias("avg_rating"),
    )
