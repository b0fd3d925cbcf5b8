"""Data quality reports on which rows cleaning removes and why.

Identical rows are pre-aggregated into counts, so even a record duplicated a billion times is
shuffled only once per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.stars import mean
from reelmill.functions.text import title_key
from reelmill.operators.cleaning import (
    has_missing_value,
    has_positive_ids,
    is_rating_in_range,
)
from reelmill.operators.frames import repeat_rows, union_all, union_labelled
from reelmill.operators.joins import lookup_join
from reelmill.schemas import LOADED_RATING, RATING

_DUPLICATE_REASON = "duplicate"


def count_rule_violations(
    ratings: DataFrame, profiles: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count the raw rating rows that violate each quality rule, evaluating rules independently."""
    row_count = F.col("count")
    row_rules = {
        "user_id_zero": F.col("user_id") == 0,
        "user_id_below_1": F.col("user_id") < 1,
        "movie_id_below_1": F.col("movie_id") < 1,
        "missing_value": has_missing_value(),
        "rating_out_of_range": ~is_rating_in_range() & ~F.isnan("rating"),
    }
    distinct_rows = ratings.groupBy(*RATING).count()
    row_violations = distinct_rows.agg(
        F.sum(row_count).alias("checked_rows"),
        *(
            F.sum(F.when(condition, row_count)).alias(rule)
            for rule, condition in row_rules.items()
        ),
        F.sum(row_count - 1).alias("repeated_row"),
    )

    def count_orphan_rows(key: str, dimension: DataFrame, rule: str) -> DataFrame:
        rating_counts = ratings.filter(F.col(key).isNotNull()).groupBy(key).count()
        known_ids = dimension.groupBy(key).agg(F.count("*").alias("records"))
        orphan_ids = rating_counts.join(known_ids, key, "left").filter(
            F.isnull("records")
        )
        return orphan_ids.agg(F.sum(row_count).alias(rule))

    metrics = union_all(
        [
            row_violations,
            count_orphan_rows("user_id", profiles, "unknown_user"),
            count_orphan_rows("movie_id", movies, "unknown_movie"),
        ]
    )
    totals = metrics.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns)
    )
    return totals.unpivot("checked_rows", None, "rule", "violations").select(
        "rule", "violations", "checked_rows"
    )


def _rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to its condition, in order of precedence."""
    return {
        "missing_value": has_missing_value(),
        "invalid_id": ~has_positive_ids(),
        "rating_out_of_range": ~is_rating_in_range(),
        "unknown_user": F.isnull("_known_user_id"),
        "unknown_movie": F.isnull("_known_movie_id"),
    }


def with_rejection_reason(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add each row's first rejection `reason`, if any, given the cleaned users and movies."""
    joined = ratings
    for key, dimension in (("user_id", users), ("movie_id", movies)):
        known_ids = dimension.select(key, F.lit(True).alias(f"_known_{key}"))
        joined = lookup_join(joined, known_ids, key, "left", traffic=ratings)
    reason = F.coalesce(
        *(F.when(rule, name) for name, rule in _rejection_rules().items())
    )
    return joined.select(*ratings.columns, reason.alias("reason"))


def _count_rejections_per_row(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each distinct raw row with its `count`, the number `rejected` and the `reason`.

    For a valid rating, one row from the earliest load date is kept and the rest are duplicates.
    """
    validated = with_rejection_reason(
        ratings.groupBy(*LOADED_RATING).count(), users, movies
    )
    # After aggregation, each window partition has at most one row per load date.
    is_first_load = F.col("load_date") == F.min("load_date").over(
        Window.partitionBy(*RATING)
    )
    kept_count = (F.isnull("reason") & is_first_load).cast("int")
    return validated.withColumns(
        {
            "rejected": F.col("count") - kept_count,
            "reason": F.coalesce("reason", F.lit(_DUPLICATE_REASON)),
        }
    )


def get_rejected_rows(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return every raw rating row that cleaning removes, with its rejection reason."""
    return repeat_rows(
        _count_rejections_per_row(ratings, users, movies).drop("count"), "rejected"
    )


def compute_cleaning_funnel(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count the raw rating rows removed and remaining at each successive cleaning step."""
    reasons = [*_rejection_rules(), _DUPLICATE_REASON]

    def count_rejected(reason_names: list[str]) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("reason").isin(reason_names), F.col("rejected")))
        )

    steps = (
        F.struct(
            F.lit(step).alias("step"),
            F.lit(reason).alias("reason"),
            count_rejected([reason]).alias("rows_removed"),
            (F.zeroifnull(F.sum("count")) - count_rejected(reasons[:step])).alias(
                "rows_left"
            ),
        )
        for step, reason in enumerate(reasons, start=1)
    )
    metrics = _count_rejections_per_row(ratings, users, movies).agg(
        F.array(*steps).alias("steps")
    )
    return metrics.select(F.inline("steps"))


def find_key_conflicts(records: DataFrame, key: str) -> DataFrame:
    """Return the keys that have conflicting records, with the columns that differ."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    differing_cols = (
        F.when(has_conflict(name), name) for name in records.columns if name != key
    )
    versions = records.filter(F.col(key).isNotNull()).groupBy(*records.columns).count()
    return (
        versions.groupBy(F.col(key).alias("entity_id"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .filter(F.col("version_count") > 1)
    )


def find_unmatched_ids(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return IDs that have ratings but no cleaned record (`orphan`), and the reverse (`unused`)."""

    def reconcile_ids(key: str, dimension: DataFrame) -> DataFrame:
        known_ids = dimension.select(key, F.lit(True).alias("known"))
        status = F.when(F.isnull("known"), "orphan").when(F.isnull("count"), "unused")
        joined = ratings.groupBy(key).count().join(known_ids, key, "full")
        return joined.filter(status.isNotNull()).select(
            F.col(key).alias("entity_id"),
            status.alias("status"),
            F.zeroifnull("count").alias("rating_count"),
        )

    return union_labelled(
        {
            "user": reconcile_ids("user_id", users),
            "movie": reconcile_ids("movie_id", movies),
        },
        "entity",
    )


def find_duplicate_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return cleaned movies that share a title, ignoring case and spacing, with pooled ratings."""
    title_keys = movies.select(
        "movie_id", title_key(F.col("title")).alias("title_key")
    ).filter(F.col("title_key") != "")
    totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("stars")
    )
    duplicate_groups = (
        title_keys.join(totals, "movie_id", "left")
        .groupBy("title_key")
        .agg(
            F.count("*").alias("listings"),
            F.min("movie_id").alias("canonical_id"),
            F.zeroifnull(F.sum("rating_count")).alias("pooled_count"),
            mean(F.sum("stars"), F.sum("rating_count")).alias("pooled_avg"),
        )
        .filter(F.col("listings") > 1)
    )
    return lookup_join(title_keys, duplicate_groups, "title_key").select(
        "movie_id", "title_key", "canonical_id", "pooled_count", "pooled_avg"
    )
