"""As-of (point-in-time) join: match each event to the version of its key valid at event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import (
    PARTITION_ID_COL,
    ROW_INDEX_COL,
    sort_into_partitions,
)
from reelmill.workspace import materialize

_VERSION = "_version"


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    max_array_size: int = 128,
) -> DataFrame:
    """Add the columns of the latest version at or before each event, or nulls if there is none.

    Ties on time are broken by the greatest values in the remaining columns. Keys and times must
    not be null.

    Histories of up to `max_array_size` versions are collected into a small array and joined to
    their events. Keys with longer histories, if any, use a parallel sort and forward fill instead.
    """
    value_cols = [name for name in versions.columns if name not in (key, time)]
    packed = versions.select(key, time, F.struct(time, *value_cols).alias(_VERSION))
    counts = versions.groupBy(key).count()
    hot_keys = materialize(
        counts.filter(F.col("count") > max_array_size).select(key), "histories"
    )

    if hot_keys.isEmpty():
        matched = _search_histories(events, packed, key, time)
    else:
        regular_dfs = [
            lookup_join(df, hot_keys, key, "left_anti") for df in (events, packed)
        ]
        hot_dfs = [
            lookup_join(df, hot_keys, key, "left_semi") for df in (events, packed)
        ]
        matched = _search_histories(*regular_dfs, key, time).unionByName(
            _forward_fill_versions(*hot_dfs, key, time)
        )
    return matched.select(
        *events.columns, *(f"{_VERSION}.{name}" for name in value_cols)
    )


def _search_histories(
    events: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    versions_desc = F.sort_array(F.collect_list(_VERSION), asc=False)
    histories = versions.groupBy(key).agg(versions_desc.alias("_history"))
    candidates = F.filter("_history", lambda version: version[time] <= F.col(time))
    return lookup_join(events, histories, key, "left").select(
        *events.columns, F.get(candidates, 0).alias(_VERSION)
    )


def _forward_fill_versions(
    events: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    """Sort versions and events into one timeline and forward-fill the versions onto the events.

    A key may span many partitions, so each partition is seeded with the last version before it.
    The window that computes the seeds only processes one row per partition.
    """
    is_event = F.col(_VERSION).isNull()
    timeline = sort_into_partitions(
        events.unionByName(versions, allowMissingColumns=True),
        [key, time, is_event, _VERSION, F.xxhash64(*events.columns)],
    )
    last_version = F.max(F.when(~is_event, F.struct(key, _VERSION)))
    prior_partitions = Window.orderBy(PARTITION_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = (
        timeline.groupBy(PARTITION_ID_COL)
        .agg(last_version.alias("_last"))
        .select(PARTITION_ID_COL, F.max("_last").over(prior_partitions).alias("_seed"))
        .filter(F.col("_seed").isNotNull())
        .select(PARTITION_ID_COL, F.lit(-1).alias(ROW_INDEX_COL), "_seed.*")
    )
    fill_window = Window.partitionBy(PARTITION_ID_COL, key).orderBy(ROW_INDEX_COL)
    return (
        timeline.unionByName(seeds, allowMissingColumns=True)
        .withColumn("_in_force", F.last(_VERSION, ignorenulls=True).over(fill_window))
        .filter(is_event)
        .select(*events.columns, F.col("_in_force").alias(_VERSION))
    )
