"""Skew-resistant joins between a large fact table and a dimension table.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle
and no later step reuses the partitioning. A dimension that was just deduplicated on the join key
rules that out. That is the usual case here, so hot keys are salted explicitly.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.session import (
    get_broadcast_threshold,
    estimate_size_in_bytes,
    estimate_partition_count,
    get_shuffle_partitions,
    estimate_task_count,
)
from reelmill.workspace import cached, is_materialized, materialize

MAX_HOT_KEYS = 1000
"""Maximum number of salted keys. Any other key holds less than 1 / MAX_HOT_KEYS of the rows."""

ROW_COUNT = "_rows"
_SALT = "_salt"
_SALT_COUNT = "_salts"
_BYTES_PER_NUMBER = 8
_BLOOM_FILTER_WORDS = 1 << 19
_UNHASHABLE = re.compile(r"\bmap<|\bvariant\b")

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, DataFrame]] = (
    WeakKeyDictionary()
)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    traffic: DataFrame | None = None,
    always_salt: bool = False,
) -> DataFrame:
    """Join `facts` to `dimension` with an `inner`, `left`, `left_semi` or `left_anti` join.

    A dimension within the session's broadcast threshold is left to Spark to broadcast. Otherwise
    hot keys are salted across many tasks, and only their dimension rows are replicated. The salt
    is a hash of the row's content, so task retries are deterministic. If `facts` may contain many
    exact duplicates, aggregate them into counts first or use `with_row_id`.

    `traffic` is a table that is cheaper to compute than `facts` and has the same hot keys. If it
    has a `ROW_COUNT` column, each row is weighted by that count. Hot keys are computed on first
    use and cached per DataFrame. `always_salt` forces the salted plan regardless of size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    if not always_salt and fits_broadcast(dimension):
        return facts.join(dimension, keys, how)
    hot_keys = _find_hot_keys(facts if traffic is None else traffic, keys)
    return _salted_join(facts, dimension, keys, how, hot_keys)


def fits_broadcast(dimension: DataFrame) -> bool:
    """Check whether the planner's size estimate for a table is within the broadcast threshold."""
    return estimate_size_in_bytes(dimension) <= get_broadcast_threshold(
        dimension.sparkSession
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> list[Column]:
    """Build a join condition that treats null keys as equal."""
    return [left[name].eqNullSafe(right[name]) for name in key]


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows of `left` with no null-safe match in `right`. `key` should be nearly unique."""
    return left.join(right, null_safe_join_condition(left, right, key), "left_anti")


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter `probe_df` to the keys in `build_df`, plus false positives, without shuffling it.

    Use this to shrink one side of an exact join. Each key in `build_df` sets three bits in a
    fixed-size Bloom filter, which is broadcast. The false positive rate is about 2% for up to
    three million keys.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(probe_df.schema[name].dataType) for name in key)
    )
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    mask = F.lit(0).cast("bigint")
    for shift in (32, 40, 48):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return probe_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique `serial` column so that `lookup_join` can salt exact duplicates differently.

    The input must come from a file scan without a shuffle; only then are ids stable on retry.
    """
    return df.withColumn("serial", F.monotonically_increasing_id())


def lookup_join_pair(
    pairs: DataFrame, dimension: DataFrame, key: str, traffic: DataFrame | None = None
) -> DataFrame:
    """Join `dimension` on both `<key>_a` and `<key>_b`, adding its columns with those suffixes.

    `traffic` must have the `key` column. It supplies the hot keys for both sides, which avoids
    computing `pairs` two more times.
    """
    joined = pairs
    for side in ("a", "b"):
        renamed = dimension.toDF(*(f"{name}_{side}" for name in dimension.columns))
        if traffic is None or fits_broadcast(dimension):
            joined = lookup_join(joined, renamed, f"{key}_{side}", traffic=pairs)
        else:
            hot_keys = _find_hot_keys(traffic, [key]).withColumnRenamed(
                key, f"{key}_{side}"
            )
            joined = _salted_join(joined, renamed, [f"{key}_{side}"], "inner", hot_keys)
    return joined


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str, numbers: int = 1
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare `facts` for the inner joins of an iterative algorithm and yield the join function.

    The function takes a table with `numbers` numeric values per key. If its size, estimated from
    the distinct key count, fits the broadcast threshold, `facts` is never shuffled. Otherwise
    `facts` is salted, shuffled and sorted once, and each iteration shuffles only the values table.
    """
    key_count = facts.select(key).distinct().count()
    if key_count * (1 + numbers) * _BYTES_PER_NUMBER <= get_broadcast_threshold(
        facts.sparkSession
    ):
        yield lambda values: facts.join(F.broadcast(values), key)
        return

    join_keys = [key, _SALT]
    hot_keys = _find_hot_keys(facts, [key])
    # Use at least two partitions: Spark would reshuffle a single partition for every join.
    salted = _add_salt(facts, hot_keys, [key]).repartition(
        max(2, estimate_partition_count(facts)), *join_keys
    )
    with cached(salted.sortWithinPartitions(*join_keys)) as cached_facts:

        def join(values: DataFrame) -> DataFrame:
            return cached_facts.join(
                _replicate_per_salt(values, hot_keys, [key]).hint("merge"), join_keys
            ).drop(_SALT)

        yield join


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    replicated = _replicate_per_salt(dimension, hot_keys, keys)
    if num_tasks := estimate_task_count(facts):
        # The fact side inherits this partition count. A repartition applied to the facts directly
        # would end up above a semi or anti join in the plan.
        num_partitions = max(num_tasks, get_shuffle_partitions(facts.sparkSession))
        replicated = replicated.repartition(num_partitions, *keys, _SALT)
    return (
        _add_salt(facts, hot_keys, keys)
        .join(replicated, [*keys, _SALT], how)
        .drop(_SALT)
    )


def _total_salt_count(df: DataFrame) -> int:
    """Return the total salt count: several per shuffle partition, so partitions fill evenly."""
    return 4 * get_shuffle_partitions(df.sparkSession)


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` most frequent keys, with salts in proportion to row count."""
    cache = _hot_key_cache.setdefault(facts, {})
    if not is_materialized(cache.get(tuple(keys))):
        row_count = F.sum(ROW_COUNT) if ROW_COUNT in facts.columns else F.count("*")
        counts = facts.groupBy(*keys).agg(row_count.alias(ROW_COUNT))
        hot_keys = counts.orderBy(F.desc(ROW_COUNT), *keys).limit(MAX_HOT_KEYS)
        share = F.col(ROW_COUNT) / F.sum(ROW_COUNT).over(Window.partitionBy())
        salt_counts = hot_keys.select(
            *keys, F.ceil(share * _total_salt_count(facts)).alias(_SALT_COUNT)
        )
        cache[tuple(keys)] = materialize(salt_counts, "busy-keys")
    return cache[tuple(keys)]


def _add_salt(facts: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    # Null keys never match, even in `hot_keys`, so their rows can take any salt.
    null_key_salt_counts = (
        F.when(F.isnull(key), _total_salt_count(facts)) for key in keys
    )
    hashable_cols = (
        name for name, dtype in facts.dtypes if not _UNHASHABLE.search(dtype)
    )
    salt = F.pmod(
        F.xxhash64(*hashable_cols),
        F.coalesce(_SALT_COUNT, *null_key_salt_counts, F.lit(1)),
    )
    return (
        facts.join(F.broadcast(hot_keys), keys, "left")
        .withColumn(_SALT, salt)
        .drop(_SALT_COUNT)
    )


def _replicate_per_salt(
    dimension: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.coalesce(_SALT_COUNT, F.lit(1)) - 1))
    return (
        dimension.join(F.broadcast(hot_keys), keys, "left")
        .withColumn(_SALT, salt)
        .drop(_SALT_COUNT)
    )
