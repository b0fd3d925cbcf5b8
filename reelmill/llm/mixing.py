"""Mix corpus sources according to target weights, favouring higher-quality documents.

Each source is repeated for as many full epochs as fit its token target. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponential key divided by its quality, and the smallest keys are selected until the budget is met.

Keys are sorted into balanced partitions, so no task holds an entire source. The sort yields one
cutoff key per source, which each document's key is compared against; texts are never sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.columns import (
    INPUT,
    pack_input_row,
    expand_struct_once,
    unpack_input_row,
)
from reelmill.operators.joins import ROW_COUNT, lookup_join
from reelmill.operators.ordering import (
    PARTITION_ID_COL,
    ROW_INDEX_COL,
    add_global_row_number,
    sort_into_partitions,
)
from reelmill.workspace import materialize, release

MAX_EPOCHS = 3

_UNIFORM_BITS = 53


def mix_sources(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row with the number of `copies` to include in the mix.

    `size` is a document's token count. `weights` is either a mapping from `source` to weight, where
    unlisted sources get 0, or a sequence cycled over the sources in code point order. Null counts as
    a source and sorts last. The budget, `budget_share` of all tokens, is split by weight. Targets are
    capped at `max_epochs` times the source size, and any excess is redistributed by weight.

    size, source_size   token counts of the document and of its source
    target              token target for the source
    copies              occurrences of the document in the mix, at most `max_epochs`
    taken               `copies` times `size`; the source total is within half a document of the target

    A null size is treated as 0. Documents with null or non-positive `quality` are sampled last.
    Sampling keys depend only on the seed, `doc_id` (nullable), size and quality, so results are
    deterministic, and rows with identical values are sampled together as one large document. Empty
    input gives empty output. Input columns are preserved unless an output column has the same name.
    """
    metrics = F.struct(
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        quality.cast("double").alias("quality"),
    )
    keyed_docs = pack_input_row(
        docs, "doc_id", _source_sort_key(F.col("source")), expand_struct_once(metrics)
    ).select(INPUT, "source", "size", _log_sampling_key(seed))
    agg_exprs = [F.sum("size").alias("size"), F.count("*").alias(ROW_COUNT)]
    key_totals = materialize(
        keyed_docs.groupBy("source", "key").agg(*agg_exprs), "draws"
    )
    sources = _allocate_token_targets(
        _assign_source_weights(key_totals, weights), budget_share, max_epochs
    )
    plan = materialize(
        sources.join(_compute_sampling_cutoffs(key_totals, sources), "source", "left"),
        "mix-plan",
    )
    release(key_totals)

    is_sampled = F.coalesce(F.col("key") <= F.col("cut_off"), F.lit(False))
    copies = F.col("epochs") + is_sampled.cast("bigint")
    return unpack_input_row(
        lookup_join(keyed_docs, plan.drop(ROW_COUNT), "source", traffic=plan),
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
    )


def repeat_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a 1-based `epoch`."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return mixed_docs.withColumn("epoch", F.explode(epochs))


def _source_sort_key(source: Column) -> Column:
    """Return a non-null key that preserves source order, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("~")).alias(
        "source"
    )


def _log_sampling_key(seed: int) -> Column:
    """Compute the sampling key in log space, which preserves order and avoids overflow."""
    hashed = F.xxhash64(F.lit(seed), "doc_id", "size", "quality")
    uniform = (
        F.shiftrightunsigned(hashed, 65 - _UNIFORM_BITS) * 2 + 1
    ) / 2.0**_UNIFORM_BITS
    log_quality = F.nanvl(F.log("quality"), F.lit(None))
    log_quality_floor = F.lit(-1000.0)
    return (F.log(-F.log(uniform)) - F.coalesce(log_quality, log_quality_floor)).alias(
        "key"
    )


def _assign_source_weights(
    key_totals: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    agg_exprs = [F.sum("size").alias("source_size"), F.sum(ROW_COUNT).alias(ROW_COUNT)]
    sources = add_global_row_number(
        key_totals.groupBy("source").agg(*agg_exprs), ["source"], "rank"
    )
    if isinstance(weights, Mapping):
        source_keys = F.array(
            *(_source_sort_key(F.lit(name)) for name in weights)
        ).cast("array<string>")
        values, index = (
            list(weights.values()),
            F.array_position(source_keys, F.col("source")) - 1,
        )
    else:
        values, index = list(weights), (F.col("rank") - 1) % len(weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    weight = F.get(F.lit([float(value) for value in values]), index.cast("int"))
    return sources.withColumn("weight", F.zeroifnull(weight)).drop("rank")


def _allocate_token_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until no more sources hit their cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * max_epochs).cast("double")
    tokens_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            budget_share * F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        tokens_per_weight = max(tokens_per_weight, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count

    target = F.least(cap, weight * tokens_per_weight)
    epochs = F.floor(F.zeroifnull(F.try_divide(target, size)))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _compute_sampling_cutoffs(key_totals: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's largest key whose document midpoint is within the remaining target (`rest`)."""
    sorted_keys = sort_into_partitions(key_totals.drop(ROW_COUNT), ["source", "key"])
    size = F.col("size")

    def sum_preceding_sizes(order_col: str, *partition_cols: str) -> Column:
        return (
            F.sum(size).over(Window.partitionBy(*partition_cols).orderBy(order_col))
            - size
        )

    partitions = (
        sorted_keys.groupBy("source", PARTITION_ID_COL)
        .agg(F.sum(size).alias("size"), F.max("key").alias("key"))
        .join(sources.select("source", "rest"), "source")
        .withColumn(
            "rest", F.col("rest") - sum_preceding_sizes(PARTITION_ID_COL, "source")
        )
        .filter(F.col("rest") > 0)
    )
    fits_budget = size <= F.col("rest")
    boundary_keys = (
        sorted_keys.join(
            partitions.filter(~fits_budget).select("source", PARTITION_ID_COL, "rest"),
            ["source", PARTITION_ID_COL],
        )
        .withColumn(
            "middle",
            sum_preceding_sizes(ROW_INDEX_COL, "source", PARTITION_ID_COL) + size / 2,
        )
        .filter(F.col("middle") < F.col("rest"))
    )
    sampled_keys = (
        partitions.filter(fits_budget)
        .select("source", "key")
        .union(boundary_keys.select("source", "key"))
    )
    return sampled_keys.groupBy("source").agg(F.max("key").alias("cut_off"))
