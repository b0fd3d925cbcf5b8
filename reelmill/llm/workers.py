"""Helpers for running vectorized functions on executors over size-limited slices of text."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.arrays import split_by_size
from reelmill.workspace import distribute_library

SLICE_BYTES = 1 << 20
"""Target bytes of text per function call. A single text longer than this is not split."""

_ROW_BYTES = 64
"""Per-row overhead added to the text size, which also bounds the number of rows in a slice."""

Batches = Iterator[pa.RecordBatch]


def _text_slices(texts: pa.Array, slice_bytes: int) -> list[slice]:
    return split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, slice_bytes
    )


def text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text array and any extra arrays."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = _text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[span] for column in columns)) for span in slices]
        )

    distribute_library(spark)
    return F.arrow_udf(apply_in_slices, return_type)


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, splitting batches by the size of the `text` column."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                batch[span] for span in _text_slices(batch["text"], SLICE_BYTES)
            )

    distribute_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(split_batches(batches)), schema)
