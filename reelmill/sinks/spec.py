"""Table specifications and schema enforcement."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.schemas import ColumnTypes
from reelmill.sinks.buckets import BucketingPolicy


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key, catalog properties and bucketing policy."""

    name: str
    columns: ColumnTypes
    key: tuple[str, ...] = ()
    properties: Mapping[str, str] = field(default_factory=dict)
    bucketing: BucketingPolicy = BucketingPolicy()

    def _misfit(self, col_name: str) -> Column:
        return (
            F.isnotnull(col_name)
            & F.col(col_name).try_cast(self.columns[col_name]).isNull()
        )

    def fits(self) -> Column:
        """Return a predicate for rows whose values can all be cast to the declared types."""
        return ~reduce(or_, map(self._misfit, self.columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their declared types.

        A missing column or a failed cast raises an error regardless of ANSI mode. To exclude rows
        that cannot be cast instead, filter on `fits` first.
        """
        source_types = dict(df.dtypes)

        def cast_column(col_name: str, dtype: str) -> Column:
            if source_types.get(col_name) == dtype:
                return F.col(col_name)
            error_prefix = F.lit(f"{self.name}.{col_name} is {dtype} and cannot hold ")
            cast_error = F.raise_error(
                F.concat(error_prefix, F.col(col_name).cast("string"))
            )
            value = F.when(self._misfit(col_name), cast_error).otherwise(
                F.col(col_name).try_cast(dtype)
            )
            return value.alias(col_name)

        return df.select(
            *(cast_column(col_name, dtype) for col_name, dtype in self.columns.items())
        )
