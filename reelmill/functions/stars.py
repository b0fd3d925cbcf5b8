"""Exact sums and means of star ratings.

Rankings compare rounded means, so a mean must not depend on floating-point summation order.
Sums therefore use decimals, and rounding uses integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(30,15)"
MEAN_DECIMALS = 4


def star_total(rating_col: str = "rating") -> Column:
    """Return an aggregate expression for the exact sum of a rating column, or 0 if it is empty.

    Multiples of 0.5 sum exactly as doubles, which is about twice as fast, so only the remaining
    values are summed as decimals.
    """
    rating = F.col(rating_col)
    is_multiple_of_half = rating * 2 == F.rint(rating * 2)
    half_step_sum = F.sum(F.when(is_multiple_of_half, rating)).cast(TOTAL_TYPE)
    other_sum = F.sum(F.when(~is_multiple_of_half, rating.cast("decimal(20,15)")))
    return (F.zeroifnull(half_step_sum) + F.zeroifnull(other_sum)).cast(TOTAL_TYPE)


def rounded_mean(total: Column, count: Column, decimals: int = MEAN_DECIMALS) -> Column:
    """Return `total / count` rounded half up, or null if the count is 0."""
    scale = 10**decimals
    scaled_mean = F.call_function(
        "div", total.cast(TOTAL_TYPE) * (2 * scale) + count, count * 2
    )
    return F.when(count > 0, scaled_mean / float(scale))


def mean(total: Column, count: Column) -> Column:
    """Return `total / count` as a double, or null if the count is 0."""
    return F.try_divide(total.cast("double"), count)
