"""Per-row arithmetic and flags that give the same results with ANSI mode on or off."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from riskloom.functions.columns import (
    INFINITY,
    ColumnOrName,
    as_column,
    as_double,
    nan_as_null,
)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without raising: x/0 returns infinity with the sign of x, and 0/0 returns null."""
    dividend = as_double(numerator)
    divisor = as_double(denominator)
    quotient = when(divisor == 0, dividend * INFINITY).otherwise(
        try_divide(dividend, divisor)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return nan_as_null(quotient + 0.0)


def smoothed_ratio(
    numerator: ColumnOrName, count: ColumnOrName, offset: float = 1
) -> Column:
    """Return ``numerator / (offset + count)``, for counts that are often zero."""
    return ratio(numerator, as_double(count) + offset)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right`` as a double, or null if either value is missing."""
    return nan_as_null(as_double(left) - as_column(right))


def abs_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference, or null if either value is missing."""
    return F.abs(difference(left, right))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, or null if any value is missing."""
    terms = (as_double(name) * weight for name, weight in weights.items())
    return nan_as_null(reduce(operator.add, terms))


def threshold_flag(column: ColumnOrName, below: float) -> Column:
    """Return 1 if the value is strictly below the threshold, else 0. Missing values map to 0."""
    return when(as_column(column) < below, 1).otherwise(0)


def equals_flag(column: ColumnOrName, value: object) -> Column:
    """Return 1 if the column equals ``value``, else 0. Missing values map to 0."""
    return when(as_column(column) == value, 1).otherwise(0)
