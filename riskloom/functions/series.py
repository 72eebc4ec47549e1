"""Aggregate expressions over a column's values within a group."""

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    kurtosis,
    percentile,
    raise_error,
    regr_slope,
    skewness,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.columns import ColumnOrName, as_column, nan_as_null

# Default skewness and excess kurtosis for a constant series.
CONSTANT_SKEW, CONSTANT_KURT = 0.0, -3.0


class _FilteredValues:
    """Base class for aggregating ``column`` over the rows of a group that match ``where``."""

    def __init__(self, column: ColumnOrName, where: Column | None = None):
        self._column = as_column(column)
        self._where = where
        self._value = self._column if where is None else when(where, self._column)

    def min(self) -> Column:
        """Return the minimum value."""
        return F.min(self._value)

    def max(self) -> Column:
        """Return the maximum value."""
        return F.max(self._value)

    def is_complete(self) -> Column:
        """Return whether all values are non-null, or null if no rows match."""
        is_not_null = self._column.isNotNull()
        return bool_and(
            is_not_null if self._where is None else when(self._where, is_not_null)
        )

    def is_constant(self) -> Column:
        """Return whether all non-null values are equal, or null if there are none."""
        return self.min() == self.max()


class Series(_FilteredValues):
    """Statistics of ``column`` over the rows of a group that match ``where``, for use in ``agg``.

    Nulls are ignored, except by ``skew`` and ``kurt``, which describe the whole series and return
    null if it contains nulls. All statistics use map-side partial aggregation with fixed-size
    buffers.
    """

    def count(self) -> Column:
        """Return the number of non-null values."""
        return F.count(self._value)

    def sum(self) -> Column:
        """Return the sum, or 0 if there are no values."""
        return zeroifnull(F.sum(self._value))

    def mean(self) -> Column:
        """Return the mean, or null if there are no values."""
        return avg(self._value)

    def std(self) -> Column:
        """Return the sample standard deviation, or null for fewer than two values."""
        return stddev_samp(self._value)

    def skew(self, fallback: float | None = CONSTANT_SKEW) -> Column:
        """Return the population skewness, or ``fallback`` if all values are equal."""
        return self._shape(skewness(self._value), fallback)

    def kurt(self, fallback: float | None = CONSTANT_KURT) -> Column:
        """Return the population excess kurtosis, or ``fallback`` if all values are equal."""
        return self._shape(kurtosis(self._value), fallback)

    def _shape(self, statistic: Column, fallback: float | None) -> Column:
        return when(
            self.is_complete(), when(self.is_constant(), fallback).otherwise(statistic)
        )


class WeightedSeries(_FilteredValues):
    """A series of small integers, such as delinquency levels, with ``weight`` as the row frequency.

    Low cardinality keeps the aggregation buffer small, even for exact quantiles.
    """

    def __init__(
        self, column: ColumnOrName, weight: ColumnOrName, where: Column | None = None
    ):
        super().__init__(column, where)
        self._weight = as_column(weight).cast("long")
        self._power_sums: dict[int, Column] = {}

    def count(self) -> Column:
        """Return the weighted count of non-null values."""
        return zeroifnull(self.power_sum(0))

    def sum(self) -> Column:
        """Return the weighted sum, or 0 if there are no values."""
        return zeroifnull(self.power_sum(1))

    def mean(self) -> Column:
        """Return the weighted mean, or null if there are no values."""
        return try_divide(self.power_sum(1), self.power_sum(0))

    def median(self) -> Column:
        """Return the exact median, or null if there are no values."""
        return self._quartiles()[1]

    def iqr(self) -> Column:
        """Return the exact interquartile range, or null if the series contains nulls."""
        quartiles = self._quartiles()
        return when(self.is_complete(), quartiles[2] - quartiles[0])

    def power_sum(self, power: int) -> Column:
        """Return the exact weighted sum of values raised to ``power``, or null if there are none.

        Fails the job if the sum could overflow a 64-bit integer, even with ANSI mode off.
        """
        if power not in self._power_sums:
            term = (
                self._weight if power else when(self._value.isNotNull(), self._weight)
            )
            for _ in range(power):
                term = term * self._value
            total = F.sum(term)
            if power:
                upper_bound = F.pow(self._magnitude, power) * self.power_sum(0)
                overflow_error = raise_error(
                    f"an exact sum of power {power} could overflow"
                )
                total = when(upper_bound >= 2.0**63, overflow_error).otherwise(total)
            self._power_sums[power] = total
        return self._power_sums[power]

    @cached_property
    def _magnitude(self) -> Column:
        return F.max(F.abs(self._value.cast("double")))

    def _quartiles(self) -> Column:
        return percentile(self._value, [0.25, 0.5, 0.75], self._weight)


def trend_slope(
    value: ColumnOrName, position: ColumnOrName, where: Column | None = None
) -> Column:
    """Compute the per-group least-squares slope, with intercept, of ``value`` on ``position``.

    Returns 0 if there is only one distinct position, and null if no rows match or a value is null.
    """
    x = as_column(position) if where is None else when(where, as_column(position))
    slope = when(Series(x).is_constant(), 0.0).otherwise(
        regr_slope(as_column(value), x)
    )
    return when(Series(value, where).is_complete(), nan_as_null(slope))
