"""Frequency-weighted standard deviation, skewness and kurtosis from exact integer power sums.

Results are independent of partitioning, and a statistic that is mathematically zero is exactly 0,
which matters when it is used as a denominator. Aggregate with ``moment_sums`` first, then pass
the result to the other functions to compute each statistic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sqrt, struct, try_divide, when

from riskloom.functions.series import CONSTANT_KURT, CONSTANT_SKEW, WeightedSeries

EXACT_INTEGER = "decimal(38,0)"

# Relative rounding error of a short sum of products of doubles.
_ROUNDING_ERROR = 2e-15


def moment_sums(series: WeightedSeries, order: int) -> Column:
    """Aggregate the sums needed to compute moments up to ``order``.

    Field ``c{k}`` is n^2 * cov(x, x^(k - 1)). The subtraction uses exact arithmetic to limit
    floating-point cancellation in the formulas below.
    """
    sums = [series.power_sum(power) for power in range(order + 1)]
    n = sums[0].cast(EXACT_INTEGER)
    total = sums[1].cast(EXACT_INTEGER)
    covariances = (
        (n * sums[k] - total * sums[k - 1]).cast("double").alias(f"c{k}")
        for k in range(2, order + 1)
    )
    return struct(
        series.is_complete().alias("complete"),
        sums[0].cast("double").alias("n"),
        sums[1].cast("double").alias("total"),
        *covariances,
    )


def std_of(sums: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    n = sums["n"]
    return sqrt(try_divide(sums["c2"], n * (n - 1)))


def skew_of(sums: Column) -> Column:
    """Return the population skewness, or null if the series contains nulls."""
    n, total, c2, c3 = (sums[field] for field in ("n", "total", "c2", "c3"))
    numerator = _difference_or_zero(n * c3, 2 * total * c2)
    return _shape(sums, try_divide(numerator, F.pow(c2, 1.5)), CONSTANT_SKEW)


def kurt_of(sums: Column) -> Column:
    """Return the population excess kurtosis, or null if the series contains nulls."""
    n, total, c2, c3, c4 = (sums[field] for field in ("n", "total", "c2", "c3", "c4"))
    denominator = c2 * c2
    numerator = _difference_or_zero(
        n * n * c4 + 3 * total * total * c2, 3 * (n * total * c3 + denominator)
    )
    return _shape(sums, try_divide(numerator, denominator), CONSTANT_KURT)


# Maps each statistic to its required moment order and the function that computes it.
MOMENT_STATISTICS = {"std": (2, std_of), "skew": (3, skew_of), "kurt": (4, kurt_of)}


def _shape(sums: Column, statistic: Column, fallback: float) -> Column:
    return when(sums["complete"], coalesce(statistic, lit(fallback)))


def _difference_or_zero(left: Column, right: Column) -> Column:
    """Return ``left - right``, or exactly 0 if the difference is within rounding error."""
    diff = left - right
    return when(F.abs(diff) > _ROUNDING_ERROR * F.abs(left), diff).otherwise(0.0)
