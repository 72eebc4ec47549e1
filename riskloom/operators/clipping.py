"""Outlier-robust group means using iterative sigma clipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from riskloom.functions.columns import all_not_null, as_double, is_finite
from riskloom.operators.joins import Lookup
from riskloom.session import checkpoint


def clipped_means(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    sigmas: float = 3.0,
    max_passes: int = 30,
) -> DataFrame:
    """Compute the mean of each group's finite values before and after sigma clipping.

    Each pass removes the remaining values more than ``sigmas`` sample standard deviations from
    their mean, using one Spark aggregation over the groups that still have outliers.
    """
    value, frequency = col("value"), col("copies")
    value_counts = checkpoint(
        df.select(*keys, as_double(column).alias("value"))
        .filter(all_not_null(keys) & is_finite(value))
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
    )
    group_stats = Lookup.of(
        value_counts.groupBy(*keys).agg(
            F.sum(frequency).alias("value_count"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("raw_mean"),
            percentile_approx(value, 0.5, 100).alias("pivot"),
        )
    )
    medians = group_stats.part(lambda table: table.select(*keys, "pivot"))
    clipped = _clip_iteratively(value_counts, medians, keys, sigmas, max_passes)
    return group_stats.table.drop("pivot").join(clipped, list(keys))


def _clip_iteratively(
    value_counts: DataFrame,
    medians: Lookup,
    keys: Sequence[str],
    sigmas: float,
    max_passes: int,
) -> DataFrame:
    """Remove outliers until every group converges or ``max_passes`` is reached.

    A group's remaining values always form a range, so its state between passes is a single row.
    """
    value, frequency = col("value"), col("copies")
    # Centre the sums on the median to preserve precision once the outliers are removed.
    offset = value - col("pivot")
    count = F.sum(frequency)
    shift = F.sum(offset * frequency) / count

    def compute_stats(remaining: DataFrame) -> DataFrame:
        return remaining.groupBy(*keys, "pivot").agg(
            count.alias("kept_count"),
            (col("pivot") + shift).alias("clipped_mean"),
            (F.sum(offset * offset * frequency) - count * shift * shift).alias(
                "squares"
            ),
            F.min(value).alias("kept_min"),
            F.max(value).alias("kept_max"),
        )

    def is_outlier(candidate: Column) -> Column:
        diff = candidate - col("clipped_mean")
        return diff * diff * (col("kept_count") - 1) > sigmas**2 * col("squares")

    low, high = col("kept_min"), col("kept_max")
    has_outliers = (low < high) & (is_outlier(low) | is_outlier(high))
    state = Lookup.of(compute_stats(medians.attach(value_counts, keys, "inner")))
    for _ in range(max_passes):
        active = state.part(lambda table: table.filter(has_outliers))
        if active.table.isEmpty():
            break
        remaining = active.attach(value_counts, keys, "inner").filter(
            value.between(low, high)
        )
        updated_stats = compute_stats(remaining.filter(~is_outlier(value)))
        state = Lookup.of(updated_stats.unionByName(state.table.filter(~has_outliers)))
    return state.table.drop("pivot", "squares", "kept_min")
