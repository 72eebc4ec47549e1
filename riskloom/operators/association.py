"""Exact association measures: ROC AUC against a label and pairwise correlation."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, least, sqrt, try_divide, when

from riskloom.functions.columns import double_array
from riskloom.operators.ordering import running_totals

_MOMENT_SCHEMA = (
    "rows bigint, product double,"
    " column_a string, mean_a double, square_a double, min_a double, max_a double,"
    " column_b string, mean_b double, square_b double, min_b double, max_b double"
)
# Most non-constant columns can be detected within this many rows.
_INITIAL_SAMPLE_ROWS = 256


def area_under_curve(
    df: DataFrame, keys: Sequence[str], score: str, label: str
) -> DataFrame:
    """Compute the ROC AUC of ``score`` against a 0/1 ``label`` per group; ties count as half.

    Returns ``value_count``, ``positive_count`` and ``auc``, which is null if either class is
    absent. Uses the ranks of the distinct scores to avoid generating row pairs.
    """
    counts = (
        df.filter(F.col(score).isNotNull())
        .groupBy(*keys, score)
        .agg(
            count_if(F.col(label) == 1).alias("positives"),
            count_if(F.col(label) == 0).alias("negatives"),
        )
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    return (
        running_totals(counts, keys, [score], ["negatives"])
        .groupBy(*keys)
        .agg(
            (positives + negatives).alias("value_count"),
            positives.alias("positive_count"),
            try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
        )
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], constant_span: float = 0.0
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite.

    ``column_a`` sorts before ``column_b``. ``correlation`` is null if either column's range on
    those rows is at most ``constant_span``, and pairs with no such rows are omitted. Each task
    reduces its partition to a few moments per pair, and only those moments are shuffled.
    """
    names = sorted(columns)
    partition_fn = partial(_compute_partition_moments, names, constant_span)
    moments = df.select(double_array(names)).mapInArrow(partition_fn, _MOMENT_SCHEMA)
    n = F.col("rows")
    pair_window = Window.partitionBy("column_a", "column_b")
    # Moments are centred on each partition's means; compute their offsets from the global means.
    offsets = {
        mean: F.col(mean)
        - F.sum(n * F.col(mean)).over(pair_window) / F.sum(n).over(pair_window)
        for mean in ("mean_a", "mean_b")
    }
    a, b = F.col("mean_a"), F.col("mean_b")
    coefficient = try_divide(
        F.sum(F.col("product") + n * a * b),
        sqrt(
            F.sum(F.col("square_a") + n * a * a) * F.sum(F.col("square_b") + n * b * b)
        ),
    )
    spans = (F.max(f"max_{side}") - F.min(f"min_{side}") for side in "ab")
    both_vary = least(*spans) > constant_span
    return (
        moments.withColumns(offsets)
        .groupBy("column_a", "column_b")
        .agg(
            F.sum(n).alias("pair_count"),
            when(both_vary, coefficient).alias("correlation"),
        )
    )


def _compute_partition_moments(
    names: Sequence[str], constant_span: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's moments. Entry (i, j) describes column i where column j is finite.

    The minimum and maximum are only used to detect constant columns. They stop being updated once
    they differ by more than ``constant_span``, since further rows cannot shrink the range.
    """
    shape = (len(names), len(names))
    counts, sums, squares, products = np.zeros((4, *shape))
    mins = np.full(shape, np.inf)
    maxs = np.full(shape, -np.inf)
    # Centre each column on a typical value to limit floating-point cancellation.
    centres = np.full(len(names), np.nan)
    for batch in batches:
        values = (
            batch[0].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(names))
        )
        finite = np.isfinite(values)
        values = np.where(finite, values, np.nan)
        for j in np.flatnonzero(finite.any(axis=0) & np.isnan(centres)):
            centres[j] = np.median(values[finite[:, j], j])
        mask = finite.astype(float)
        counts += mask.T @ mask
        for chunk in np.split(values, [_INITIAL_SAMPLE_ROWS]):
            _update_min_max(
                mins, maxs, chunk, (counts > 0) & (maxs - mins <= constant_span)
            )
        shifted = np.where(finite, values - centres, 0.0)
        sums += shifted.T @ mask
        squares += (shifted * shifted).T @ mask
        products += shifted.T @ shifted

    i, j = np.nonzero(np.triu(counts, 1))
    count = counts[i, j]
    product = products[i, j] - sums[i, j] * sums[j, i] / count
    table = {"rows": count.astype(np.int64), "product": product}
    for side, col, other in (("a", i, j), ("b", j, i)):
        table |= {
            f"column_{side}": pa.array(names).take(col),
            f"mean_{side}": centres[col] + sums[col, other] / count,
            f"square_{side}": squares[col, other] - sums[col, other] ** 2 / count,
            f"min_{side}": mins[col, other],
            f"max_{side}": maxs[col, other],
        }
    yield pa.record_batch(table)


def _update_min_max(
    mins: np.ndarray, maxs: np.ndarray, values: np.ndarray, update_mask: np.ndarray
) -> None:
    """Update ``mins`` and ``maxs`` in place where ``update_mask`` is set. NaN means missing."""
    columns = np.ascontiguousarray(values.T)
    for j in np.flatnonzero(update_mask.any(axis=0)):
        idx = np.flatnonzero(update_mask[:, j])
        paired_values = columns[idx].compress(~np.isnan(columns[j]), axis=1)
        mins[idx, j] = np.fmin(
            mins[idx, j], np.fmin.reduce(paired_values, axis=1, initial=np.inf)
        )
        maxs[idx, j] = np.fmax(
            maxs[idx, j], np.fmax.reduce(paired_values, axis=1, initial=-np.inf)
        )
