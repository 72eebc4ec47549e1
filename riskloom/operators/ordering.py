"""Order-dependent operators for groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
table into slices of similar size, regardless of group boundaries, apply the window within each
slice, and combine the results using per-slice subtotals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from riskloom.functions.columns import ColumnOrName, all_not_null
from riskloom.session import checkpoint

SLICE = "_slice"


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from a partition's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows in a partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_slices(
    df: DataFrame, order: Sequence[ColumnOrName], slices: int | None = None
) -> DataFrame:
    """Range-partition evenly and add ``SLICE``, a partition ID that is non-decreasing in ``order``.

    Equal rows may fall in adjacent slices. Boundaries are resampled each time the DataFrame is
    evaluated, so read the result once or checkpoint it. If ``slices`` is omitted, Spark sizes the
    slices by their compressed bytes.
    """
    partition_args = [slices] if slices else []
    partitioned_df = df.withColumn(SLICE, spark_partition_id()).repartitionByRange(
        *partition_args, *order, SLICE
    )
    return partitioned_df.withColumn(SLICE, spark_partition_id())


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Compute running aggregates per group, sorted by ``order``. Rows with a null key are dropped.

    Each column in ``sums`` must be non-null, and gets an inclusive running sum ``{name}_so_far``
    and a group total ``{name}_total``. Each in ``maxima`` gets a running maximum ``{name}_so_far``.
    """
    sliced_df = checkpoint(
        with_slices(df.filter(all_not_null(keys)), [*keys, *order], slices)
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    preceding_slices = col("_earlier")
    other_slices = col("_elsewhere")
    slice_exprs, group_exprs = {}, {}
    for name in sums:
        running_col = f"{name}_so_far"
        total_col = f"{name}_total"
        slice_exprs[running_col] = F.sum(name).over(cumulative_frame(slice_window))
        slice_exprs[total_col] = F.sum(name).over(unbounded_frame(slice_window))
        group_exprs[running_col] = col(running_col) + zeroifnull(preceding_slices[name])
        group_exprs[total_col] = col(total_col) + zeroifnull(other_slices[name])
    for name in maxima:
        running_col = f"{name}_so_far"
        slice_exprs[running_col] = F.max(name).over(cumulative_frame(slice_window))
        group_exprs[running_col] = greatest(running_col, preceding_slices[name])
    return (
        sliced_df.withColumns(slice_exprs)
        .join(
            broadcast(_partition_offsets(sliced_df, keys, sums, maxima)),
            [*keys, SLICE],
            "left",
        )
        .select(
            *df.columns, *(column.alias(name) for name, column in group_exprs.items())
        )
    )


def recency_index(
    df: DataFrame,
    key: str,
    offset: str,
    tie_breakers: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add a zero-based ``recency_index`` per entity, ordered newest first, null offsets last."""
    order = [desc_nulls_last(offset), *tie_breakers]
    rows = df.withColumn("_rows", lit(1))
    numbered_df = running_totals(rows, [key], order, ["_rows"], slices=slices)
    return numbered_df.select(
        *df.columns, (col("_rows_so_far") - 1).alias("recency_index")
    )


def sort_history(
    df: DataFrame, key: str, offset: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Sort by entity, then newest first with null offsets last. A long history spans partitions."""
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(
        key, desc_nulls_last(offset), *tie_breakers, "_origin"
    ).drop("_origin")


def _partition_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """For each group and slice, aggregate the group's preceding slices and all its other slices.

    Only a slice's first and last groups can span slices, so the result has at most two rows per
    shuffle partition, regardless of table size. Interior groups are not aggregated.
    """
    boundary_keys = sliced_df.groupBy(SLICE).agg(
        explode(array(F.min(keys[0]), F.max(keys[0])))
    )
    boundary_rows = sliced_df.join(
        broadcast(boundary_keys.drop(SLICE).toDF(keys[0])), keys[0], "left_semi"
    )
    subtotals = boundary_rows.groupBy(*keys, SLICE).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    window = Window.partitionBy(*keys).orderBy(SLICE)
    preceding_slices = struct(
        *(F.sum(name).over(preceding_frame(window)).alias(name) for name in sums),
        *(F.max(name).over(preceding_frame(window)).alias(name) for name in maxima),
    )
    other_slices = struct(
        *(
            (F.sum(name).over(unbounded_frame(window)) - col(name)).alias(name)
            for name in sums
        )
    )
    return subtotals.select(
        *keys,
        SLICE,
        preceding_slices.alias("_earlier"),
        other_slices.alias("_elsewhere"),
        count("*").over(unbounded_frame(window)).alias("_slices"),
    ).filter("_slices > 1")
