"""Exact medians of many columns for overlapping cohorts.

Each column is range-partitioned into *slices*, and a value is shuffled only once however many
cohorts it belongs to. The first pass counts values per slice and cohort to find the slices holding
each cohort's middle ranks. The second selects the values at those ranks. No task has to hold a
whole cohort or column.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    percentile_approx,
    shiftright,
    when,
)

from riskloom.functions.columns import as_double
from riskloom.operators.ordering import unbounded_frame, cumulative_frame

_SLICE_KEYS = ["position", "slice"]
_SLICE_FIELDS = "position long, slice long"
_VALUES_PER_SLICE = 500_000


def compute_slice_boundaries(
    df: DataFrame, columns: Sequence[str]
) -> list[list[float]]:
    """Compute approximate slice boundaries for each column. They affect only load balancing."""
    num_slices = math.ceil(df.count() / _VALUES_PER_SLICE)
    if num_slices < 2:
        return [[] for _ in columns]
    quantiles = [i / num_slices for i in range(1, num_slices)]
    exprs = (
        percentile_approx(as_double(name), quantiles, 20 * num_slices)
        for name in columns
    )
    return [boundaries or [] for boundaries in df.agg(*exprs).first()]


def overlapping_medians(
    row_groups: DataFrame, cuts: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute the ``median`` for each ``cohort`` and column ``position`` that has values.

    Each record in ``row_groups`` holds ``rows``, each an array with one double per column, and the
    ``cohorts`` they all belong to: one ID per grouping, or -1 for none. Cohort IDs must be unique
    across groupings. Null and NaN values are skipped. ``cuts`` holds each column's boundaries from
    ``compute_slice_boundaries``.
    """
    runs = row_groups.select("cohorts", "rows").mapInArrow(
        partial(_count_slice_values, cuts),
        f"{_SLICE_FIELDS}, cohorts array<long>, values array<double>, copies array<long>",
    )
    # Slices are small but compute-heavy, so Spark must not choose the partition count by size.
    num_partitions = sum(len(boundaries) + 1 for boundaries in cuts)
    runs = runs.repartition(num_partitions, *_SLICE_KEYS)
    counts = runs.groupBy(*_SLICE_KEYS).applyInArrow(
        _count, f"{_SLICE_FIELDS}, way long, cohort long, held long"
    )

    window = Window.partitionBy("cohort", "position").orderBy("slice")
    offset = F.sum("held").over(cumulative_frame(window)) - col("held")
    total = F.sum("held").over(unbounded_frame(window))
    median_ranks = array(
        shiftright(total - 1, 1) - offset, shiftright(total, 1) - offset
    )
    target_ranks = (
        counts.withColumn("ranks", array_distinct(median_ranks))
        .withColumn("rank", explode("ranks"))
        .filter("rank >= 0 AND rank < held")
        .select(
            *(col(name).alias(name) for name in _SLICE_KEYS), "way", "cohort", "rank"
        )
        .repartition(num_partitions, *_SLICE_KEYS)
    )
    cogrouped = runs.groupBy(*_SLICE_KEYS).cogroup(target_ranks.groupBy(*_SLICE_KEYS))
    middle_values = cogrouped.applyInArrow(
        _select_values_at_ranks, "cohort long, position long, value double"
    )
    low, high = F.min("value"), F.max("value")
    median = when(low == high, low).otherwise(low * 0.5 + high * 0.5)
    return middle_values.groupBy("cohort", "position").agg(median.alias("median"))


def _count_slice_values(
    cuts: Sequence[Sequence[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted run of distinct values and their counts per row group, column and slice."""
    for batch in batches:
        parent_indices = pc.list_parent_indices(batch["rows"]).to_numpy()
        matrix = _flatten_to_numpy(batch["rows"].flatten()).reshape(-1, len(cuts))
        for position, column in enumerate(matrix.T):
            valid_idx = np.flatnonzero(~np.isnan(column))
            order = valid_idx[
                np.lexsort((column[valid_idx], parent_indices[valid_idx]))
            ]
            value_starts = _run_starts(parent_indices[order], column[order])
            group_ids = parent_indices[order[value_starts]]
            values = column[order[value_starts]]
            slice_ids = np.searchsorted(cuts[position], values)
            run_starts = _run_starts(group_ids, slice_ids)
            offsets = pa.array(np.append(run_starts, len(values)), pa.int32())
            yield pa.record_batch(
                {
                    "position": np.full(len(run_starts), position),
                    "slice": slice_ids[run_starts],
                    "cohorts": batch["cohorts"].take(group_ids[run_starts]),
                    "values": pa.ListArray.from_arrays(offsets, values),
                    "copies": pa.ListArray.from_arrays(
                        offsets, np.diff(value_starts, append=len(order))
                    ),
                }
            )


def _count(runs: pa.Table) -> pa.Table:
    """Count the values per cohort in one slice."""
    cohorts = _flatten_to_numpy(runs["cohorts"]).reshape(len(runs), -1)
    run_sizes = np.bincount(
        _run_indices(runs), _flatten_to_numpy(runs["copies"])
    ).astype(np.int64)
    run, grouping = np.nonzero(cohorts >= 0)
    counts = pa.table(
        {"way": grouping, "cohort": cohorts[run, grouping], "held": run_sizes[run]}
    )
    sums = counts.group_by(["way", "cohort"], use_threads=False).aggregate(
        [("held", "sum")]
    )
    keys = {name: pa.repeat(runs[name][0], len(sums)) for name in _SLICE_KEYS}
    return pa.table(
        keys | {"way": sums["way"], "cohort": sums["cohort"], "held": sums["held_sum"]}
    )


def _select_values_at_ranks(runs: pa.Table, wanted: pa.Table) -> pa.Table:
    """Select the value at each rank in ``wanted``. Ranks are per cohort within one slice."""
    order = np.argsort(_flatten_to_numpy(runs["values"]))
    values, counts = (
        _flatten_to_numpy(runs[name])[order] for name in ("values", "copies")
    )
    run_ids = _run_indices(runs)[order]
    positions = np.arange(len(order))
    groupings, cohorts, ranks = (
        wanted[name].to_numpy() for name in ("way", "cohort", "rank")
    )
    memberships = _flatten_to_numpy(runs["cohorts"]).reshape(len(runs), -1)
    selected = np.empty(len(wanted))
    for grouping in np.unique(groupings):
        unique_cohorts, cohort_codes = np.unique(
            memberships[:, grouping], return_inverse=True
        )
        # Sorting a bit-packed (cohort, position) key is much faster than a stable argsort.
        packed_keys = np.sort(cohort_codes[run_ids] << 32 | positions)
        cohort_order = packed_keys & 0xFFFFFFFF
        mask = groupings == grouping
        cum_counts = np.append(0, counts[cohort_order].cumsum())
        starts = np.searchsorted(
            packed_keys, np.searchsorted(unique_cohorts, cohorts[mask]) << 32
        )
        indices = (
            np.searchsorted(cum_counts, cum_counts[starts] + ranks[mask], side="right")
            - 1
        )
        selected[mask] = values[cohort_order[indices]]
    return pa.table(
        {"cohort": cohorts, "position": wanted["position"], "value": selected}
    )


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def _run_indices(runs: pa.Table) -> np.ndarray:
    return np.repeat(
        np.arange(len(runs)), pc.list_value_length(runs["values"]).to_numpy()
    )


def _run_starts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(first), bool)
    is_run_start[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return np.flatnonzero(is_run_start)
