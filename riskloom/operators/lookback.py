"""Per-entity features over trailing periods of a monthly history.

Rows have an integer month ``offset``, where larger is more recent. A period of k covers all
offsets >= -k. An entity with no data in a period still gets a row, with sums and counts of 0
and nulls elsewhere. See ``statistics.summarise`` for ``weight`` and ``exact``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from riskloom.functions.columns import INFINITY, sum_where, nan_as_null
from riskloom.functions.moments import EXACT_INTEGER
from riskloom.functions.scalar import ratio
from riskloom.operators.ordering import (
    SLICE,
    unbounded_frame,
    cumulative_frame,
    with_slices,
)
from riskloom.operators.statistics import (
    MeasureSpec,
    Specs,
    build_prefixed_measures,
    summarise,
)
from riskloom.operators.tables import nan_to_null

# The period that covers every row, including those with a null offset.
ALL_HISTORY = INFINITY
ALL_HISTORY_PREFIX = "all_installment_"


def in_lookback(offset: str, period: int) -> Column:
    """Return a condition that is true where the offset is within the lookback period."""
    return col(offset) >= -period


def filter_lookback(
    df: DataFrame, offset: str, period: int, or_condition: Column | bool = False
) -> DataFrame:
    """Return the rows that are within the lookback period or match ``or_condition``."""
    return df.filter(in_lookback(offset, period) | or_condition)


def period_start(offset: str, periods: Sequence[int]) -> Column:
    """Return the start offset of the shortest period covering the row, or null if none does.

    The result falls in the same periods as the row's offset, so it can be used as a grouping key.
    """
    return coalesce(*(when(in_lookback(offset, k), -k) for k in sorted(periods)))


def lookback_measures(
    offset: str, periods: Sequence[float], specs: Specs
) -> list[MeasureSpec]:
    """Build the measures of ``specs`` for each period, named ``last_{k}_{column}_{statistic}``.

    ``ALL_HISTORY`` measures use ``ALL_HISTORY_PREFIX`` instead.
    """
    measures = []
    for k in dict.fromkeys(periods):
        if k == ALL_HISTORY:
            measures += build_prefixed_measures(specs, ALL_HISTORY_PREFIX)
        else:
            measures += build_prefixed_measures(
                specs, f"last_{k}_", in_lookback(offset, k)
            )
    return measures


def lookback_stats(
    df: DataFrame,
    key: str,
    offset: str,
    periods: Sequence[float],
    specs: Specs,
    weight: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Compute ``specs`` for all periods in one aggregation. ``ALL_HISTORY`` is a valid period."""
    return summarise(
        df, [key], lookback_measures(offset, periods, specs), weight, exact
    )


def all_history_stats(
    df: DataFrame,
    key: str,
    specs: Specs,
    weight: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Compute ``specs`` over each entity's full history. No offset column is required."""
    return summarise(
        df, [key], build_prefixed_measures(specs, ALL_HISTORY_PREFIX), weight, exact
    )


def lookback_trend(
    df: DataFrame,
    key: str,
    offset: str,
    value: str,
    periods: Sequence[int],
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Compute ``{k}_period_trend_{value}``, the least-squares slope of ``value`` on row position.

    Rows are ordered newest first, then by ``tie_breakers``, so a positive slope means higher
    values in the past. The slope is 0 for one row, and null if there are no rows or any value
    is missing.
    """
    sort_cols = [*tie_breakers, value]
    history = nan_to_null(df.select(*dict.fromkeys([key, offset, *sort_cols])))
    history = history.filter(col(key).isNotNull()).withColumn("_rows", lit(1))
    sliced_df = with_slices(history, [key, desc(offset), *sort_cols])
    segments = trend_segments(sliced_df, key, offset, value, sort_cols, "_rows")
    return segments.groupBy(key).agg(*trend_aggregates(offset, value, periods, "_rows"))


def trend_segments(
    sliced_df: DataFrame,
    key: str,
    offset: str,
    value: str,
    tie_breakers: Sequence[str],
    weight: str,
    extra_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate a history into the sums ``trend_aggregates`` needs, without numbering its rows.

    Within an entity and offset, ``SLICE`` must be non-decreasing in ``tie_breakers`` order. Each
    (entity, offset, slice) segment is sorted independently and aggregated to one row, or one per
    combination of ``extra_group_cols``. Only those rows are shuffled to the entity's task. Integer
    values are summed exactly.
    """
    is_integral = isinstance(sliced_df.schema[value].dataType, IntegralType)
    row_count = col(weight).cast("long")
    weighted_value = (row_count * col(value)).cast(
        EXACT_INTEGER if is_integral else "double"
    )

    window = Window.partitionBy(key, offset, SLICE).orderBy(*tie_breakers)
    rows_after = F.sum(row_count).over(unbounded_frame(window)) - F.sum(row_count).over(
        cumulative_frame(window)
    )
    # Twice the mean position of the rows a weighted row represents, relative to the segment end.
    positioned_df = sliced_df.withColumn("_place", -2 * rows_after - row_count - 1)
    segments = positioned_df.groupBy(key, offset, SLICE, *extra_group_cols).agg(
        F.sum(row_count).alias(weight),
        F.sum(weighted_value).alias("_mass"),
        F.sum(weighted_value * col("_place")).alias("_moment"),
        bool_and(col(value).isNotNull()).alias("_complete"),
    )
    recency_window = Window.partitionBy(key).orderBy(desc_nulls_last(offset), SLICE)
    segment_end = F.sum(weight).over(
        recency_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return segments.withColumn(
        "_moment", col("_moment") + col("_mass") * (2 * segment_end)
    )


def trend_aggregates(
    offset: str, value: str, periods: Sequence[int], weight: str
) -> list[Column]:
    """Build one aggregate per period that computes an entity's slope from ``trend_segments``."""
    slopes = []
    for k in dict.fromkeys(periods):
        in_period = in_lookback(offset, k)
        row_count = sum_where(in_period, weight)
        numerator = sum_where(in_period, "_moment") - (row_count - 1) * sum_where(
            in_period, "_mass"
        )
        n = row_count.cast("double")
        slope = zeroifnull(try_divide(6 * numerator.cast("double"), n * (n * n - 1)))
        is_complete = bool_and(when(in_period, col("_complete")))
        slopes.append(
            when(is_complete, nan_as_null(slope)).alias(f"{k}_period_trend_{value}")
        )
    return slopes


def period_columns(df: DataFrame, period: int) -> list[str]:
    """Return the sorted names of a period's feature columns, those containing ``_{period}_``."""
    marker = f"_{period}_"
    return sorted(name for name in df.columns if marker in name)


def period_fractions(
    features: DataFrame, period_pairs: Sequence[tuple[int, int]]
) -> list[Column]:
    """Build the ratios of short-period to long-period features for each ``(short, long)`` pair.

    Features are matched by name, and an unmatched feature raises ``ValueError``. A missing operand
    or 0/0 gives 0; any other value divided by 0 is infinite.
    """
    fractions = []
    for short, long in period_pairs:
        short_cols, long_cols = _index_by_name_parts(
            features, short
        ), _index_by_name_parts(features, long)
        unmatched = sorted(
            (short_cols | long_cols)[parts]
            for parts in short_cols.keys() ^ long_cols.keys()
        )
        if unmatched:
            raise ValueError(
                f"no twin among periods {short} and {long} for {', '.join(unmatched)}"
            )
        if not short_cols:
            raise ValueError(f"no features of periods {short} and {long}")
        for (prefix, suffix), short_col in short_cols.items():
            fraction = zeroifnull(ratio(short_col, long_cols[prefix, suffix]))
            fractions.append(
                fraction.alias(f"{prefix}_{short}by{long}_fraction_{suffix}")
            )
    return fractions


def _index_by_name_parts(
    features: DataFrame, period: int
) -> dict[tuple[str, ...], str]:
    """Index a period's feature names by the prefix and suffix around the period."""
    return {
        tuple(name.split(f"_{period}_", 1)): name
        for name in period_columns(features, period)
    }
