"""Named statistics per group, including exact medians and interquartile ranges."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from riskloom.functions.columns import (
    all_not_null,
    as_column,
    as_double,
    quoted,
    nan_as_null,
)
from riskloom.functions.moments import MOMENT_STATISTICS, moment_sums
from riskloom.functions.series import Series, WeightedSeries
from riskloom.operators.ordering import running_totals
from riskloom.operators.tables import nan_to_null, require_columns

QUANTILE_STATISTICS = ("iqr", "median")
STATISTICS = (
    "sum",
    "mean",
    "max",
    "min",
    "std",
    "count",
    "skew",
    "kurt",
    *QUANTILE_STATISTICS,
)

# Maps each column to the names of the statistics to compute.
Specs = Mapping[str, Sequence[str]]


def validate_statistics(names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any names that are not in ``STATISTICS``."""
    unknown = [name for name in names if name not in STATISTICS]
    if unknown:
        raise ValueError(
            f"unknown statistic {', '.join(unknown)}; choose from {STATISTICS}"
        )


@dataclass(frozen=True, eq=False)
class MeasureSpec:
    """Statistics to compute for one column over rows matching ``where``, keyed by output name."""

    column: str
    outputs: Mapping[str, str]
    where: Column | None = None

    def __post_init__(self):
        validate_statistics(self.outputs.values())

    def quantile_outputs(self) -> dict[str, str]:
        """Return the quantile-based outputs, which require sorted values."""
        return {
            name: stat
            for name, stat in self.outputs.items()
            if stat in QUANTILE_STATISTICS
        }

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions for the non-quantile outputs."""
        series = Series(self.column, self.where)
        return [
            getattr(series, stat)().alias(name)
            for name, stat in self.outputs.items()
            if stat not in QUANTILE_STATISTICS
        ]


def build_prefixed_measures(
    specs: Specs, prefix: str, where: Column | None = None
) -> list[MeasureSpec]:
    """Build measures from ``specs``, with outputs named ``{prefix}{column}_{statistic}``."""
    return [
        MeasureSpec(
            column, {f"{prefix}{column}_{stat}": stat for stat in statistics}, where
        )
        for column, statistics in specs.items()
    ]


def compute_entity_stats(
    df: DataFrame,
    key: str,
    specs: Specs,
    prefix: str = "",
    weight: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Compute each statistic in ``specs`` per entity, as ``{prefix}{column}_{statistic}``."""
    return summarise(df, [key], build_prefixed_measures(specs, prefix), weight, exact)


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[MeasureSpec],
    weight: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Aggregate ``measures`` into one row per group. Rows with a null key are excluded.

    Delegates to ``summarise_weighted`` if ``weight`` or ``exact`` is set. That supports only small
    integers, but returns exactly 0 for zero skewness, which is required if it is used as a divisor.
    """
    if weight:
        return summarise_weighted(df, keys, measures, weight)
    if exact:
        return summarise_weighted(
            df.withColumn("_rows", lit(1)), keys, measures, "_rows"
        )
    columns = [*keys, *(measure.column for measure in measures)]
    require_columns(df, columns)
    valid_df = nan_to_null(df, columns).filter(all_not_null(keys))
    aggregates = [
        aggregate for measure in measures for aggregate in measure.aggregates()
    ]
    summary = nan_to_null(valid_df.groupBy(*keys).agg(count("*"), *aggregates))
    if any(measure.quantile_outputs() for measure in measures):
        summary = summary.join(
            compute_quantile_statistics(valid_df, keys, measures), list(keys), "left"
        )
    output_columns = [
        *keys,
        *(name for measure in measures for name in measure.outputs),
    ]
    return summary.selectExpr(*map(quoted, output_columns))


def summarise_weighted(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[MeasureSpec],
    weight: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Summarise small-integer columns per group, using ``weight`` as a frequency weight.

    All statistics and the extra aggregates in ``also`` are computed in a single aggregation.
    """
    columns = [measure.column for measure in measures]
    require_columns(df, [*keys, *columns, weight])
    if not all(isinstance(df.schema[name].dataType, IntegralType) for name in columns):
        raise ValueError("weighted statistics need integer columns")

    aggregates, outputs = [], []
    for index, measure in enumerate(measures):
        series = WeightedSeries(measure.column, weight, measure.where)
        sums_column, highest_order = f"_sums_{index}", 0
        for name, statistic in measure.outputs.items():
            if statistic in MOMENT_STATISTICS:
                order, formula = MOMENT_STATISTICS[statistic]
                highest_order = max(highest_order, order)
                outputs.append(formula(as_column(sums_column)).alias(name))
            else:
                aggregates.append(getattr(series, statistic)().alias(name))
                outputs.append(quoted(name))
        if highest_order:
            aggregates.append(moment_sums(series, highest_order).alias(sums_column))
    summary = df.filter(all_not_null(keys)).groupBy(*keys).agg(*aggregates, *also)
    extra_columns = summary.columns[len(keys) + len(aggregates) :]
    return summary.select(*keys, *outputs, *map(quoted, extra_columns))


def compute_quantile_statistics(
    df: DataFrame, keys: Sequence[str], measures: Sequence[MeasureSpec]
) -> DataFrame:
    """Compute the exact medians and interquartile ranges in ``measures`` per non-empty group.

    Rows are pre-aggregated into value counts and ranked in chunks, so no task holds all of a
    group's values. The median ignores nulls; the interquartile range is null if any value is null.
    """
    measures = [measure for measure in measures if measure.quantile_outputs()]
    measure_structs = [
        struct(
            lit(index).alias("_measure"),
            as_double(measure.column).alias("_value"),
            (lit(True) if measure.where is None else measure.where).alias("_covered"),
        )
        for index, measure in enumerate(measures)
    ]
    value_counts = (
        df.select(*keys, inline(array(*measure_structs)))
        .filter("_covered")
        .groupBy(*keys, "_measure", "_value")
        .agg(count("_value").alias("_values"))
    )
    cumulative_counts = running_totals(
        value_counts, [*keys, "_measure"], ["_value"], ["_values"]
    )

    outputs = []
    for index, measure in enumerate(measures):
        measure_filter = col("_measure") == index
        for name, statistic in measure.quantile_outputs().items():
            if statistic == "median":
                value = _quantile(0.5, measure_filter)
            else:
                iqr = _quantile(0.75, measure_filter) - _quantile(0.25, measure_filter)
                value = when(Series("_value", measure_filter).is_complete(), iqr)
            outputs.append(nan_as_null(value).alias(name))
    return cumulative_counts.groupBy(*keys).agg(*outputs)


def _quantile(probability: float, where: Column) -> Column:
    """Aggregate cumulative counts into the interpolated value at ``probability * (n - 1)``."""
    position = (col("_values_total") - 1) * probability
    lower = Series("_value", where & (col("_values_so_far") > floor(position))).min()
    upper = Series("_value", where & (col("_values_so_far") > ceil(position))).min()
    fraction = Series(position - floor(position), where).max()
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
