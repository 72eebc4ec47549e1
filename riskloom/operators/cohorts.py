"""Declarative cohort aggregations (recipes) and per-row deviations from cohort statistics."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    get,
    grouping,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from riskloom.functions.columns import all_not_null, quoted
from riskloom.operators.joins import Lookup, null_safe_left_join
from riskloom.operators.statistics import (
    QUANTILE_STATISTICS,
    MeasureSpec,
    compute_quantile_statistics,
    validate_statistics,
)
from riskloom.operators.tables import nan_to_null, require_columns

GROUPED_BY = "grouped_by"
MEMBER_COUNT = "members"
IS_EXACT = "is_exact"

# Statistics on the same scale as a single value, so that a row can be compared with them.
COMPARABLE_STATISTICS = ("mean", "median", "max", "min")

# Statistics that can be rolled up from the partial aggregates of ``subtotal_aggregates``.
ADDITIVE_STATISTICS = ("count", "sum", "mean", "max", "min")

# A (column name, statistic name) pair.
Spec = tuple[str, str]


@dataclass(frozen=True)
class CohortAggregation:
    """The ``(column, statistic)`` pairs to compute for the cohorts defined by ``keys``.

    Features are named ``{label}_{statistic}_{column}``; the label defaults to the joined keys
    and is omitted if empty. A row with a null key belongs to no cohort.
    """

    keys: Sequence[str]
    specs: Sequence[Spec]
    label: str | None = None

    def __post_init__(self):
        if not self.keys or not self.specs:
            raise ValueError("a recipe needs at least one key and one statistic")
        validate_statistics(statistic for _, statistic in self.specs)

    def features(self) -> dict[str, Spec]:
        """Map each feature name to its column and statistic, in ``specs`` order."""
        label = "_".join(self.keys) if self.label is None else self.label
        prefix = f"{label}_" if label else ""
        return {
            f"{prefix}{stat}_{column}": (column, stat) for column, stat in self.specs
        }

    def columns(self) -> list[str]:
        """Return the required input columns."""
        return list(dict.fromkeys([*self.keys, *(column for column, _ in self.specs)]))


def add_cohort_features(
    df: DataFrame,
    recipes: Sequence[CohortAggregation],
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Append every recipe's statistics, as doubles, to the rows of their cohort.

    Statistics are computed from ``df`` unless ``statistics``, a ``cohort_statistics`` result, is
    given. All recipes share one aggregation, and ``df`` is not shuffled as long as the result is
    small enough to broadcast.
    """
    inputs = _select_inputs(df, recipes)
    names = [*df.columns, *(name for recipe in recipes for name in recipe.features())]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"repeated feature name {', '.join(duplicates)}")

    table = (
        _build_cohort_table(inputs, recipes)
        if statistics is None
        else _pivot_statistics(statistics, recipes)
    )
    cohorts = Lookup.of(table)
    outputs = list(map(quoted, df.columns))
    # Each join adds one array column. With a column per statistic, Spark's generated code for the
    # join chain grows too large for the JVM to JIT-compile, and runs four times slower.
    for index, recipe in enumerate(recipes):
        packed = f"_recipe_{index}"
        lookup = cohorts.part(partial(_select_packed_statistics, recipe, packed))
        df = lookup.attach(df, recipe.keys, key_rows=inputs)
        outputs += [
            f"get({packed}, {i}) AS {quoted(n)}"
            for i, n in enumerate(recipe.features())
        ]
    return df.selectExpr(*outputs)


def add_cohort_deviations(
    df: DataFrame, recipes: Sequence[CohortAggregation]
) -> DataFrame:
    """Append ``_diff`` (value minus statistic) and ``_abs_diff`` for existing cohort features."""
    deviations = []
    for recipe in recipes:
        for name, (column, statistic) in recipe.features().items():
            if statistic in COMPARABLE_STATISTICS:
                diff = f"nanvl({quoted(column)} - {quoted(name)}, NULL)"
                deviations.append(f"{diff} AS {quoted(f'{name}_diff')}")
                deviations.append(f"abs({diff}) AS {quoted(f'{name}_abs_diff')}")
    return df.selectExpr("*", *deviations)


def group_aggregate(df: DataFrame, recipe: CohortAggregation) -> DataFrame:
    """Return one row per cohort with its keys, ``MEMBER_COUNT`` and the recipe's statistics."""
    features = recipe.features()
    statistics = (
        f"{_statistic_sql(spec)} AS {quoted(name)}" for name, spec in features.items()
    )
    table = _build_cohort_table(_select_inputs(df, [recipe]), [recipe])
    return table.selectExpr(*map(quoted, recipe.keys), MEMBER_COUNT, *statistics)


def cohort_statistics(df: DataFrame, recipes: Sequence[CohortAggregation]) -> DataFrame:
    """Compute all statistics in long format: one ``stat_value`` per cohort and ``feature_name``.

    Keys outside a feature's grouping set are null.
    """
    table = _build_cohort_table(_select_inputs(df, recipes), recipes)
    features = [
        (recipe, *feature)
        for recipe in recipes
        for feature in recipe.features().items()
    ]
    grouping_sets = lit([_grouping_set_name(recipe.keys) for recipe, _, _ in features])
    names = lit([name for _, name, _ in features])
    values = _statistics_array(spec for _, _, spec in features)
    return (
        table.select("*", posexplode(values).alias("_feature", "stat_value"))
        .filter(get(grouping_sets, "_feature") == col(GROUPED_BY))
        .withColumn("feature_name", get(names, "_feature"))
        .select("feature_name", *_all_keys(recipes), MEMBER_COUNT, "stat_value")
    )


def subtotal_aggregates(specs: Iterable[Spec]) -> list[Column]:
    """Build the partial aggregates that ``rollup_aggregates`` needs, including ``MEMBER_COUNT``."""
    aggregates = {MEMBER_COUNT: "count(*)"}
    for column, statistic in specs:
        if statistic not in ADDITIVE_STATISTICS:
            raise ValueError(
                f"the {statistic} of a cohort does not follow from those of its parts"
            )
        if statistic == "mean":
            aggregates[_column_name((column, "total"))] = (
                f"sum(double({quoted(column)}))"
            )
            statistic = "count"
        aggregates[_column_name((column, statistic))] = f"{statistic}({quoted(column)})"
    return [
        expr(f"{aggregate} AS {quoted(name)}") for name, aggregate in aggregates.items()
    ]


def merge_subtotals(subtotals: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Merge ``subtotal_aggregates`` rows by ``grain``, dropping groups with no members."""
    names = subtotals.drop(*grain).columns
    merged = (
        expr(f"{_get_merge_function(name)}({quoted(name)}) AS {quoted(name)}")
        for name in names
    )
    return subtotals.groupBy(*grain).agg(*merged).filter(col(MEMBER_COUNT) > 0)


def subtract_subtotals(
    totals: DataFrame, removed: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Subtract the ``removed`` subtotals from ``totals`` and add an ``IS_EXACT`` flag.

    The flag is false if the removed rows held a minimum or maximum, which may now be stale, or
    most of a non-integer sum, whose rounding error would then distort the remainder.
    """
    remainders, exact_checks = [], ["true"]
    names = totals.drop(*grain).columns
    for name in names:
        total = quoted(name)
        delta = f"_part.{quoted(name)}"
        if _get_merge_function(name) == "sum":
            remainders.append(f"{total} - zeroifnull({delta}) AS {total}")
            if not isinstance(totals.schema[name].dataType, IntegralType):
                exact_checks.append(
                    f"({delta} IS NULL OR abs({delta}) <= nanvl(abs({total} - {delta}), 0))"
                )
        else:
            remainders.append(total)
            exact_checks.append(f"({delta} IS NULL OR {delta} != {total})")
    joined = totals.join(
        removed.select(*grain, struct(*names).alias("_part")), list(grain), "left"
    )
    return joined.selectExpr(
        *map(quoted, grain), *remainders, f"{' AND '.join(exact_checks)} AS {IS_EXACT}"
    )


def rollup_aggregates(outputs: Mapping[str, Spec]) -> list[Column]:
    """Build aggregates that roll subtotals up to a cohort's ``MEMBER_COUNT`` and ``outputs``."""
    aggregates = [F.sum(MEMBER_COUNT).alias(MEMBER_COUNT)]
    for name, (column, statistic) in outputs.items():
        suffixes = (statistic, "total", "count")
        subtotal, total, count = (
            quoted(_column_name((column, suffix))) for suffix in suffixes
        )
        formulas = {"mean": f"try_divide(sum({total}), sum({count}))"}
        formulas |= {func: f"{func}({subtotal})" for func in ("max", "min")}
        formula = formulas.get(statistic, f"zeroifnull(sum({subtotal}))")
        aggregates.append(expr(f"{formula} AS {quoted(name)}"))
    return aggregates


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate over several grouping sets in one scan and one shuffle.

    A null key in the result always means "not grouped by". Use ``is_grouped_by`` to filter to one
    grouping set.
    """
    distinct_sets = sorted({tuple(sorted(keys)) for keys in grouping_sets})
    all_keys = sorted({key for keys in grouping_sets for key in keys})
    set_name = concat_ws("+", *(when(grouping(key) == 0, key) for key in all_keys))
    return (
        df.groupingSets([list(keys) for keys in distinct_sets], *all_keys)
        .agg(set_name.alias(GROUPED_BY), *aggregates)
        .filter(col(GROUPED_BY) == non_null_key_names(all_keys))
    )


def is_grouped_by(keys: Sequence[str]) -> Column:
    """Return a predicate matching the ``aggregate_grouping_sets`` rows grouped by ``keys``."""
    return col(GROUPED_BY) == _grouping_set_name(keys)


def non_null_key_names(keys: Sequence[str]) -> Column:
    """Return the names of the non-null ``keys``, joined by ``+``."""
    return concat_ws("+", *(when(isnotnull(key), key) for key in keys))


def _select_inputs(df: DataFrame, recipes: Sequence[CohortAggregation]) -> DataFrame:
    columns = list(
        dict.fromkeys(name for recipe in recipes for name in recipe.columns())
    )
    require_columns(df, columns)
    return nan_to_null(df.select(*columns))


def _build_cohort_table(
    inputs: DataFrame, recipes: Sequence[CohortAggregation]
) -> DataFrame:
    """Return one row per cohort across all recipes, with a column for each distinct spec."""
    grouping_sets = [recipe.keys for recipe in recipes]
    specs = [spec for spec in _all_specs(recipes) if spec[1] not in QUANTILE_STATISTICS]
    if len(grouping_sets) > 1 and all(
        statistic in ADDITIVE_STATISTICS for _, statistic in specs
    ):
        # Pre-aggregate each row once, so only subtotals are replicated for every grouping set.
        df = inputs.groupBy(*_all_keys(recipes)).agg(*subtotal_aggregates(specs))
        aggregates = rollup_aggregates({_column_name(spec): spec for spec in specs})
    else:
        df = inputs
        aggregates = [F.count("*").alias(MEMBER_COUNT)]
        aggregates += [
            column for spec in specs for column in _measure(spec).aggregates()
        ]
    table = aggregate_grouping_sets(df, grouping_sets, aggregates)
    if specs == _all_specs(recipes):
        return table
    quantiles = _compute_cohort_quantiles(inputs, recipes)
    return null_safe_left_join(table, quantiles, [GROUPED_BY, *_all_keys(recipes)])


def _compute_cohort_quantiles(
    inputs: DataFrame, recipes: Sequence[CohortAggregation]
) -> DataFrame:
    """Compute medians and interquartile ranges for ``_build_cohort_table`` in one ranking pass."""
    keys, measures, quantile_sets = _all_keys(recipes), [], {}
    for spec in _all_specs(recipes):
        if spec[1] in QUANTILE_STATISTICS:
            grouping_sets = (
                recipe.keys for recipe in recipes if spec in recipe.features().values()
            )
            keys_by_set = {
                _grouping_set_name(set_keys): set_keys for set_keys in grouping_sets
            }
            measures.append(
                _measure(spec, col(f"_cohort.{GROUPED_BY}").isin(*keys_by_set))
            )
            quantile_sets |= keys_by_set
    memberships = (
        when(
            all_not_null(set_keys),
            struct(
                lit(name).alias(GROUPED_BY),
                *(when(lit(key in set_keys), col(key)).alias(key) for key in keys),
            ),
        )
        for name, set_keys in quantile_sets.items()
    )
    members = inputs.withColumn("_cohort", explode(array(*memberships)))
    quantiles = compute_quantile_statistics(
        members.filter(isnotnull("_cohort")), ["_cohort"], measures
    )
    return quantiles.select("_cohort.*", "*").drop("_cohort")


def _pivot_statistics(
    statistics: DataFrame, recipes: Sequence[CohortAggregation]
) -> DataFrame:
    """Pivot ``cohort_statistics`` output back to the wide format of ``_build_cohort_table``."""
    features = {
        name: spec for recipe in recipes for name, spec in recipe.features().items()
    }
    columns = []
    for spec in _all_specs(recipes):
        is_match = col("feature_name").isin(
            [name for name in features if features[name] == spec]
        )
        columns.append(
            F.max(when(is_match, col("stat_value"))).alias(_column_name(spec))
        )
    keys = _all_keys(recipes)
    return statistics.groupBy(*keys).agg(
        non_null_key_names(keys).alias(GROUPED_BY), *columns
    )


def _select_packed_statistics(
    recipe: CohortAggregation, name: str, table: DataFrame
) -> DataFrame:
    statistics = _statistics_array(recipe.features().values())
    return table.filter(is_grouped_by(recipe.keys)).select(
        *recipe.keys, statistics.alias(name)
    )


def _all_keys(recipes: Sequence[CohortAggregation]) -> list[str]:
    return sorted({key for recipe in recipes for key in recipe.keys})


def _all_specs(recipes: Sequence[CohortAggregation]) -> list[Spec]:
    return list(
        dict.fromkeys(spec for recipe in recipes for spec in recipe.features().values())
    )


def _grouping_set_name(keys: Sequence[str]) -> str:
    return "+".join(sorted(keys))


def _column_name(spec: Spec) -> str:
    return "_" + "_".join(spec)


def _get_merge_function(subtotal: str) -> str:
    statistic = subtotal.rpartition("_")[2]
    return statistic if statistic in ("max", "min") else "sum"


def _measure(spec: Spec, where: Column | None = None) -> MeasureSpec:
    column, statistic = spec
    return MeasureSpec(column, {_column_name(spec): statistic}, where)


def _statistic_sql(spec: Spec) -> str:
    return f"nanvl(double({quoted(_column_name(spec))}), NULL)"


def _statistics_array(specs: Iterable[Spec]) -> Column:
    return expr(f"array({', '.join(map(_statistic_sql, specs))})")
