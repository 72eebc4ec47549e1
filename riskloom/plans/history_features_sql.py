"""DuckDB SQL for the history features, computed without pre-aggregation."""

from collections.abc import Mapping, Sequence

from riskloom.plans.history_sql import NEWEST_FIRST
from riskloom.plans.inputs_sql import APPLICATIONS, HISTORY, quotient, series_statistics

StatisticSpecs = Mapping[str, Sequence[str]]

_COLUMN_NAMES = {
    "level": "bureau_balance_dpd_level",
    "unknown": "bureau_balance_status_unknown",
}
DEFAULT_SPECS = {
    "level": ("sum", "mean", "max", "std", "skew", "kurt"),
    "unknown": ("sum", "mean"),
}


def statistics_where(conditions: Mapping[str, str], specs: StatisticSpecs) -> str:
    """Build a subquery of per-borrower statistics for each column prefix and filter condition."""
    columns, joins = [], []
    for prefix, condition in conditions.items():
        for value_col, statistics in specs.items():
            alias = f"{prefix}_{value_col}"
            subquery = series_statistics("history", "sk_id_curr", value_col, condition)
            joins.append(f"JOIN {subquery} {alias} USING (sk_id_curr)")
            for stat in statistics:
                cast = "::BIGINT" if stat == "sum" else ""
                columns.append(
                    f'{alias}."{stat}"{cast} AS {prefix}_{_COLUMN_NAMES[value_col]}_{stat}'
                )
    return f"""(SELECT sk_id_curr, {", ".join(columns)}
        FROM (SELECT DISTINCT sk_id_curr FROM bureau) {" ".join(joins)})"""


def period_statistics(periods: Sequence[int], specs: StatisticSpecs) -> str:
    """Build a subquery of per-borrower lookback statistics."""
    return statistics_where(
        {f"last_{k}": f"months_balance >= -{k}" for k in periods}, specs
    )


def fraction_columns(pairs: Sequence[tuple[int, int]], specs: StatisticSpecs) -> str:
    """Build the select list of short-to-long-period ratios over ``period_statistics``."""
    features = sorted(
        f"{_COLUMN_NAMES[value_col]}_{stat}"
        for value_col in specs
        for stat in specs[value_col]
    )
    return ", ".join(
        f"coalesce({quotient(f'last_{short}_{feature}', f'last_{long}_{feature}')}, 0)"
        f" AS last_{short}by{long}_fraction_{feature}"
        for short, long in pairs
        for feature in features
    )


def trend_columns(periods: Sequence[int]) -> str:
    """Build the select list of per-group regression slopes of ``level`` on row number ``x``."""
    slopes = []
    for k in periods:
        n, x, y, xx, xy = (
            f"sum({term}) FILTER (months_balance >= -{k})"
            for term in ("1", "x", "level", "x * x", "x * level")
        )
        slopes.append(
            f"CASE WHEN {n} = 1 THEN 0 ELSE ({n} * {xy} - {x} * {y})::DOUBLE"
            f' / ({n} * {xx} - {x} * {x}) END AS "{k}_period_trend_bureau_balance_dpd_level"'
        )
    return ", ".join(slopes)


def _trends_subquery(periods: Sequence[int]) -> str:
    return f"""(SELECT sk_id_curr, {trend_columns(periods)}
        FROM (SELECT *, row_number() OVER ({NEWEST_FIRST}) AS x FROM history)
        GROUP BY sk_id_curr)"""


HISTORY_FEATURES = f"""
WITH {APPLICATIONS}, {HISTORY}
SELECT * FROM (SELECT sk_id_curr FROM applications) LEFT JOIN (
    SELECT *, {fraction_columns([(6, 12)], DEFAULT_SPECS)}
    FROM {period_statistics([6, 12], DEFAULT_SPECS)} JOIN {_trends_subquery([6])} USING (sk_id_curr)
) USING (sk_id_curr)"""

ALL_HISTORY_STATS = f"""
WITH {HISTORY} SELECT * FROM {statistics_where({"all_installment": "true"}, DEFAULT_SPECS)}"""

_LOOKBACKS = {f"last_{k}": f"months_balance >= -{k}" for k in (6, 12)}
_MEAN = "bureau_balance_dpd_level_mean"

RECENT_VS_LIFETIME_DELINQUENCY = f"""
WITH {HISTORY}
SELECT *, last_6_{_MEAN} - all_installment_{_MEAN} AS last_6_level_shift,
       last_12_{_MEAN} - all_installment_{_MEAN} AS last_12_level_shift
FROM {statistics_where(_LOOKBACKS | {"all_installment": "true"}, DEFAULT_SPECS)}"""

LOOKBACK_ORDER_STATS = f"""
WITH {HISTORY}
SELECT * FROM {period_statistics([6, 12], {"level": ("min", "count", "median", "iqr")})}"""

_IN_PERIOD = "months_balance >= -period"

MULTI_PERIOD_LOOKBACK_STATS = f"""
WITH {HISTORY}, periods AS (SELECT *, unnest([1, 3, 6, 12, 24, 60]) AS period FROM history)
SELECT sk_id_curr, period, l."count" AS row_count, l."sum"::BIGINT AS level_sum,
       l."mean" AS level_mean, l."max" AS level_max, l."std" AS level_std, l."skew" AS level_skew,
       l."kurt" AS level_kurt, u."sum"::BIGINT AS unknown_sum, u."mean" AS unknown_mean
FROM {series_statistics("periods", "sk_id_curr, period", "level", _IN_PERIOD)} l
JOIN {series_statistics("periods", "sk_id_curr, period", "unknown", _IN_PERIOD)} u
USING (sk_id_curr, period)"""

MULTI_PERIOD_TRENDS = (
    f"WITH {HISTORY} SELECT * FROM {_trends_subquery([6, 12, 24, 60])}"
)

_FRACTION_SPECS = {"level": ("sum", "mean", "max", "std"), "unknown": ("sum", "mean")}

MULTI_PERIOD_FRACTIONS = f"""
WITH {HISTORY}
SELECT sk_id_curr, {fraction_columns([(3, 12), (6, 24), (12, 60)], _FRACTION_SPECS)}
FROM {period_statistics([3, 6, 12, 24, 60], _FRACTION_SPECS)}"""
