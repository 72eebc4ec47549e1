"""DuckDB reference queries for the application features."""

from collections.abc import Sequence

from riskloom.operators.cohorts import CohortAggregation
from riskloom.plans.applications import COHORT_KEYS, RECIPES
from riskloom.plans.inputs_sql import (
    APPLICATIONS,
    SENTINELS_TO_NULL,
    SUBMISSIONS,
    quotient,
)

_SCORES = "[ext_source_1, ext_source_2, ext_source_3]"
_ADULTS = "cnt_fam_members - cnt_children"

ROW_FORMULAS = {
    "annuity_income_percentage": quotient("amt_annuity", "amt_income_total"),
    "car_to_birth_ratio": quotient("own_car_age", "days_birth"),
    "car_to_employ_ratio": quotient("own_car_age", "days_employed"),
    "children_ratio": quotient("cnt_children", "cnt_fam_members"),
    "credit_to_annuity_ratio": quotient("amt_credit", "amt_annuity"),
    "credit_to_goods_ratio": quotient("amt_credit", "amt_goods_price"),
    "credit_to_income_ratio": quotient("amt_credit", "amt_income_total"),
    "days_employed_percentage": quotient("days_employed", "days_birth"),
    "income_credit_percentage": quotient("amt_income_total", "amt_credit"),
    "income_per_child": quotient("amt_income_total", "1 + cnt_children::BIGINT"),
    "income_per_person": quotient("amt_income_total", "cnt_fam_members"),
    "payment_rate": quotient("amt_annuity", "amt_credit"),
    "phone_to_birth_ratio": quotient("days_last_phone_change", "days_birth"),
    "phone_to_employ_ratio": quotient("days_last_phone_change", "days_employed"),
    "cnt_non_child": _ADULTS,
    "child_to_non_child_ratio": quotient("cnt_children", _ADULTS),
    "income_per_non_child": quotient("amt_income_total", _ADULTS),
    "credit_per_person": quotient("amt_credit", "cnt_fam_members"),
    "credit_per_child": quotient("amt_credit", "1 + cnt_children::BIGINT"),
    "credit_per_non_child": quotient("amt_credit", _ADULTS),
    "external_sources_weighted": "2 * ext_source_1 + 3 * ext_source_2 + 4 * ext_source_3",
    "short_employment": "CASE WHEN days_employed < -2000 THEN 1 ELSE 0 END",
    "young_age": "CASE WHEN days_birth < -14000 THEN 1 ELSE 0 END",
    "external_sources_min": f"list_min({_SCORES})",
    "external_sources_max": f"list_max({_SCORES})",
    "external_sources_sum": f"coalesce(list_sum({_SCORES}), 0)",
    "external_sources_mean": f"list_avg({_SCORES})",
    "external_sources_nanmedian": f"list_median({_SCORES})",
}


def row_columns(*names: str) -> str:
    """Build the select list for the named row features (default: all)."""
    return ", ".join(
        f"{ROW_FORMULAS[name]} AS {name}" for name in names or ROW_FORMULAS
    )


def statistic(column: str, stat: str, window: str = "") -> str:
    """Build a window or group aggregate that computes a cohort statistic as a double."""
    expression = f"{stat}({column}::DOUBLE) {window}"
    return f"coalesce({expression}, 0)" if stat == "sum" else expression


def cohort_columns(recipes: Sequence[CohortAggregation]) -> str:
    """Build the select list for the recipes' cohort statistics using window functions."""
    return ", ".join(
        f"CASE WHEN {keys_not_null(recipe.keys)}"
        f" THEN {statistic(*spec, 'OVER (PARTITION BY ' + ', '.join(recipe.keys) + ')')}"
        f" END AS {name}"
        for recipe in recipes
        for name, spec in recipe.features().items()
    )


def deviation_columns(recipes: Sequence[CohortAggregation]) -> str:
    """Build the select list for deviations from all cohort statistics except sums."""
    return ", ".join(
        f"{column} - {name} AS {name}_diff, abs({column} - {name}) AS {name}_abs_diff"
        for recipe in recipes
        for name, (column, stat) in recipe.features().items()
        if stat != "sum"
    )


def keys_not_null(keys: Sequence[str]) -> str:
    """Build the cohort membership predicate: all ``keys`` must be non-null."""
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def cohort_statistics_subquery(recipe: CohortAggregation, table: str) -> str:
    """Build a subquery returning the keys and statistics for each cohort in ``recipe``."""
    columns = (
        f"{statistic(*spec)} AS {name}" for name, spec in recipe.features().items()
    )
    return f"(SELECT {', '.join([*recipe.keys, *columns])} FROM {table} GROUP BY ALL)"


APPLICATION_FEATURES = f"""
WITH {APPLICATIONS}
SELECT *, {deviation_columns(RECIPES)}
FROM (SELECT * EXCLUDE (target), {row_columns()}, {cohort_columns(RECIPES)} FROM applications)"""

APPLICATION_ROW_FEATURES = f"""
WITH {APPLICATIONS} SELECT sk_id_curr, type, {row_columns()} FROM applications"""

_COHORT_ROWS = " UNION ALL BY NAME ".join(
    f"""SELECT '{name}' AS feature_name, {", ".join(recipe.keys)}, count(*) AS member_count,
               {statistic(*spec)} AS stat_value
        FROM applications WHERE {keys_not_null(recipe.keys)} GROUP BY ALL"""
    for recipe in RECIPES
    for name, spec in recipe.features().items()
)

COHORT_STATISTICS_TABLE = f"""
WITH {APPLICATIONS}
SELECT feature_name, {", ".join(COHORT_KEYS)}, member_count, stat_value FROM ({_COHORT_ROWS})"""

_COHORT_JOINS = " ".join(
    f"LEFT JOIN {cohort_statistics_subquery(recipe, 'applications')} USING ({', '.join(recipe.keys)})"
    for recipe in RECIPES
)

SUBMISSION_FEATURES = f"""
WITH {APPLICATIONS}, {SUBMISSIONS}
SELECT *, {deviation_columns(RECIPES)}
FROM (SELECT *, {row_columns()} FROM (SELECT {SENTINELS_TO_NULL} FROM submissions)) {_COHORT_JOINS}"""
