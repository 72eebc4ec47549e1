"""DuckDB SQL queries for the feature screening reports."""

from riskloom.plans.applications_sql import row_columns
from riskloom.plans.inputs_sql import (
    APPLICATIONS,
    HISTORY,
    LEVEL_MEANS,
    unpivot_subquery,
)
from riskloom.sources.schemas import NUMERIC_COLUMNS

_KEYS = (
    "code_gender",
    "name_education_type",
    "occupation_type",
    "reg_city_not_work_city",
)
_USED_KEYS = ", ".join(
    f"CASE WHEN grouping({key}) = 0 THEN '{key}' END" for key in _KEYS
)
_NO_NULL_KEY = " AND ".join(
    f"(grouping({key}) = 1 OR {key} IS NOT NULL)" for key in _KEYS
)
_OUTCOME_AGGREGATES = "count(*) AS applicants, sum(target)::BIGINT AS defaults, avg(target) AS default_rate"

COHORT_DEFAULT_RATE_CUBE = f"""
WITH {APPLICATIONS}
SELECT coalesce(nullif(concat_ws('+', {_USED_KEYS}), ''), 'all') AS grouped_by, {", ".join(_KEYS)},
       {_OUTCOME_AGGREGATES}, avg(target) / (SELECT nullif(avg(target), 0) FROM application_train) AS lift
FROM applications WHERE type = 1 GROUP BY CUBE ({", ".join(_KEYS)})
HAVING count(*) > 0 AND {_NO_NULL_KEY}"""

SCORE_BAND_DEFAULT_RATES = f"""
WITH {APPLICATIONS},
banded AS (
    SELECT *, CASE WHEN value IS NULL THEN 0 ELSE
        1 + 10 * (rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) - 1)
            // count(value) OVER (PARTITION BY column_name) END::INTEGER AS band
    FROM {unpivot_subquery("applications", "target", ["ext_source_1", "ext_source_2", "ext_source_3"])}
    WHERE target IS NOT NULL)
SELECT column_name AS score_name, band, {_OUTCOME_AGGREGATES},
       min(value) AS min_score, max(value) AS max_score
FROM banded GROUP BY column_name, band"""

HISTORY_COVERAGE_DEFAULT_RATES = f"""
WITH {HISTORY},
covered AS (
    SELECT target,
           CASE WHEN count(sk_id_bureau) = 0 THEN 'no_loans'
                WHEN count(level) = 0 THEN 'no_balances'
                WHEN max(months_balance) < -12 THEN 'stale'
                WHEN max(level) FILTER (months_balance >= -12) > 0 THEN 'late'
                ELSE 'on_time' END AS coverage
    FROM application_train LEFT JOIN history USING (sk_id_curr) GROUP BY sk_id_curr, target)
SELECT coverage, {_OUTCOME_AGGREGATES} FROM covered GROUP BY coverage"""

_SCREENED = [
    *NUMERIC_COLUMNS,
    "payment_rate",
    "credit_to_income_ratio",
    "last_12_level_mean",
]

FEATURE_TARGET_AUC = f"""
WITH {APPLICATIONS}, {HISTORY}, {LEVEL_MEANS},
features AS (
    SELECT *, level_mean AS last_12_level_mean,
           {row_columns("payment_rate", "credit_to_income_ratio")}
    FROM submitted LEFT JOIN level_means USING (sk_id_curr) WHERE type = 1),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY value)
              + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS midrank
    FROM {unpivot_subquery("features", "target", _SCREENED)} WHERE isfinite(value))
SELECT column_name AS feature_name, count(value) AS value_count,
       count(*) FILTER (target = 1) AS default_count,
       (sum(midrank * target) - default_count * (default_count + 1) / 2)
           / nullif(default_count * (value_count - default_count), 0) AS auc
FROM (SELECT unnest({_SCREENED}) AS column_name) LEFT JOIN ranked USING (column_name)
GROUP BY column_name"""

FEATURE_CORRELATION_MATRIX = f"""
WITH {APPLICATIONS}, cells AS {unpivot_subquery("applications", "sk_id_curr")},
paired AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b ON a.sk_id_curr = b.sk_id_curr AND a.column_name < b.column_name)
SELECT column_a, column_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired GROUP BY column_a, column_b"""
