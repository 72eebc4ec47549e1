"""DuckDB SQL queries for the data quality reports."""

from riskloom.plans.applications_sql import APPLICATION_FEATURES
from riskloom.plans.history_features_sql import HISTORY_FEATURES
from riskloom.plans.inputs_sql import APPLICATIONS, unpivot_subquery
from riskloom.sources.schemas import APPLICATION_FIELDS

_SAME_LOAN = "OVER (PARTITION BY sk_id_bureau)"
_SAME_MONTH = "OVER (PARTITION BY sk_id_bureau, months_balance)"
_REPEATED = f"count(months_balance) {_SAME_MONTH} > 1"
_CHECKS = {
    "applications": {
        "application_without_loans": "sk_id_curr NOT IN (SELECT sk_id_curr FROM bureau)",
    },
    "bureau": {
        "loan_without_application": "sk_id_curr NOT IN (SELECT sk_id_curr FROM applications)",
        "loan_repeated": f"count(*) {_SAME_LOAN} > 1",
        "loan_shared": f"count(DISTINCT sk_id_curr) {_SAME_LOAN} > 1",
        "loan_without_balances": "sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau_balance)",
    },
    "bureau_balance": {
        "balance_without_loan": "sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau)",
        "month_null": "months_balance IS NULL",
        "month_positive": "months_balance > 0",
        "status_null": "status IS NULL",
        "month_repeated": _REPEATED,
        "month_conflicting": f"{_REPEATED} AND count(DISTINCT status) {_SAME_MONTH} > 1",
    },
}

INPUT_INTEGRITY_REPORT = f"WITH {APPLICATIONS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS checked_rows,
               count(*) FILTER (fails) AS failing_rows
        FROM (SELECT {condition} AS fails FROM {table})"""
    for table, checks in _CHECKS.items()
    for name, condition in checks.items()
)

APPLICATION_COLUMN_PROFILE = f"""
WITH {APPLICATIONS}
SELECT type, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
       count(*) FILTER (value = 0) AS zero_count, count(DISTINCT value) AS distinct_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY type, column_name, value) AS frequency
      FROM {unpivot_subquery("submitted", "type")})
GROUP BY type, column_name"""

TRAIN_TEST_FEATURE_DRIFT = f"""
WITH {APPLICATIONS},
shares AS (
    SELECT *,
        count(value) FILTER (type = 1) OVER below
            / nullif(count(value) FILTER (type = 1) OVER whole, 0) AS train_share,
        count(value) FILTER (type = 0) OVER below
            / nullif(count(value) FILTER (type = 0) OVER whole, 0) AS test_share
    FROM {unpivot_subquery("applications", "type")}
    WINDOW whole AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY value))
SELECT column_name, avg((value IS NULL)::INTEGER) FILTER (type = 1) AS train_missing_share,
       avg((value IS NULL)::INTEGER) FILTER (type = 0) AS test_missing_share,
       avg(value) FILTER (type = 1) AS train_mean, avg(value) FILTER (type = 0) AS test_mean,
       max(abs(train_share - test_share)) AS ks_distance
FROM shares GROUP BY column_name"""

FEATURE_HEALTH_REPORT = f"""
WITH features AS (
    SELECT COLUMNS(* EXCLUDE (sk_id_curr, type, {", ".join(APPLICATION_FIELDS)}))::DOUBLE
    FROM ({APPLICATION_FEATURES}) JOIN ({HISTORY_FEATURES}) USING (sk_id_curr))
SELECT feature_name, count(*) - count(value) AS null_count,
       count(*) FILTER (isinf(value) AND value > 0) AS plus_infinite_count,
       count(*) FILTER (isinf(value) AND value < 0) AS minus_infinite_count,
       count(*) FILTER (isfinite(value)) AS finite_count,
       min(value) FILTER (isfinite(value)) AS finite_min,
       max(value) FILTER (isfinite(value)) AS finite_max
FROM features UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(*)))
GROUP BY feature_name"""
