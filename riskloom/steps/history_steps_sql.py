"""DuckDB SQL reference queries for the steps of the history job."""

from riskloom.plans.history_features_sql import (
    DEFAULT_SPECS,
    fraction_columns,
    period_statistics,
    trend_columns,
)
from riskloom.plans.inputs_sql import (
    APPLICATIONS,
    BALANCES,
    HISTORY,
    LEVEL_OF_STATUS,
    series_statistics,
)


def _level_statistic(statistic: str) -> str:
    return f"WITH {HISTORY} SELECT * FROM {period_statistics([12], {'level': [statistic]})}"


IMPUTED_BALANCES = f"WITH {BALANCES} SELECT * FROM balances"
SHORT_PERIOD_BALANCES = f"{IMPUTED_BALANCES} WHERE months_balance >= -6"
DECODED_DPD_LEVELS = (
    f"SELECT *, {LEVEL_OF_STATUS} AS bureau_balance_dpd_level FROM bureau_balance"
)
BALANCE_TABLE_SHAPE = (
    "SELECT count(*) AS row_count, 3 AS column_count FROM bureau_balance"
)
BORROWER_IDS = "SELECT DISTINCT sk_id_curr FROM bureau"

UNKNOWN_STATUS_FLAGS = """
SELECT *, CASE WHEN status = 'X' THEN 1 ELSE 0 END AS bureau_balance_status_unknown
FROM bureau_balance"""

BALANCES_WITH_APPLICANT = f"""
WITH {HISTORY} SELECT sk_id_curr, sk_id_bureau, months_balance, status FROM history"""

LOAN_AGE_STATS = f"""
SELECT sk_id_curr, "sum"::BIGINT AS days_credit_sum, "mean" AS days_credit_mean,
       "max" AS days_credit_max, "min" AS days_credit_min, "std" AS days_credit_std,
       "count" AS days_credit_count, "skew" AS days_credit_skew, "kurt" AS days_credit_kurt,
       "iqr" AS days_credit_iqr, "median" AS days_credit_median
FROM {series_statistics("bureau", "sk_id_curr", "days_credit")}"""

LEVEL_SUM = _level_statistic("sum")
LEVEL_MEAN = _level_statistic("mean")
LEVEL_MAX = _level_statistic("max")
LEVEL_MIN = _level_statistic("min")
LEVEL_STD = _level_statistic("std")
LEVEL_COUNT = _level_statistic("count")
LEVEL_SKEW = _level_statistic("skew")
LEVEL_KURT = _level_statistic("kurt")
LEVEL_IQR = _level_statistic("iqr")
LEVEL_MEDIAN = _level_statistic("median")

PERIOD_STATISTICS = (
    f"WITH {HISTORY} SELECT * FROM {period_statistics([6, 12], DEFAULT_SPECS)}"
)

_SORTED = {value: sorted(statistics) for value, statistics in DEFAULT_SPECS.items()}

SHORT_PERIOD_STATISTICS = (
    f"WITH {HISTORY} SELECT * FROM {period_statistics([6], _SORTED)}"
)

SHORT_TO_LONG_FRACTIONS = f"""
SELECT sk_id_curr, {fraction_columns([(6, 12)], DEFAULT_SPECS)} FROM ({PERIOD_STATISTICS})"""

APPLICANT_LOAN_SUMMARY = f"""
WITH {APPLICATIONS},
loans AS (SELECT sk_id_curr, count(*) AS sk_id_bureau_count FROM bureau GROUP BY sk_id_curr)
SELECT * FROM (SELECT sk_id_curr FROM applications)
LEFT JOIN loans USING (sk_id_curr) LEFT JOIN ({LEVEL_SUM}) USING (sk_id_curr)"""

LOANS_NEWEST_FIRST = """
SELECT * REPLACE (if(isnan(amt_credit_sum), NULL, amt_credit_sum) AS amt_credit_sum,
                  if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt) AS amt_credit_sum_debt)
FROM bureau ORDER BY sk_id_curr, days_credit DESC NULLS LAST, sk_id_bureau"""

NUMBERED_LOANS = """
SELECT sk_id_curr, sk_id_bureau, days_credit, row_number() OVER (
    PARTITION BY sk_id_curr ORDER BY days_credit DESC NULLS LAST, sk_id_bureau) - 1 AS recency_index
FROM bureau"""

_LEVELS = f"{BALANCES}, levels AS (SELECT *, {LEVEL_OF_STATUS} AS level FROM balances)"

LOAN_LEVEL_SLOPES = f"""
WITH {_LEVELS}
SELECT sk_id_bureau, CASE WHEN min(months_balance) = max(months_balance) THEN 0
                          ELSE regr_slope(level, months_balance) END AS level_slope
FROM levels GROUP BY sk_id_bureau"""

LOAN_LEVEL_TRENDS = f"""
WITH {_LEVELS}
SELECT sk_id_bureau, {trend_columns([6, 12])}
FROM (SELECT *,
             row_number() OVER (PARTITION BY sk_id_bureau ORDER BY months_balance DESC, level) AS x
      FROM levels)
GROUP BY sk_id_bureau"""

NORMALISED_LOAN_TYPES = """
SELECT sk_id_bureau, sk_id_curr, lower(trim(coalesce(credit_type, 'unstated'))) AS loan_type
FROM bureau"""

MOST_FREQUENT_LOAN_TYPES = """
SELECT sk_id_curr, credit_type AS usual_type, count(*) AS loans
FROM bureau GROUP BY sk_id_curr, credit_type
QUALIFY row_number() OVER (
    PARTITION BY sk_id_curr ORDER BY loans DESC, credit_type NULLS LAST) = 1"""
