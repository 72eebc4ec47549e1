"""DuckDB SQL queries for the additional borrower features."""

from riskloom.plans.history_sql import NEWEST_FIRST
from riskloom.plans.inputs_sql import (
    APPLICATIONS,
    BALANCES,
    HISTORY,
    LEVEL_OF_STATUS,
    REPORTS,
    SUBMISSIONS,
    quotient,
    series_statistics,
)

_AMOUNT = "if(isnan(amt_credit_sum), NULL, amt_credit_sum)"
_STATISTICS = (
    "sum",
    "mean",
    "max",
    "min",
    "std",
    "count",
    "skew",
    "kurt",
    "iqr",
    "median",
)

APPLICANT_DEBT_BURDEN = f"""
WITH {APPLICATIONS},
totals AS (
    SELECT sk_id_curr, count(*) AS loans, coalesce(sum({_AMOUNT}), 0) AS total_credit,
           coalesce(sum(if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt)), 0) AS total_debt
    FROM (SELECT DISTINCT * FROM bureau) GROUP BY sk_id_curr)
SELECT sk_id_curr, coalesce(loans, 0) AS loan_count, total_credit, total_debt,
       {quotient("total_debt", "amt_income_total")} AS debt_to_income,
       {quotient("total_debt", "total_credit")} AS debt_to_credit
FROM applications LEFT JOIN totals USING (sk_id_curr)"""

_AMOUNT_COLUMNS = ", ".join(
    f'"{name}" AS bureau_amt_credit_sum_{name}' for name in _STATISTICS
)

LOAN_AMOUNT_STATS = f"""
SELECT sk_id_curr, {_AMOUNT_COLUMNS} FROM {series_statistics("bureau", "sk_id_curr", _AMOUNT)}"""

LATEST_REPORTS_STATS = f"""
WITH {HISTORY}
SELECT sk_id_curr, count(*) AS row_count, max(months_balance) AS newest_month,
       min(months_balance) AS oldest_month, sum(level)::BIGINT AS level_sum,
       avg(level) AS level_mean, max(level) AS level_max, arg_min(level, place) AS newest_level
FROM (SELECT *, row_number() OVER ({NEWEST_FIRST}) AS place FROM history WHERE level IS NOT NULL)
WHERE place <= 10 GROUP BY sk_id_curr"""

LOAN_TO_APPLICANT_ROLLUP = f"""
WITH {BALANCES},
means AS (
    SELECT sk_id_bureau, sum({LEVEL_OF_STATUS})::DOUBLE / count(*) AS loan_mean
    FROM balances WHERE months_balance >= -12 GROUP BY sk_id_bureau)
SELECT sk_id_curr, count(*) AS loans, count(loan_mean) AS reported_loans,
       count(*) FILTER (loan_mean > 0) AS late_loans, avg(loan_mean) AS mean_of_means,
       max(loan_mean) AS max_of_means,
       first(sk_id_bureau ORDER BY loan_mean DESC, sk_id_bureau)
           FILTER (loan_mean IS NOT NULL) AS worst_loan
FROM (SELECT DISTINCT sk_id_curr, sk_id_bureau FROM bureau) LEFT JOIN means USING (sk_id_bureau)
GROUP BY sk_id_curr"""

_STATE_COLUMNS = ", ".join(
    f"""count(recent) FILTER (state = '{state}') AS {state}_rows,
        avg(recent) FILTER (state = '{state}') AS {state}_level_mean,
        max(recent) FILTER (state = '{state}') AS {state}_level_max"""
    for state in ("open", "closed", "other")
)

LOOKBACK_BY_LOAN_STATE = f"""
WITH {HISTORY}
SELECT sk_id_curr, {_STATE_COLUMNS}
FROM (SELECT sk_id_curr, CASE WHEN months_balance >= -12 THEN level END AS recent,
             CASE lower(trim(credit_active, ' ')) WHEN 'open' THEN 'open'
                  WHEN 'closed' THEN 'closed' ELSE 'other' END AS state
      FROM history)
GROUP BY sk_id_curr"""

MONTHLY_WORST_LEVEL_TREND = f"""
WITH {HISTORY}
SELECT sk_id_curr, count(*) FILTER (m >= -24) AS months_reported,
       CASE WHEN months_reported = 1 THEN 0
            ELSE regr_slope(worst, m) FILTER (m >= -24) END AS monthly_slope,
       max(m) FILTER (worst > 0) AS last_late_month
FROM (SELECT sk_id_curr, months_balance AS m, max(level) AS worst FROM history GROUP BY ALL)
GROUP BY sk_id_curr"""

_AS_OF_COLUMNS = ", ".join(f"""count(*) FILTER (age <= {k}) AS last_{k}_rows,
        coalesce(sum(level) FILTER (age <= {k}), 0)::BIGINT AS last_{k}_level_sum,
        avg(level) FILTER (age <= {k}) AS last_{k}_level_mean,
        max(level) FILTER (age <= {k}) AS last_{k}_level_max""" for k in (6, 12))

LOOKBACK_BACKFILL = f"""
WITH {HISTORY}
SELECT sk_id_curr, (months_balance + age)::INTEGER AS as_of_month, {_AS_OF_COLUMNS}
FROM (SELECT *, unnest(range(13)) AS age FROM history)
WHERE months_balance + age BETWEEN -24 AND 0 GROUP BY ALL"""

DELINQUENCY_KNOWN_AT_SUBMISSION = f"""
WITH {SUBMISSIONS}, {REPORTS},
owned AS (SELECT DISTINCT sk_id_curr, reports.* FROM reports JOIN bureau USING (sk_id_bureau)
          WHERE months_balance >= -12)
SELECT update_id, s.sk_id_curr, count(report_id) AS known_reports, max(level) AS max_level,
       first(level ORDER BY reported_at DESC, report_id DESC) AS latest_level
FROM submissions s LEFT JOIN owned o ON s.sk_id_curr = o.sk_id_curr AND received_at <= submitted_at
GROUP BY ALL"""

RECENT_CONDUCT = f"""
WITH {HISTORY},
recent AS (
    SELECT *, count(*) OVER (PARTITION BY sk_id_curr, level) AS frequency,
           pow(0.9::DOUBLE, abs(months_balance)) AS weight
    FROM history WHERE months_balance >= -24)
SELECT sk_id_curr, count(level) AS row_count,
       count(DISTINCT months_balance) FILTER (level > 0) AS late_months,
       sum(weight * level) / sum(weight) AS decayed_level,
       first(level ORDER BY frequency DESC, level) AS usual_level
FROM (SELECT DISTINCT sk_id_curr FROM history WHERE level IS NOT NULL)
LEFT JOIN recent USING (sk_id_curr) GROUP BY sk_id_curr"""

UNKNOWN_STATUSES = f"""
WITH {HISTORY},
silent AS (
    SELECT sk_id_curr, sk_id_bureau, months_balance - row_number() OVER w AS run
    FROM history WHERE months_balance >= -12
    GROUP BY sk_id_curr, sk_id_bureau, months_balance HAVING min(unknown) = 1
    WINDOW w AS (PARTITION BY sk_id_curr, sk_id_bureau ORDER BY months_balance)),
longest AS (
    SELECT sk_id_curr, count(*) AS months, sk_id_bureau AS silent_loan
    FROM silent GROUP BY sk_id_curr, sk_id_bureau, run
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY months DESC, silent_loan) = 1)
SELECT sk_id_curr, count(*) - count(months_balance) AS padded_rows,
       count(*) FILTER (unknown = 1 AND months_balance >= -12) AS unknown_sum,
       avg(unknown) FILTER (months_balance >= -12) AS unknown_mean,
       coalesce(months, 0)::INTEGER AS longest_silence, silent_loan
FROM history LEFT JOIN longest USING (sk_id_curr) GROUP BY sk_id_curr, months, silent_loan"""
