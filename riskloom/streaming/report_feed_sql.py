"""DuckDB SQL reference queries for the final output of the report streaming jobs."""

from riskloom.plans.inputs_sql import BALANCES, LEVEL_OF_STATUS, REPORTS

INGESTED_REPORTS = f"""
WITH {REPORTS}
SELECT * EXCLUDE (level), level AS bureau_balance_dpd_level,
       (status = 'X')::INTEGER AS bureau_balance_status_unknown
FROM reports"""

DAILY_DELINQUENCY = f"""
WITH {REPORTS}
SELECT reported_at::DATE AS report_date, count(*) AS reports,
       count(*) FILTER (received_at > reported_at + INTERVAL 24 HOURS) AS delayed_reports,
       count(*) - count(level) AS invalid_reports, count(*) FILTER (level > 0) AS overdue_reports,
       avg(level) AS level_mean
FROM all_reports LEFT JOIN (SELECT report_id, level FROM reports) USING (report_id)
GROUP BY report_date"""

WORSENING_ALERTS = f"""
WITH {REPORTS}, {BALANCES},
stored AS (SELECT sk_id_bureau, max({LEVEL_OF_STATUS}) AS worst FROM balances GROUP BY sk_id_bureau)
SELECT report_id, sk_id_bureau, level, greatest(0, worst, max(level) OVER earlier) AS previous_worst
FROM reports LEFT JOIN stored USING (sk_id_bureau)
WINDOW earlier AS (PARTITION BY sk_id_bureau ORDER BY received_at, report_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY level > previous_worst"""
