"""DuckDB SQL queries that compute the merged tables as full rebuilds."""

from riskloom.plans.inputs_sql import (
    APPLICATIONS,
    BALANCES,
    SENTINELS_TO_NULL,
    REPORTS,
    SUBMISSIONS,
    history_cte,
)
from riskloom.sources.schemas import APPLICATION_FIELDS

_MERGED_BALANCES = f"""{BALANCES}, {REPORTS},
in_force AS (
    SELECT sk_id_bureau, months_balance, status, report_id FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_bureau, months_balance ORDER BY reported_at DESC, report_id DESC) = 1),
merged AS (
    SELECT * FROM in_force UNION ALL BY NAME
    SELECT * FROM balances ANTI JOIN in_force USING (sk_id_bureau, months_balance))"""

_MERGED_APPLICATIONS = f"""{APPLICATIONS}, {SUBMISSIONS},
merged AS (
    SELECT * FROM submitted ANTI JOIN latest_submissions USING (sk_id_curr)
    UNION ALL BY NAME
    SELECT l.*, coalesce(type, 0) AS type, target
    FROM latest_submissions l LEFT JOIN submitted USING (sk_id_curr))"""

BALANCE_UPDATES_UPSERT = f"WITH {_MERGED_BALANCES} SELECT * FROM merged"

APPLICATION_UPDATES_UPSERT = f"""
WITH {_MERGED_APPLICATIONS}
SELECT sk_id_curr, {", ".join(APPLICATION_FIELDS)}, type, target, update_id FROM merged"""

_LEVEL_COLUMNS = ", ".join(
    f"""coalesce(sum(level) FILTER (months_balance >= -{months}), 0)::BIGINT AS last_{months}_level_sum,
        avg(level) FILTER (months_balance >= -{months}) AS last_{months}_level_mean,
        max(level) FILTER (months_balance >= -{months}) AS last_{months}_level_max"""
    for months in (6, 12)
)

HISTORY_FEATURES_REFRESH = f"""
WITH {_MERGED_BALANCES}, {history_cte("merged")}
SELECT sk_id_curr, {_LEVEL_COLUMNS},
       bool_or(sk_id_bureau IN (SELECT sk_id_bureau FROM reports)) AS refreshed
FROM history GROUP BY sk_id_curr"""

_STATE_COLUMNS = ", ".join(
    f"""count(*) FILTER (state = '{state}') AS members_{state},
        max(amt_credit) FILTER (state = '{state}') AS max_amt_credit_{state},
        avg(ext_source_2) FILTER (state = '{state}') AS mean_ext_source_2_{state},
        coalesce(sum(own_car_age) FILTER (state = '{state}'), 0) AS sum_own_car_age_{state}"""
    for state in ("before", "after")
)

COHORT_STATISTICS_REFRESH = f"""
WITH {_MERGED_APPLICATIONS}
SELECT code_gender, name_education_type, {_STATE_COLUMNS}
FROM (SELECT *, 'before' AS state FROM applications
      UNION ALL BY NAME SELECT {SENTINELS_TO_NULL}, 'after' AS state FROM merged)
WHERE code_gender IS NOT NULL AND name_education_type IS NOT NULL
GROUP BY code_gender, name_education_type"""
