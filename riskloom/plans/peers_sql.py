"""DuckDB SQL queries for the cohort comparison features."""

from riskloom.plans.applications_sql import (
    cohort_columns,
    deviation_columns,
    keys_not_null,
)
from riskloom.plans.inputs_sql import APPLICATIONS, HISTORY, LEVEL_MEANS
from riskloom.plans.peers import FALLBACK_LEVELS, MEDIAN_MIN_RECIPES, PEER_KEYS

_PEERS = "PARTITION BY name_education_type, occupation_type"
_EMPLOYER_COHORT = "PARTITION BY code_gender, organization_type"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_OTHER_FOLDS = f"ORDER BY fold {_ALL_ROWS} EXCLUDE GROUP"
_HAS_PEERS = keys_not_null(PEER_KEYS)
_STATISTIC_NAMES = ", ".join(
    name for recipe in MEDIAN_MIN_RECIPES for name in recipe.features()
)

COHORT_MEDIAN_MIN_DEVIATIONS = f"""
WITH {APPLICATIONS}
SELECT sk_id_curr, {_STATISTIC_NAMES}, {deviation_columns(MEDIAN_MIN_RECIPES)}
FROM (SELECT *, {cohort_columns(MEDIAN_MIN_RECIPES)} FROM applications)"""

COHORT_LEAVE_ONE_OUT_DEVIATION = f"""
WITH {APPLICATIONS},
compared AS (
    SELECT sk_id_curr, count(amt_credit) OVER peers AS peer_count,
           avg(amt_credit) OVER peers AS peer_mean, max(amt_credit) OVER peers AS peer_max
    FROM applications WHERE {_HAS_PEERS}
    WINDOW peers AS ({_PEERS} {_ALL_ROWS} EXCLUDE CURRENT ROW))
SELECT sk_id_curr, peer_count, peer_mean, peer_max, amt_credit - peer_mean AS peer_diff
FROM applications LEFT JOIN compared USING (sk_id_curr)"""

_FALLBACK_OPTIONS = " UNION ALL ".join(
    f"""SELECT sk_id_curr, ext_source_1, {level} AS cohort_level,
               count(ext_source_1) OVER w AS value_count, avg(ext_source_1) OVER w AS cohort_mean
        FROM applications WHERE {keys_not_null(keys)} WINDOW w AS (PARTITION BY {", ".join(keys)})"""
    for level, keys in enumerate([*FALLBACK_LEVELS, ["'everyone'"]], start=1)
)

COHORT_MEAN_WITH_FALLBACK = f"""
WITH {APPLICATIONS}
SELECT sk_id_curr, cohort_level, value_count, cohort_mean, ext_source_1 - cohort_mean AS cohort_diff
FROM ({_FALLBACK_OPTIONS}) WHERE value_count >= 30 OR cohort_level = 4
QUALIFY cohort_level = min(cohort_level) OVER (PARTITION BY sk_id_curr)"""

COHORT_TOP_DEVIATORS = f"""
WITH {APPLICATIONS}
SELECT code_gender, organization_type,
       row_number() OVER (
           {_EMPLOYER_COHORT}
           ORDER BY round(abs(amt_income_total - cohort_mean), 6) DESC, sk_id_curr
       )::INTEGER AS deviation_rank,
       sk_id_curr, amt_income_total, cohort_mean, amt_income_total - cohort_mean AS income_diff
FROM (SELECT *, avg(amt_income_total) OVER ({_EMPLOYER_COHORT}) AS cohort_mean
      FROM applications
      WHERE {keys_not_null(["code_gender", "organization_type", "amt_income_total"])})
QUALIFY deviation_rank <= 10"""

_PERCENTILE_COLUMNS = ", ".join(
    f"""CASE WHEN {keys_not_null(["code_gender", "name_education_type", column])}
             THEN cume_dist() OVER (
                 PARTITION BY code_gender, name_education_type, {column} IS NULL ORDER BY {column})
        END AS {column}_percentile""" for column in ("amt_credit", "ext_source_2")
)

COHORT_PERCENTILE_RANK = f"""
WITH {APPLICATIONS} SELECT sk_id_curr, {_PERCENTILE_COLUMNS} FROM applications"""

COHORT_DELINQUENCY_DEVIATION = f"""
WITH {APPLICATIONS}, {HISTORY}, {LEVEL_MEANS}
SELECT *, level_mean - cohort_mean AS level_diff, abs(level_mean - cohort_mean) AS level_abs_diff
FROM (SELECT sk_id_curr, level_mean,
             CASE WHEN {_HAS_PEERS} THEN avg(level_mean) OVER ({_PEERS}) END AS cohort_mean
      FROM applications LEFT JOIN level_means USING (sk_id_curr))"""

COHORT_DEFAULT_RATE_ENCODING = f"""
WITH {APPLICATIONS},
seen AS (
    SELECT sk_id_curr, avg(target) OVER others AS prior,
           if({_HAS_PEERS}, count(target) OVER peers, 0) AS labelled_peers,
           if({_HAS_PEERS}, coalesce(sum(target) OVER peers, 0), 0) AS defaults
    FROM (SELECT *, if(type = 1, (sk_id_curr % 5 + 5) % 5, 5) AS fold FROM applications)
    WINDOW others AS ({_OTHER_FOLDS}), peers AS ({_PEERS} {_OTHER_FOLDS}))
SELECT sk_id_curr, labelled_peers,
       (defaults + 20 * prior) / (labelled_peers + 20) AS cohort_default_rate
FROM seen"""
