"""DuckDB SQL queries for the cohort-level fits."""

from riskloom.plans.inputs_sql import APPLICATIONS

COHORT_ANNUITY_REGRESSION = f"""
WITH {APPLICATIONS},
lines AS (
    SELECT name_education_type, occupation_type, min(amt_credit) = max(amt_credit) AS flat,
           CASE WHEN flat THEN 0 ELSE regr_slope(amt_annuity, amt_credit) END AS slope,
           CASE WHEN flat THEN avg(amt_annuity)
                ELSE regr_intercept(amt_annuity, amt_credit) END AS intercept
    FROM applications WHERE amt_annuity IS NOT NULL AND amt_credit IS NOT NULL
    GROUP BY name_education_type, occupation_type)
SELECT sk_id_curr, slope, intercept, amt_annuity - (intercept + slope * amt_credit) AS residual
FROM applications LEFT JOIN lines USING (name_education_type, occupation_type)"""

COHORT_CLIPPED_MEANS = f"""
WITH RECURSIVE {APPLICATIONS},
remaining(occupation_type, income, passes) AS (
    SELECT occupation_type, amt_income_total, 0 FROM applications
    WHERE occupation_type IS NOT NULL AND amt_income_total IS NOT NULL
    UNION ALL
    SELECT occupation_type, income, passes + 1 FROM remaining WHERE passes < 30
    WINDOW w AS (PARTITION BY occupation_type)
    QUALIFY coalesce(abs(income - avg(income) OVER w) <= 3 * stddev_samp(income) OVER w, true))
SELECT occupation_type, count(*) FILTER (passes = 0) AS value_count,
       avg(income) FILTER (passes = 0) AS raw_mean, count(*) FILTER (passes = 30) AS kept_count,
       avg(income) FILTER (passes = 30) AS clipped_mean,
       max(income) FILTER (passes = 30) AS kept_max
FROM remaining GROUP BY occupation_type"""
