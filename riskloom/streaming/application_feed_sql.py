"""DuckDB SQL reference queries for the final output of the application streaming jobs."""

from riskloom.plans.applications import OCCUPATION_RECIPE
from riskloom.plans.applications_sql import (
    cohort_statistics_subquery,
    deviation_columns,
    row_columns,
)
from riskloom.plans.inputs_sql import APPLICATIONS, SENTINELS_TO_NULL, SUBMISSIONS

LIVE_APPLICATION_FEATURES = f"""
WITH {APPLICATIONS}, {SUBMISSIONS}, train AS (SELECT * FROM applications WHERE type = 1)
SELECT update_id, sk_id_curr, {row_columns()}, {", ".join(OCCUPATION_RECIPE.features())},
       {deviation_columns([OCCUPATION_RECIPE])}
FROM (SELECT {SENTINELS_TO_NULL} FROM submissions)
LEFT JOIN {cohort_statistics_subquery(OCCUPATION_RECIPE, "train")} USING (occupation_type)"""

LIVE_COHORT_STATISTICS = f"""
WITH {SUBMISSIONS}
SELECT name_education_type, occupation_type, count(*) AS members,
       avg(amt_credit) AS mean_amt_credit, max(amt_annuity) AS max_amt_annuity,
       avg(ext_source_2) AS mean_ext_source_2
FROM latest_submissions WHERE name_education_type IS NOT NULL AND occupation_type IS NOT NULL
GROUP BY name_education_type, occupation_type"""
