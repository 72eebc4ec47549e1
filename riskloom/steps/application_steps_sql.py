"""DuckDB reference queries for the steps of the application job."""

from riskloom.plans.applications import GENDER_EDUCATION_RECIPE, RECIPES
from riskloom.plans.applications_sql import (
    cohort_columns,
    deviation_columns,
    keys_not_null,
    row_columns,
)
from riskloom.plans.inputs_sql import APPLICATIONS


def _per_applicant_query(columns: str) -> str:
    return f"WITH {APPLICATIONS} SELECT sk_id_curr, {columns} FROM applications"


STACKED_APPLICATIONS = f"WITH {APPLICATIONS} SELECT * FROM submitted"
TAGGED_TRAINING_ROWS = f"{STACKED_APPLICATIONS} WHERE type = 1"
UNLABELLED_TRAINING_ROWS = (
    f"SELECT * EXCLUDE (target, type) FROM ({TAGGED_TRAINING_ROWS})"
)

OUTSIDE_SCORES = _per_applicant_query("ext_source_1, ext_source_2, ext_source_3")
CLEANED_PLACEHOLDERS = _per_applicant_query("code_gender, days_last_phone_change")
AGE_AND_EMPLOYMENT_FLAGS = _per_applicant_query(
    row_columns("short_employment", "young_age")
)
BURDEN_RATIOS = _per_applicant_query(
    row_columns("credit_to_income_ratio", "income_per_person", "phone_to_employ_ratio")
)
AMOUNTS_PER_CHILD = _per_applicant_query(
    row_columns("income_per_child", "credit_per_child")
)
ADULTS_IN_FAMILY = _per_applicant_query(row_columns("cnt_non_child"))
CREDIT_PRICE_GAP = _per_applicant_query(
    "abs(amt_credit - amt_goods_price) AS credit_price_gap"
)
WEIGHTED_SCORE = _per_applicant_query(row_columns("external_sources_weighted"))
LOWEST_SCORE = _per_applicant_query(row_columns("external_sources_min"))
HIGHEST_SCORE = _per_applicant_query(row_columns("external_sources_max"))
TOTAL_SCORE = _per_applicant_query(row_columns("external_sources_sum"))
MEAN_SCORE = _per_applicant_query(row_columns("external_sources_mean"))
MEDIAN_SCORE = _per_applicant_query(row_columns("external_sources_nanmedian"))

OCCUPATION_MEAN_ANNUITY = f"""
WITH {APPLICATIONS}
SELECT occupation_type, avg(amt_annuity) AS occupation_type_mean_amt_annuity
FROM applications WHERE occupation_type IS NOT NULL GROUP BY occupation_type"""

ATTACHED_GENDER_EDUCATION_STATISTICS = _per_applicant_query(
    f"""code_gender, name_education_type,
    CASE WHEN {keys_not_null(GENDER_EDUCATION_RECIPE.keys)}
         THEN count(*) OVER (PARTITION BY code_gender, name_education_type) END AS members,
    {cohort_columns([GENDER_EDUCATION_RECIPE])}"""
)

GENDER_EDUCATION_STATISTICS = f"""
SELECT DISTINCT * EXCLUDE (sk_id_curr) FROM ({ATTACHED_GENDER_EDUCATION_STATISTICS})
WHERE members IS NOT NULL"""

ALL_COHORT_STATISTICS = _per_applicant_query(cohort_columns(RECIPES))

ALL_COHORT_DEVIATIONS = f"""
WITH {APPLICATIONS}
SELECT sk_id_curr, {deviation_columns(RECIPES)}
FROM (SELECT *, {cohort_columns(RECIPES)} FROM applications)"""
