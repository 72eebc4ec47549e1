"""Individual steps of the application job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.scalar import abs_difference
from riskloom.operators.cohorts import (
    add_cohort_deviations,
    add_cohort_features,
    group_aggregate,
)
from riskloom.operators.joins import join_group_stats
from riskloom.operators.tables import drop_columns
from riskloom.plans.applications import (
    GENDER_EDUCATION_RECIPE,
    OCCUPATION,
    NULL_SENTINELS,
    RECIPES,
    SCORES,
    TYPE,
    read_applications,
    read_clean_applications,
    row_features,
)
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, TARGET


def tagged_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training applications, tagged as training data."""
    return read_table(spark, data_dir, "application_train").withColumn(TYPE, lit(1))


def unlabelled_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training applications without the label column."""
    return drop_columns(read_table(spark, data_dir, "application_train"), [TARGET])


def outside_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each applicant's three external scores, pruning all other columns."""
    return read_applications(spark, data_dir).select(APPLICANT, *SCORES)


def cleaned_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that use sentinel values, with the sentinels replaced by null."""
    return read_clean_applications(spark, data_dir).select(APPLICANT, *NULL_SENTINELS)


def age_and_employment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold flags for short employment and young age."""
    return _select_features_with_id(
        spark, data_dir, row_features("short_employment", "young_age")
    )


def burden_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three ratios whose denominator can be zero or null."""
    names = ("credit_to_income_ratio", "income_per_person", "phone_to_employ_ratio")
    return _select_features_with_id(spark, data_dir, row_features(*names))


def amounts_per_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide income and credit amount by one plus the number of children."""
    return _select_features_with_id(
        spark, data_dir, row_features("income_per_child", "credit_per_child")
    )


def adults_in_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute family size minus the number of children."""
    return _select_features_with_id(spark, data_dir, row_features("cnt_non_child"))


def credit_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference between the credit amount and the goods price."""
    gap = abs_difference("amt_credit", "amt_goods_price")
    return _select_features_with_id(spark, data_dir, {"credit_price_gap": gap})


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted sum of each applicant's external scores."""
    return _select_features_with_id(
        spark, data_dir, row_features("external_sources_weighted")
    )


def lowest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum of each applicant's external scores."""
    return _select_features_with_id(
        spark, data_dir, row_features("external_sources_min")
    )


def highest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum of each applicant's external scores."""
    return _select_features_with_id(
        spark, data_dir, row_features("external_sources_max")
    )


def total_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of each applicant's external scores."""
    return _select_features_with_id(
        spark, data_dir, row_features("external_sources_sum")
    )


def mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each applicant's external scores."""
    return _select_features_with_id(
        spark, data_dir, row_features("external_sources_mean")
    )


def median_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of each applicant's external scores."""
    return _select_features_with_id(
        spark, data_dir, row_features("external_sources_nanmedian")
    )


def occupation_mean_annuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean annuity per occupation and rename the aggregate to its feature name."""
    means = read_applications(spark, data_dir).groupBy(OCCUPATION).avg("amt_annuity")
    return means.filter(col(OCCUPATION).isNotNull()).withColumnsRenamed(
        {"avg(amt_annuity)": f"{OCCUPATION}_mean_amt_annuity"}
    )


def gender_education_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applications by gender and education, returning one row per cohort."""
    return group_aggregate(
        read_clean_applications(spark, data_dir), GENDER_EDUCATION_RECIPE
    )


def attached_gender_education_statistics(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join the gender and education cohort statistics to each applicant."""
    keys = GENDER_EDUCATION_RECIPE.keys
    applicants = read_clean_applications(spark, data_dir).select(APPLICANT, *keys)
    return join_group_stats(
        applicants, gender_education_statistics(spark, data_dir), keys
    )


def all_cohort_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 41 cohort statistics for each applicant."""
    applications = read_clean_applications(spark, data_dir)
    return _select_added_columns(
        applications, add_cohort_features(applications, RECIPES)
    )


def all_cohort_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 80 deviations from the cohort statistics for each applicant."""
    with_cohorts = add_cohort_features(
        read_clean_applications(spark, data_dir), RECIPES
    )
    return _select_added_columns(
        with_cohorts, add_cohort_deviations(with_cohorts, RECIPES)
    )


def _select_features_with_id(
    spark: SparkSession, data_dir: str, features: dict[str, Column]
) -> DataFrame:
    applications = read_clean_applications(spark, data_dir)
    return applications.withColumns(features).select(APPLICANT, *features)


def _select_added_columns(base_df: DataFrame, enriched_df: DataFrame) -> DataFrame:
    return enriched_df.select(APPLICANT, *enriched_df.columns[len(base_df.columns) :])
