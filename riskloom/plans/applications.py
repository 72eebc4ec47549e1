"""Application features: ratios, score summaries, cohort statistics and cohort deviations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.columns import quoted
from riskloom.functions.rowwise import row_max, row_mean, row_median, row_min, row_sum
from riskloom.functions.scalar import (
    difference,
    ratio,
    smoothed_ratio,
    threshold_flag,
    weighted_sum,
)
from riskloom.operators.cohorts import (
    MEMBER_COUNT,
    CohortAggregation,
    add_cohort_deviations,
    add_cohort_features,
    cohort_statistics,
)
from riskloom.operators.tables import drop_columns, sentinel_to_null, union_by_name
from riskloom.session import resolve_output_folder
from riskloom.sources.folders import is_committed
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, TARGET
from riskloom.sources.stored import overwrite_table

GENDER = "code_gender"
EDUCATION = "name_education_type"
EMPLOYER = "organization_type"
OCCUPATION = "occupation_type"
COMMUTER = "reg_city_not_work_city"
COHORT_KEYS = (GENDER, EDUCATION, EMPLOYER, OCCUPATION, COMMUTER)

SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
SCORE_WEIGHTS = {"ext_source_1": 2, "ext_source_2": 3, "ext_source_3": 4}

# Sentinel values that mark unanswered fields on the application form.
NULL_SENTINELS = {GENDER: "XNA", "days_last_phone_change": 0}

# 1 for training rows, 0 otherwise.
TYPE = "type"

_STATISTICS_TABLE = "cohort_statistics"


def _adult_count() -> Column:
    return difference("cnt_fam_members", "cnt_children")


# Row-level feature formulas for cleaned applications, keyed by name. Day offsets are negative,
# so the two flags mark over 2,000 days of employment and an age above 14,000 days.
ROW_FEATURES: dict[str, Callable[[], Column]] = {
    "annuity_income_percentage": lambda: ratio("amt_annuity", "amt_income_total"),
    "car_to_birth_ratio": lambda: ratio("own_car_age", "days_birth"),
    "car_to_employ_ratio": lambda: ratio("own_car_age", "days_employed"),
    "children_ratio": lambda: ratio("cnt_children", "cnt_fam_members"),
    "credit_to_annuity_ratio": lambda: ratio("amt_credit", "amt_annuity"),
    "credit_to_goods_ratio": lambda: ratio("amt_credit", "amt_goods_price"),
    "credit_to_income_ratio": lambda: ratio("amt_credit", "amt_income_total"),
    "days_employed_percentage": lambda: ratio("days_employed", "days_birth"),
    "income_credit_percentage": lambda: ratio("amt_income_total", "amt_credit"),
    "income_per_child": lambda: smoothed_ratio("amt_income_total", "cnt_children"),
    "income_per_person": lambda: ratio("amt_income_total", "cnt_fam_members"),
    "payment_rate": lambda: ratio("amt_annuity", "amt_credit"),
    "phone_to_birth_ratio": lambda: ratio("days_last_phone_change", "days_birth"),
    "phone_to_employ_ratio": lambda: ratio("days_last_phone_change", "days_employed"),
    "cnt_non_child": _adult_count,
    "child_to_non_child_ratio": lambda: ratio("cnt_children", _adult_count()),
    "income_per_non_child": lambda: ratio("amt_income_total", _adult_count()),
    "credit_per_person": lambda: ratio("amt_credit", "cnt_fam_members"),
    "credit_per_child": lambda: smoothed_ratio("amt_credit", "cnt_children"),
    "credit_per_non_child": lambda: ratio("amt_credit", _adult_count()),
    "external_sources_weighted": lambda: weighted_sum(SCORE_WEIGHTS),
    "short_employment": lambda: threshold_flag("days_employed", below=-2000),
    "young_age": lambda: threshold_flag("days_birth", below=-14000),
    "external_sources_min": lambda: row_min(SCORES),
    "external_sources_max": lambda: row_max(SCORES),
    "external_sources_sum": lambda: row_sum(SCORES),
    "external_sources_mean": lambda: row_mean(SCORES),
    "external_sources_nanmedian": lambda: row_median(SCORES),
}


def _mean_specs(*columns: str) -> list[tuple[str, str]]:
    return [(column, "mean") for column in columns]


# Cohort aggregations expected by downstream models, in output column order.
RECIPES = (
    CohortAggregation(
        [GENDER, EDUCATION],
        [
            ("amt_annuity", "max"),
            ("amt_credit", "max"),
            ("ext_source_1", "mean"),
            ("ext_source_2", "mean"),
            ("own_car_age", "max"),
            ("own_car_age", "sum"),
        ],
    ),
    CohortAggregation(
        [GENDER, EMPLOYER],
        _mean_specs(
            "amt_annuity",
            "amt_income_total",
            "days_registration",
            "ext_source_1",
            "ext_source_3",
        ),
    ),
    CohortAggregation(
        [GENDER, COMMUTER],
        _mean_specs("amt_annuity", "cnt_children", "days_id_publish", "ext_source_3"),
    ),
    CohortAggregation([GENDER, EDUCATION, OCCUPATION, COMMUTER], _mean_specs(*SCORES)),
    CohortAggregation(
        [EDUCATION, OCCUPATION],
        _mean_specs(
            "amt_credit",
            "amt_req_credit_bureau_year",
            "apartments_avg",
            "basementarea_avg",
            *SCORES,
            "nonlivingarea_avg",
            "own_car_age",
            "years_build_avg",
        ),
    ),
    CohortAggregation(
        [EDUCATION, OCCUPATION, COMMUTER],
        _mean_specs("elevators_avg", "ext_source_1", "ext_source_3"),
    ),
    CohortAggregation(
        [OCCUPATION],
        _mean_specs(
            "amt_annuity",
            "cnt_children",
            "cnt_fam_members",
            "days_birth",
            "days_employed",
            "days_id_publish",
            "days_registration",
            *SCORES,
        ),
    ),
)
GENDER_EDUCATION_RECIPE, *_, OCCUPATION_RECIPE = RECIPES


def union_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union training and test applications, flagging each row's source in ``TYPE``."""
    return union_by_name(
        [train.withColumn(TYPE, lit(1)), test.withColumn(TYPE, lit(0))]
    )


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw applications. Test rows have a null label."""
    return union_applications(
        read_table(spark, data_dir, "application_train"),
        read_table(spark, data_dir, "application_test"),
    )


def read_clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all applications, replacing sentinel values with null."""
    return sentinel_to_null(read_applications(spark, data_dir), NULL_SENTINELS)


def row_features(*names: str) -> dict[str, Column]:
    """Return the expressions for the named ``ROW_FEATURES`` (default: all)."""
    return {name: ROW_FEATURES[name]() for name in names or ROW_FEATURES}


def engineer_applications(
    applications: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Replace sentinels with null and add 28 row features, 41 cohort statistics and 80 deviations.

    Cohort statistics are computed from ``applications`` unless stored ``statistics`` are provided.
    """
    cleaned = sentinel_to_null(applications, NULL_SENTINELS)
    with_cohorts = add_cohort_features(cleaned, RECIPES, statistics)
    column_order = [
        *cleaned.columns,
        *ROW_FEATURES,
        *with_cohorts.columns[len(cleaned.columns) :],
    ]
    with_features = with_cohorts.withColumns(row_features()).selectExpr(
        *map(quoted, column_order)
    )
    return add_cohort_deviations(with_features, RECIPES)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all applications with their type and 149 engineered features, excluding the label.

    Cohort statistics are computed over both training and test rows.
    """
    return engineer_applications(
        drop_columns(read_applications(spark, data_dir), [TARGET])
    )


def application_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only row features, without a shuffle, for batches that need no cohort statistics."""
    features = (column.alias(name) for name, column in row_features().items())
    return read_clean_applications(spark, data_dir).select(APPLICANT, TYPE, *features)


def cohort_statistics_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 41 cohort statistics for inspection and scoring, one row per feature and cohort."""
    statistics = cohort_statistics(
        read_clean_applications(spark, data_dir), RECIPES
    ).select(
        "feature_name",
        *COHORT_KEYS,
        col(MEMBER_COUNT).alias("member_count"),
        "stat_value",
    )
    return overwrite_table(
        statistics, f"{resolve_output_folder(spark, output_dir)}/{_STATISTICS_TABLE}"
    )


def submission_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all 149 features for each new submission using the stored cohort statistics.

    This avoids training-serving skew in cohort values and keeps a row's features independent of
    its batch. The statistics are computed and written first if missing from ``output_dir``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    if not is_committed(spark, f"{output_folder}/{_STATISTICS_TABLE}"):
        cohort_statistics_table(spark, data_dir, output_folder)
    statistics = spark.read.parquet(f"{output_folder}/{_STATISTICS_TABLE}")
    submissions = read_table(spark, data_dir, "application_updates").distinct()
    return engineer_applications(submissions, statistics)
