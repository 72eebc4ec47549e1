"""Screening reports on the predictive power and redundancy of inputs, cohorts and features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide, when

from riskloom.functions.columns import is_finite
from riskloom.operators.association import area_under_curve, pairwise_correlations
from riskloom.operators.cohorts import aggregate_grouping_sets, non_null_key_names
from riskloom.operators.joins import assemble_features
from riskloom.operators.lookback import in_lookback, period_start
from riskloom.operators.ordering import running_totals
from riskloom.operators.tables import (
    POSITION,
    column_name_at_position,
    sentinel_to_null,
    to_long,
)
from riskloom.plans.applications import (
    COMMUTER,
    EDUCATION,
    GENDER,
    OCCUPATION,
    NULL_SENTINELS,
    SCORES,
    read_clean_applications,
    row_features,
)
from riskloom.plans.history import LEVEL, read_balances, tallied_history
from riskloom.plans.history_features import LONG_PERIOD, read_level_means
from riskloom.plans.reporting import fill_missing_report_rows, report_by_column
from riskloom.sources.inputs import local_table, read_table
from riskloom.sources.schemas import APPLICANT, MONTH, NUMERIC_COLUMNS, TARGET

# Ordered from least to most informative; each applicant gets the highest across their loans.
COVERAGE_CATEGORIES = ("no_loans", "no_balances", "stale", "on_time", "late")


def cohort_default_rate_cube(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (GENDER, EDUCATION, OCCUPATION, COMMUTER),
) -> DataFrame:
    """Compute default rates for every subset of ``keys``, to help choose cohort aggregations.

    A null key in the result always means "not grouped by". ``lift`` is relative to the overall
    default rate.
    """
    train = sentinel_to_null(
        read_table(spark, data_dir, "application_train"), NULL_SENTINELS
    )
    cohort_counts = train.groupBy(*keys).agg(*_outcome_aggregates())
    totals = [
        F.sum("applicants").alias("applicants"),
        F.sum("defaults").alias("defaults"),
    ]
    grouping_sets = [
        subset for size in range(len(keys) + 1) for subset in combinations(keys, size)
    ]
    overall_rate = cohort_counts.agg(*totals).select(_default_rate()).scalar()
    grouping_label = non_null_key_names(keys)
    return aggregate_grouping_sets(cohort_counts, grouping_sets, totals).select(
        when(grouping_label == "", "all").otherwise(grouping_label).alias("grouped_by"),
        *keys,
        "applicants",
        "defaults",
        _default_rate(),
        try_divide(_default_rate(), overall_rate).alias("lift"),
    )


def score_band_default_rates(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Compute default rates by exact quantile band for each external score.

    Tied scores share a band, and band 0 contains applicants with a null score.
    """
    train = read_table(spark, data_dir, "application_train")
    value_counts = (
        to_long(train, [TARGET], SCORES)
        .groupBy(POSITION, "value")
        .agg(*_outcome_aggregates(), count("value").alias("scored"))
    )
    quantile_band = expr(f"1 + ({bands:d} * (scored_so_far - scored)) DIV scored_total")
    band = when(col("value").isNull(), 0).otherwise(quantile_band).cast("int")
    return (
        running_totals(value_counts, [POSITION], ["value"], ["scored"])
        .groupBy(
            column_name_at_position(SCORES).alias("score_name"), band.alias("band")
        )
        .agg(
            F.sum("applicants").alias("applicants"),
            F.sum("defaults").alias("defaults"),
            (F.sum("defaults") / F.sum("applicants")).alias("default_rate"),
            F.min("value").alias("min_score"),
            F.max("value").alias("max_score"),
        )
    )


def history_coverage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training applicant counts and default rates by credit history coverage category."""
    balances = read_balances(spark, data_dir).withColumn(
        MONTH, period_start(MONTH, [LONG_PERIOD])
    )
    history = tallied_history(
        read_table(spark, data_dir, "bureau"), balances, padded=True
    )
    is_recent = in_lookback(MONTH, LONG_PERIOD)
    level = col(LEVEL)
    category_index = (
        when(is_recent & (level > 0), COVERAGE_CATEGORIES.index("late"))
        .when(is_recent, COVERAGE_CATEGORIES.index("on_time"))
        .when(level.isNotNull(), COVERAGE_CATEGORIES.index("stale"))
        .otherwise(COVERAGE_CATEGORIES.index("no_balances"))
    )
    coverage = history.groupBy(APPLICANT).agg(
        lit(list(COVERAGE_CATEGORIES))[F.max(category_index)].alias("coverage")
    )
    return (
        assemble_features(
            read_table(spark, data_dir, "application_train"), [coverage], APPLICANT
        )
        .fillna({"coverage": "no_loans"})
        .groupBy("coverage")
        .agg(*_outcome_aggregates())
        .select("*", _default_rate())
    )


def feature_target_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC against the target, using only finite values."""
    ratios = ("payment_rate", "credit_to_income_ratio")
    level_means = read_level_means(spark, data_dir).withColumnRenamed(
        "level_mean", "last_12_level_mean"
    )
    train = read_table(spark, data_dir, "application_train").withColumns(
        row_features(*ratios)
    )
    feature_names = [*NUMERIC_COLUMNS, *ratios, "last_12_level_mean"]
    long_df = to_long(
        assemble_features(train, [level_means], APPLICANT), [TARGET], feature_names
    )
    auc_df = area_under_curve(
        long_df.filter(is_finite("value")), [POSITION], "value", TARGET
    )
    auc_df = auc_df.withColumnRenamed("positive_count", "default_count")
    return report_by_column(auc_df, feature_names, "feature_name")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise-complete correlations of numeric application columns to find redundancy."""
    correlations = pairwise_correlations(
        read_clean_applications(spark, data_dir), NUMERIC_COLUMNS
    )
    expected_pairs = combinations(sorted(NUMERIC_COLUMNS), 2)
    return fill_missing_report_rows(
        correlations,
        local_table(spark, expected_pairs, "column_a string, column_b string"),
    )


def _outcome_aggregates() -> list[Column]:
    return [
        count("*").alias("applicants"),
        count_if(col(TARGET) == 1).alias("defaults"),
    ]


def _default_rate() -> Column:
    return try_divide("defaults", "applicants").alias("default_rate")
