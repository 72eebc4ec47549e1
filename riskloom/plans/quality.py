"""Data quality reports for the input tables and engineered features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.columns import INFINITY, is_finite, sum_where
from riskloom.functions.series import Series
from riskloom.operators.ordering import running_totals
from riskloom.operators.tables import POSITION, to_long
from riskloom.plans.applications import (
    TYPE,
    application_features,
    read_applications,
    read_clean_applications,
)
from riskloom.plans.history_features import history_features
from riskloom.plans.reporting import fill_missing_report_rows, report_by_column
from riskloom.sources.inputs import local_table, read_table
from riskloom.sources.schemas import APPLICANT, LOAN, MONTH, NUMERIC_COLUMNS, STATUS


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched keys, duplicates and nulls that the feature jobs would drop, fan out or fill.

    Each table is first aggregated to one row per key, so cross-table checks are one-to-one joins.
    """
    loans = read_table(spark, data_dir, "bureau")
    balances = read_table(spark, data_dir, "bureau_balance")
    return (
        _applicant_checks(read_applications(spark, data_dir), loans)
        .union(_loan_checks(loans, balances))
        .union(_month_checks(balances))
    )


def application_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw numeric columns to find sentinel values, zero divisors and all-null columns."""
    long_df = to_long(read_applications(spark, data_dir), [TYPE], NUMERIC_COLUMNS)
    value, count = col("value"), col("count")
    is_not_null = value.isNotNull()
    mode_sort_key = when(is_not_null, struct(-count, value))
    profile = (
        long_df.groupBy(TYPE, POSITION, "value")
        .count()
        .groupBy(TYPE, POSITION)
        .agg(
            F.sum(count).alias("row_count"),
            sum_where(~is_not_null, count).alias("missing_count"),
            sum_where(value == 0, count).alias("zero_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(F.sum(value * count), sum_where(is_not_null, count)).alias(
                "mean_value"
            ),
            min_by(value, mode_sort_key).alias("top_value"),
            Series(count, is_not_null).max().alias("top_count"),
        )
    )
    expected_rows = [
        (split, *column) for split in (1, 0) for column in enumerate(NUMERIC_COLUMNS)
    ]
    schema = f"{TYPE} int, {POSITION} int, column_name string"
    return fill_missing_report_rows(
        profile, local_table(spark, expected_rows, schema)
    ).drop(POSITION)


def train_test_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's drift between the train and test splits, which cohorts pool.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    applications = read_clean_applications(spark, data_dir)
    value = col("value")
    splits = {"train": col(TYPE) == 1, "test": col(TYPE) == 0}
    value_counts = (
        to_long(applications, [TYPE], NUMERIC_COLUMNS)
        .groupBy(POSITION, "value")
        .agg(
            *(
                count_if(in_split).alias(f"{split}_rows")
                for split, in_split in splits.items()
            ),
            *(
                Series(value, in_split).count().alias(split)
                for split, in_split in splits.items()
            ),
        )
    )
    null_rates, means, cdfs = [], [], []
    for split in splits:
        null_rate = try_divide(
            sum_where(value.isNull(), f"{split}_rows"), F.sum(f"{split}_rows")
        )
        null_rates.append(null_rate.alias(f"{split}_missing_share"))
        means.append(
            try_divide(F.sum(value * col(split)), F.sum(split)).alias(f"{split}_mean")
        )
        cdfs.append(try_divide(f"{split}_so_far", f"{split}_total"))
    drift = (
        running_totals(value_counts, [POSITION], ["value"], list(splits))
        .groupBy(POSITION)
        .agg(*null_rates, *means, F.max(F.abs(cdfs[0] - cdfs[1])).alias("ks_distance"))
    )
    return report_by_column(drift, NUMERIC_COLUMNS, "column_name")


def feature_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, infinite counts and finite range of every engineered feature."""
    applications = application_features(spark, data_dir)
    histories = history_features(spark, data_dir)
    feature_names = applications.columns[applications.columns.index(TYPE) + 1 :]
    return _compute_feature_health(applications, feature_names).union(
        _compute_feature_health(histories, histories.columns[1:])
    )


def _compute_feature_health(
    features: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    value = col("value")
    finite_values = Series(value, is_finite(value))
    feature_stats = (
        to_long(features, [], feature_names)
        .groupBy(POSITION)
        .agg(
            count_if(value.isNull()).alias("null_count"),
            count_if(value == INFINITY).alias("plus_infinite_count"),
            count_if(value == -INFINITY).alias("minus_infinite_count"),
            finite_values.count().alias("finite_count"),
            finite_values.min().alias("finite_min"),
            finite_values.max().alias("finite_max"),
        )
    )
    return report_by_column(feature_stats, feature_names, "feature_name")


def _applicant_checks(applications: DataFrame, loans: DataFrame) -> DataFrame:
    per_applicant = (
        applications.groupBy(APPLICANT)
        .agg(F.count("*").alias("forms"))
        .join(
            loans.groupBy(APPLICANT).agg(F.count("*").alias("listings")),
            APPLICANT,
            "full",
        )
    )
    application_count = col("forms")
    loan_count = col("listings")
    checks = {
        "application_without_loans": (application_count, loan_count.isNull()),
        "loan_without_application": (loan_count, application_count.isNull()),
    }
    return _aggregate_checks(per_applicant, checks)


def _loan_checks(loans: DataFrame, balances: DataFrame) -> DataFrame:
    per_loan = (
        loans.groupBy(LOAN)
        .agg(
            F.count("*").alias("listings"),
            (~Series(APPLICANT).is_constant()).alias("shared"),
        )
        .join(balances.groupBy(LOAN).agg(F.count("*").alias("reports")), LOAN, "full")
    )
    loan_count = col("listings")
    balance_count = col("reports")
    checks = {
        "loan_repeated": (loan_count, loan_count > 1),
        "loan_shared": (loan_count, col("shared")),
        "loan_without_balances": (loan_count, balance_count.isNull()),
        "balance_without_loan": (balance_count, loan_count.isNull()),
    }
    return _aggregate_checks(per_loan, checks)


def _month_checks(balances: DataFrame) -> DataFrame:
    month = col(MONTH)
    status = col(STATUS)
    balance_count = col("reports")
    # Compare statuses by 64-bit hash: min/max on strings would force a sort-based aggregation.
    status_hashes = Series(xxhash64(status), status.isNotNull())
    per_month = balances.groupBy(LOAN, MONTH).agg(
        F.count("*").alias("reports"),
        (~status_hashes.is_constant()).alias("conflicting"),
    )
    duplicate_checks = {
        "month_repeated": (balance_count, month.isNotNull() & (balance_count > 1)),
        "month_conflicting": (balance_count, month.isNotNull() & col("conflicting")),
    }
    validity_checks = {
        "month_null": (lit(1), month.isNull()),
        "month_positive": (lit(1), month > 0),
        "status_null": (lit(1), status.isNull()),
    }
    return _aggregate_checks(balances, validity_checks).union(
        _aggregate_checks(per_month, duplicate_checks)
    )


def _aggregate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row per check with its checked and failing row counts.

    Each check pairs the number of source rows per row of ``df`` with a failure condition.
    """
    check_results = [
        struct(
            lit(name).alias("check_name"),
            Series(row_count).sum().alias("checked_rows"),
            sum_where(is_failing, row_count).alias("failing_rows"),
        )
        for name, (row_count, is_failing) in checks.items()
    ]
    return df.agg(array(*check_results).alias("lines")).select(inline("lines"))
