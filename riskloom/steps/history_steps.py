"""Individual steps of the history job."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.series import trend_slope
from riskloom.operators import lookback
from riskloom.operators.joins import assemble_features
from riskloom.operators.ordering import recency_index, sort_history
from riskloom.operators.statistics import STATISTICS, compute_entity_stats
from riskloom.operators.tables import distinct_keys, table_shape
from riskloom.operators.user_functions import (
    DUPLICATE_COUNT,
    Group,
    apply_per_group,
    map_values,
)
from riskloom.plans.applications import read_applications
from riskloom.plans.history import (
    LEVEL,
    ROWS,
    UNKNOWN_FLAG,
    history_session,
    read_balances,
    read_history_rows,
    read_period_history,
    recent_balances,
    with_dpd_levels,
)
from riskloom.plans.history_features import (
    HISTORY_SPECS,
    LONG_PERIOD,
    PERIODS,
    SHORT_PERIOD,
)
from riskloom.session import resolve_output_folder
from riskloom.sources.csv_files import scan_csv, write_csv
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, LOAN, MONTH, STATUS


def decoded_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the days-past-due (DPD) level to each unfilled balance report."""
    return with_dpd_levels(read_table(spark, data_dir, "bureau_balance")).drop(
        UNKNOWN_FLAG
    )


def unknown_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unknown-status flag to each unfilled balance report."""
    return with_dpd_levels(read_table(spark, data_dir, "bureau_balance")).drop(LEVEL)


def short_period_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filled balance reports in the six-month lookback window."""
    return recent_balances(read_table(spark, data_dir, "bureau_balance"), SHORT_PERIOD)


def owned_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the filled balance reports to their borrowers, keeping loans without reports."""
    return read_history_rows(spark, data_dir, padded=True).select(
        APPLICANT, LOAN, MONTH, STATUS
    )


def balance_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the balance table."""
    return table_shape(read_table(spark, data_dir, "bureau_balance"))


def borrower_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of applicants with a previous loan."""
    return distinct_keys(read_table(spark, data_dir, "bureau"), APPLICANT)


def loan_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ten statistics of the loan origination day for each borrower."""
    loans = read_table(spark, data_dir, "bureau")
    return compute_entity_stats(loans, APPLICANT, {"days_credit": STATISTICS})


def level_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each borrower's DPD levels over twelve months."""
    return _level_statistic(spark, data_dir, "sum")


def level_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's mean DPD level over twelve months."""
    return _level_statistic(spark, data_dir, "mean")


def level_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's maximum DPD level over twelve months."""
    return _level_statistic(spark, data_dir, "max")


def level_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's minimum DPD level over twelve months."""
    return _level_statistic(spark, data_dir, "min")


def level_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each borrower's DPD levels over twelve months."""
    return _level_statistic(spark, data_dir, "std")


def level_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each borrower's DPD level values over twelve months."""
    return _level_statistic(spark, data_dir, "count")


def level_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of each borrower's DPD levels over twelve months."""
    return _level_statistic(spark, data_dir, "skew")


def level_kurt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess kurtosis of each borrower's DPD levels over twelve months."""
    return _level_statistic(spark, data_dir, "kurt")


def level_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interquartile range of each borrower's DPD levels over twelve months."""
    return _level_statistic(spark, data_dir, "iqr")


def level_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's median DPD level over twelve months."""
    return _level_statistic(spark, data_dir, "median")


def period_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's 16 statistics over the short and long lookback periods."""
    history = read_period_history(spark, data_dir, PERIODS, padded=True)
    return lookback.lookback_stats(
        history, APPLICANT, MONTH, PERIODS, HISTORY_SPECS, ROWS
    )


def short_period_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the short-period statistics by column name."""
    features = period_statistics(spark, data_dir)
    return features.select(APPLICANT, *lookback.period_columns(features, SHORT_PERIOD))


def short_to_long_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each short-period statistic to its long-period counterpart."""
    features = period_statistics(spark, data_dir)
    return features.select(APPLICANT, *lookback.period_fractions(features, [PERIODS]))


def applicant_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join loan counts and DPD level sums to all applicants, with nulls for those without loans."""
    loan_counts = compute_entity_stats(
        read_table(spark, data_dir, "bureau"), APPLICANT, {LOAN: ["count"]}
    )
    applicants = read_applications(spark, data_dir).select(APPLICANT)
    return assemble_features(
        applicants, [loan_counts, level_sum(spark, data_dir)], APPLICANT
    )


def loans_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each borrower's loans by origination day, most recent first."""
    return sort_history(
        read_table(spark, data_dir, "bureau"), APPLICANT, "days_credit", [LOAN]
    )


def numbered_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each borrower's loans by origination day, most recent first."""
    loans = read_table(spark, data_dir, "bureau").select(APPLICANT, LOAN, "days_credit")
    return recency_index(loans, APPLICANT, "days_credit", [LOAN])


def loan_level_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly slope of each loan's DPD level over all its reports."""
    reports = with_dpd_levels(read_balances(spark, data_dir))
    return reports.groupBy(LOAN).agg(trend_slope(LEVEL, MONTH).alias("level_slope"))


def loan_level_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DPD trends per reported loan; null if all its reports predate the lookback window."""
    spark = history_session(spark, data_dir)
    balances = read_table(spark, data_dir, "bureau_balance")
    reports = with_dpd_levels(recent_balances(balances, LONG_PERIOD))
    trends = lookback.lookback_trend(reports, LOAN, MONTH, LEVEL, PERIODS, [])
    return assemble_features(distinct_keys(balances, LOAN), [trends], LOAN)


def tidy_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the type of each bureau loan with a user-defined function."""
    normalised = map_values(
        "credit_type", lambda value: (value or "unstated").strip().lower(), "string"
    )
    return read_table(spark, data_dir, "bureau").select(
        LOAN, APPLICANT, normalised.alias("loan_type")
    )


def usual_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each borrower's most frequent loan type with a user-defined group function.

    Null counts as a separate loan type and ranks last in ties.
    """
    loans = read_table(spark, data_dir, "bureau").select(APPLICANT, "credit_type")
    return apply_per_group(
        loans, [APPLICANT], _most_frequent_loan_type, "usual_type string, loans bigint"
    )


def exported_level_sums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the DPD level sums to CSV and read them back."""
    features = level_sum(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/level_sums"
    write_csv(features, path)
    return scan_csv(spark, path, features.schema)


def _level_statistic(spark: SparkSession, data_dir: str, statistic: str) -> DataFrame:
    history = read_period_history(spark, data_dir, [LONG_PERIOD], padded=True)
    specs = {LEVEL: [statistic]}
    return lookback.lookback_stats(
        history, APPLICANT, MONTH, [LONG_PERIOD], specs, ROWS
    )


def _most_frequent_loan_type(loans: Group) -> dict[str, Any]:
    type_counts = zip(
        loans[DUPLICATE_COUNT], loans["credit_type"].tolist(), strict=True
    )
    loan_count, loan_type = min(
        type_counts, key=lambda pair: (-pair[0], pair[1] is None, pair[1])
    )
    return {"usual_type": loan_type, "loans": loan_count}
