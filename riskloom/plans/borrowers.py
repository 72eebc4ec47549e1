"""Additional borrower-level features derived from loans and credit history."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    lower,
    min_by,
    row_number,
    sequence,
    struct,
    trim,
    when,
)

from riskloom.functions.scalar import ratio
from riskloom.functions.series import Series, WeightedSeries, trend_slope
from riskloom.functions.status import CLOSED, UNKNOWN, decode_status
from riskloom.operators.joins import assemble_features, salted_join
from riskloom.operators.lookback import in_lookback
from riskloom.operators.ordering import running_totals
from riskloom.operators.statistics import STATISTICS, compute_entity_stats
from riskloom.operators.tables import distinct_keys, union_by_name
from riskloom.operators.user_functions import (
    DUPLICATE_COUNT,
    Group,
    GroupSplit,
    apply_per_group,
)
from riskloom.plans.applications import read_applications
from riskloom.plans.history import (
    LEVEL,
    REPORT_ORDER,
    ROWS,
    UNKNOWN_FLAG,
    history_rows,
    history_session,
    read_history_rows,
    read_period_history,
    recent_balances,
    filter_valid_reports,
)
from riskloom.plans.history_features import LONG_PERIOD, PERIODS
from riskloom.session import checkpoint_if_sized, resolve_output_folder
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, LOAN, MONTH, STATUS
from riskloom.sources.stored import replace_partitions


def applicant_debt_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total prior credit and debt, debt-to-income and debt-to-credit per applicant.

    Identical loan records are deduplicated; a joint loan counts in full for each owner.
    """
    loans = read_table(spark, data_dir, "bureau").distinct()
    totals = loans.groupBy(APPLICANT).agg(
        count("*").alias("loan_count"),
        Series("amt_credit_sum").sum().alias("total_credit"),
        Series("amt_credit_sum_debt").sum().alias("total_debt"),
    )
    return assemble_features(
        read_applications(spark, data_dir), [totals], APPLICANT
    ).select(
        APPLICANT,
        coalesce("loan_count", lit(0)).alias("loan_count"),
        "total_credit",
        "total_debt",
        ratio("total_debt", "amt_income_total").alias("debt_to_income"),
        ratio("total_debt", "total_credit").alias("debt_to_credit"),
    )


def loan_amount_stats(
    spark: SparkSession,
    data_dir: str,
    key: str = APPLICANT,
    column: str = "amt_credit_sum",
    statistics: Sequence[str] = STATISTICS,
    prefix: str = "bureau_",
) -> DataFrame:
    """Summarise a loan column by ``key`` (default: all ten loan amount statistics per borrower)."""
    return compute_entity_stats(
        read_table(spark, data_dir, "bureau"), key, {column: statistics}, prefix
    )


def latest_reports_stats(
    spark: SparkSession, data_dir: str, reports: int = 10
) -> DataFrame:
    """Summarise each borrower's latest reports, regardless of age, to include stale histories."""
    history = read_history_rows(spark, data_dir)
    recency_window = Window.partitionBy(APPLICANT).orderBy(desc(MONTH), LOAN, LEVEL)
    # Spark also applies this rank limit map-side, so a long history is never shuffled in full.
    features = (
        history.withColumn("rank", row_number().over(recency_window))
        .filter(col("rank") <= reports)
        .groupBy(APPLICANT)
        .agg(
            count("*").alias("row_count"),
            F.max(MONTH).alias("newest_month"),
            F.min(MONTH).alias("oldest_month"),
            F.sum(LEVEL).alias("level_sum"),
            avg(LEVEL).alias("level_mean"),
            F.max(LEVEL).alias("level_max"),
            min_by(LEVEL, "rank").alias("newest_level"),
        )
    )
    return checkpoint_if_sized(features)


def loan_to_applicant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by loan, then by borrower, so that loans with many reports do not dominate."""
    loan_means = (
        recent_balances(read_table(spark, data_dir, "bureau_balance"), LONG_PERIOD)
        .groupBy(LOAN)
        .agg(avg(decode_status(STATUS)).alias("loan_mean"))
    )
    loans = read_table(spark, data_dir, "bureau")
    loan_mean = col("loan_mean")
    severity_sort_key = when(loan_mean.isNotNull(), struct(-loan_mean, LOAN))
    return (
        salted_join(
            distinct_keys(loans, APPLICANT, LOAN), loan_means, [LOAN], "left", loans
        )
        .groupBy(APPLICANT)
        .agg(
            count("*").alias("loans"),
            count(loan_mean).alias("reported_loans"),
            count_if(loan_mean > 0).alias("late_loans"),
            avg(loan_mean).alias("mean_of_means"),
            F.max(loan_mean).alias("max_of_means"),
            min_by(LOAN, severity_sort_key).alias("worst_loan"),
        )
    )


def lookback_by_loan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12-month delinquency per borrower, pivoted by loan state (open, closed, other)."""
    history = read_period_history(spark, data_dir, [LONG_PERIOD], padded=True)
    normalised_state = lower(trim("credit_active"))
    state = when(normalised_state.isin("open", "closed"), normalised_state).otherwise(
        "other"
    )
    aggregates = []
    for name in ("open", "closed", "other"):
        levels = WeightedSeries(LEVEL, ROWS, col("state") == name)
        aggregates += [
            levels.count().alias(f"{name}_rows"),
            levels.mean().alias(f"{name}_level_mean"),
            levels.max().alias(f"{name}_level_max"),
        ]
    return history.withColumn("state", state).groupBy(APPLICANT).agg(*aggregates)


def monthly_worst_level_trend(
    spark: SparkSession, data_dir: str, period: int = 24
) -> DataFrame:
    """Compute the slope of each borrower's monthly maximum level and their last delinquent month.

    The result is independent of loan order. A positive slope indicates worsening delinquency.
    """
    spark = history_session(spark, data_dir)
    is_recent = in_lookback(MONTH, period)
    is_late = ~col(STATUS).isin(UNKNOWN, CLOSED, "0")
    balances = recent_balances(
        read_table(spark, data_dir, "bureau_balance"), period, also=is_late
    )
    return (
        history_rows(read_table(spark, data_dir, "bureau"), balances, padded=True)
        .groupBy(APPLICANT, MONTH)
        .agg(F.max(LEVEL).alias(LEVEL))
        .groupBy(APPLICANT)
        .agg(
            count_if(is_recent).alias("months_reported"),
            trend_slope(LEVEL, MONTH, is_recent).alias("monthly_slope"),
            Series(MONTH, col(LEVEL) > 0).max().alias("last_late_month"),
        )
    )


def lookback_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: int = -24,
    last_month: int = 0,
) -> DataFrame:
    """Backfill monthly point-in-time snapshots of the lookback features for backtesting.

    Snapshots never use data from later months. The table is partitioned by ``as_of_month``, and a
    run overwrites only the partitions from ``first_month`` through ``last_month``.
    """
    if first_month > last_month:
        raise ValueError("first_month must not be after last_month")
    spark = history_session(spark, data_dir)
    month = col(MONTH)
    all_balances = read_table(spark, data_dir, "bureau_balance")
    as_of_balances = all_balances.filter(
        (month <= last_month) | (month.isNull() & (last_month >= 0))
    )
    balances = recent_balances(as_of_balances, LONG_PERIOD - first_month)
    as_of_months = sequence(
        greatest(month, lit(first_month)), least(month + LONG_PERIOD, lit(last_month))
    )
    aggregates = []
    for period in PERIODS:
        levels = WeightedSeries(LEVEL, ROWS, month >= col("as_of_month") - period)
        aggregates += [
            levels.count().alias(f"last_{period}_rows"),
            levels.sum().alias(f"last_{period}_level_sum"),
            levels.mean().alias(f"last_{period}_level_mean"),
            levels.max().alias(f"last_{period}_level_max"),
        ]
    # Repartition before exploding to shuffle the few aggregated rows once, not per as-of month.
    features = (
        history_rows(read_table(spark, data_dir, "bureau"), balances)
        .groupBy(APPLICANT, MONTH, LEVEL)
        .agg(count("*").alias(ROWS))
        .repartition(APPLICANT)
        .withColumn("as_of_month", explode(as_of_months))
        .groupBy(APPLICANT, "as_of_month")
        .agg(*aggregates)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/lookback_backfill"
    return replace_partitions(
        features, path, "as_of_month", range(first_month, last_month + 1)
    )


def delinquency_known_at_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the recent reports received as of each application's submission time.

    Reports and submissions are unioned into one timeline per applicant. Each submission takes the
    running totals at its position, which avoids a range join between the two.
    """
    submissions = distinct_keys(
        read_table(spark, data_dir, "application_updates"),
        "update_id",
        APPLICANT,
        "submitted_at",
    ).withColumnRenamed("submitted_at", "moment")
    loans = distinct_keys(read_table(spark, data_dir, "bureau"), APPLICANT, LOAN)
    level = decode_status(STATUS).alias("level")
    reports = filter_valid_reports(read_table(spark, data_dir, "balance_updates"))
    reports = reports.filter(in_lookback(MONTH, LONG_PERIOD))
    applicant_reports = salted_join(
        reports.distinct(), loans, [LOAN], key_rows=reports, many_partners=True
    )
    report_events = applicant_reports.select(
        APPLICANT,
        col("received_at").alias("moment"),
        lit(1).alias("reports"),
        level,
        struct(*REPORT_ORDER, level).alias("report"),
    )
    timeline = union_by_name([report_events, submissions.withColumn("reports", lit(0))])
    # Reports have a null update_id, so they sort before submissions with the same timestamp.
    order_by = ["moment", asc_nulls_first("update_id")]
    return (
        running_totals(
            timeline, [APPLICANT], order_by, ["reports"], maxima=["level", "report"]
        )
        .filter(col("update_id").isNotNull())
        .select(
            "update_id",
            APPLICANT,
            col("reports_so_far").alias("known_reports"),
            col("level_so_far").alias("max_level"),
            col("report_so_far.level").alias("latest_level"),
        )
    )


RECENT_CONDUCT_SCHEMA = (
    "row_count bigint, late_months bigint, decayed_level double, usual_level int"
)


def recent_conduct(
    history: Group, period: int = 24, decay: float = 0.9
) -> dict[str, Any]:
    """Summarise one borrower's repayment behaviour over the period (example group UDF).

    ``decayed_level`` is the mean level, weighted by ``decay`` per month of distance from month 0.
    """
    months = history[MONTH]
    is_recent = months >= -period
    if not is_recent.any():
        return {"row_count": 0, "late_months": 0}
    months = months[is_recent]
    levels = history[LEVEL][is_recent]
    counts = history[DUPLICATE_COUNT][is_recent]
    distance = np.abs(months)
    weights = counts * decay ** (distance - distance.min())
    return {
        "row_count": counts.sum(),
        "late_months": len(set(months[levels > 0])),
        "decayed_level": weights @ levels / weights.sum(),
        "usual_level": np.bincount(levels, counts).argmax(),
    }


def user_group_function(
    spark: SparkSession,
    data_dir: str,
    func: Callable[..., Mapping[str, Any]] = recent_conduct,
    columns: str = RECENT_CONDUCT_SCHEMA,
    parameters: Mapping[str, Any] | None = None,
    inputs: Sequence[str] = (MONTH, LEVEL),
    padded: bool = False,
    split: GroupSplit | None = None,
) -> DataFrame:
    """Apply a feature UDF to each borrower's history, passed as ``inputs`` and duplicate counts.

    ``inputs`` can be any columns of the prepared history. With ``padded``, a loan without reports
    appears as a row with no month, status or level. See ``apply_per_group`` for details.
    """
    history = read_history_rows(spark, data_dir, padded=padded).select(
        APPLICANT, *inputs
    )
    features = apply_per_group(history, [APPLICANT], func, columns, parameters, split)
    return checkpoint_if_sized(features)


UNKNOWN_STATUS_SCHEMA = (
    "padded_rows bigint, row_count bigint, unknown_sum bigint,"
    " longest_silence int, silent_loan bigint"
)
UNKNOWN_STATUS_SPLIT = GroupSplit(
    by=[LOAN],
    merge=[
        "sum(padded_rows) AS padded_rows",
        "sum(unknown_sum) AS unknown_sum",
        "try_divide(sum(unknown_sum), sum(row_count)) AS unknown_mean",
        "max(longest_silence) AS longest_silence",
        "min_by(silent_loan, struct(-longest_silence, silent_loan)) AS silent_loan",
    ],
)


def loan_silence(loan: Group, period: int) -> dict[str, Any]:
    """Summarise one loan's unknown-status reports (example UDF for histories split by loan).

    ``longest_silence`` is the longest streak of months that have reports, all of unknown status.
    """
    is_recent = np.ma.filled(loan[MONTH] >= -period, False)
    months = np.ma.getdata(loan[MONTH])[is_recent]
    counts = loan[DUPLICATE_COUNT][is_recent]
    is_unknown = loan[UNKNOWN_FLAG][is_recent] == 1
    streak_lengths = {}
    for month in sorted(
        set(months[is_unknown].tolist()) - set(months[~is_unknown].tolist())
    ):
        streak_lengths[month] = streak_lengths.get(month - 1, 0) + 1
    return {
        "padded_rows": loan[DUPLICATE_COUNT][np.ma.getmaskarray(loan[MONTH])].sum(),
        "row_count": counts.sum(),
        "unknown_sum": counts[is_unknown].sum(),
        "longest_silence": max(streak_lengths.values(), default=0),
        "silent_loan": loan[LOAN][0] if streak_lengths else None,
    }


def user_function_unknown_statuses(
    spark: SparkSession, data_dir: str, period: int = LONG_PERIOD
) -> DataFrame:
    """Use a group UDF to measure how long each borrower's loans had an unknown status.

    The UDF reads loan IDs, so histories are split by loan to avoid holding a large one in one task.
    """
    return user_group_function(
        spark,
        data_dir,
        loan_silence,
        UNKNOWN_STATUS_SCHEMA,
        {"period": period},
        inputs=[LOAN, MONTH, UNKNOWN_FLAG],
        padded=True,
        split=UNKNOWN_STATUS_SPLIT,
    )
