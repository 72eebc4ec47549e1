"""History features: lookback statistics, trends and short-to-long-period ratios."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from riskloom.functions.series import WeightedSeries
from riskloom.functions.status import STATUS_CODES
from riskloom.operators import lookback
from riskloom.operators.joins import assemble_features, has_hot_value, salted_join
from riskloom.operators.ordering import SLICE, with_slices
from riskloom.operators.statistics import MeasureSpec, summarise_weighted
from riskloom.operators.tables import fill_missing
from riskloom.plans.applications import read_applications
from riskloom.plans.history import (
    LEVEL,
    ROWS,
    UNKNOWN_FLAG,
    history_session,
    read_balances,
    read_period_history,
    recent_balances,
    tallied_history,
)
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, LOAN, MONTH, STATUS

SHORT_PERIOD, LONG_PERIOD = PERIODS = (6, 12)

# The statistics that downstream models expect for each period.
HISTORY_SPECS = {
    LEVEL: ("sum", "mean", "max", "std", "skew", "kurt"),
    UNKNOWN_FLAG: ("sum", "mean"),
}


def add_history_features(
    applicants: DataFrame, loans: DataFrame, balances: DataFrame
) -> DataFrame:
    """Append 16 lookback statistics, the six-month trend and 8 ratios to ``applicants``.

    All features are null for an applicant without loans. The job fails if a loan in ``loans`` has
    an undecodable status in any month. The balances are scanned once.
    """
    return assemble_features(
        applicants, [borrower_features(loans, balances)], APPLICANT
    )


def borrower_features(loans: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute the features for ``add_history_features``, with one row per borrower."""
    is_invalid = ~col(STATUS).isin(*STATUS_CODES)
    filtered_df = recent_balances(
        balances.select(LOAN, MONTH, STATUS), LONG_PERIOD, also=is_invalid
    )
    # Only the trend needs monthly granularity, so earlier months are bucketed by period.
    month = when(lookback.in_lookback(MONTH, SHORT_PERIOD), col(MONTH)).otherwise(
        lookback.period_start(MONTH, PERIODS)
    )
    segments = _history_segments(
        loans, filtered_df.withColumn(MONTH, month), keep=list(HISTORY_SPECS)
    )

    measures = lookback.lookback_measures(MONTH, PERIODS, HISTORY_SPECS)
    trend = lookback.trend_aggregates(MONTH, LEVEL, [SHORT_PERIOD], ROWS)
    features = summarise_weighted(segments, [APPLICANT], measures, ROWS, also=trend)
    return features.select("*", *lookback.period_fractions(features, [PERIODS]))


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 25 history features for every application from the source Parquet tables."""
    spark = history_session(spark, data_dir)
    return add_history_features(
        read_applications(spark, data_dir).select(APPLICANT),
        read_table(spark, data_dir, "bureau"),
        read_table(spark, data_dir, "bureau_balance"),
    )


def all_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lookback statistics over each borrower's entire history.

    A loan without reports contributes one row with a null level and an unknown-status flag of 0.
    """
    spark = history_session(spark, data_dir)
    balances = fill_missing(
        read_table(spark, data_dir, "bureau_balance").drop(MONTH), 0
    )
    history = tallied_history(
        read_table(spark, data_dir, "bureau"), balances, padded=True
    )
    return lookback.all_history_stats(history, APPLICANT, HISTORY_SPECS, ROWS)


def recent_vs_lifetime_delinquency(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[float] = (*PERIODS, lookback.ALL_HISTORY),
) -> DataFrame:
    """Compute each borrower's lookback and lifetime statistics in a single aggregation.

    If ``periods`` includes ``ALL_HISTORY``, each lookback also gets the difference between its mean
    level and the lifetime mean; a positive value indicates higher delinquency than usual.
    """
    spark = history_session(spark, data_dir)
    finite_periods = [
        period for period in dict.fromkeys(periods) if period != lookback.ALL_HISTORY
    ]
    # Months outside every lookback only affect lifetime statistics, so they share one bucket.
    month = lookback.period_start(MONTH, finite_periods or [0])
    balances = read_balances(spark, data_dir).withColumn(MONTH, month)
    history = tallied_history(
        read_table(spark, data_dir, "bureau"), balances, padded=True
    )
    features = lookback.lookback_stats(
        history, APPLICANT, MONTH, periods, HISTORY_SPECS, ROWS
    )
    lifetime_mean = col(f"{lookback.ALL_HISTORY_PREFIX}{LEVEL}_mean")
    shift_periods = finite_periods if lookback.ALL_HISTORY in periods else []
    return features.withColumns(
        {
            f"last_{k}_level_shift": col(f"last_{k}_{LEVEL}_mean") - lifetime_mean
            for k in shift_periods
        }
    )


def lookback_order_stats(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Compute the minimum, count, exact median and IQR of each borrower's levels."""
    history = read_period_history(spark, data_dir, periods, padded=True)
    specs = {LEVEL: ("min", "count", "median", "iqr")}
    return lookback.lookback_stats(history, APPLICANT, MONTH, periods, specs, ROWS)


def multi_period_lookback_stats(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (1, 3, 6, 12, 24, 60)
) -> DataFrame:
    """Compute lookback statistics with one row per borrower and period, to compare periods."""
    history = read_period_history(spark, data_dir, periods, padded=True)
    # Repartition before the explode to shuffle a borrower's few rows once, not once per period.
    period_history = (
        history.groupBy(APPLICANT, MONTH, LEVEL, UNKNOWN_FLAG)
        .agg(F.sum(ROWS).alias(ROWS))
        .repartition(APPLICANT)
        .withColumn("period", explode(lit(sorted(set(periods)))))
    )
    in_period = col(MONTH) >= -col("period")
    level_stats = {"row_count": "count"} | {
        f"level_{stat}": stat for stat in HISTORY_SPECS[LEVEL]
    }
    unknown_stats = {f"unknown_{stat}": stat for stat in HISTORY_SPECS[UNKNOWN_FLAG]}
    measures = [
        MeasureSpec(LEVEL, level_stats, in_period),
        MeasureSpec(UNKNOWN_FLAG, unknown_stats, in_period),
    ]
    return summarise_weighted(period_history, [APPLICANT, "period"], measures, ROWS)


def multi_period_trends(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (6, 12, 24, 60)
) -> DataFrame:
    """Compute each borrower's delinquency trend per period; positive means worse in the past."""
    spark = history_session(spark, data_dir)
    balances = recent_balances(
        read_table(spark, data_dir, "bureau_balance"), max(periods)
    )
    segments = _history_segments(read_table(spark, data_dir, "bureau"), balances)
    return segments.groupBy(APPLICANT).agg(
        *lookback.trend_aggregates(MONTH, LEVEL, periods, ROWS)
    )


def multi_period_fractions(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[tuple[int, int]] = ((3, 12), (6, 24), (12, 60)),
) -> DataFrame:
    """Compute short-to-long-period ratios per borrower to detect recent deterioration."""
    periods = sorted({period for pair in pairs for period in pair})
    specs = {LEVEL: ("sum", "mean", "max", "std"), UNKNOWN_FLAG: ("sum", "mean")}
    history = read_period_history(spark, data_dir, periods, padded=True)
    features = lookback.lookback_stats(history, APPLICANT, MONTH, periods, specs, ROWS)
    return features.select(APPLICANT, *lookback.period_fractions(features, pairs))


def read_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``level_mean`` over the long period for applicants with a report in that period."""
    history = read_period_history(spark, data_dir, [LONG_PERIOD])
    return history.groupBy(APPLICANT).agg(
        WeightedSeries(LEVEL, ROWS).mean().alias("level_mean")
    )


def _history_segments(
    loans: DataFrame, balances: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build trend segments from the padded history, ordering each month's rows by loan, then level.

    Without a hot applicant or loan key, the history is partitioned by applicant and downstream
    steps reuse that shuffle. Otherwise slices are computed on the much smaller loans table. An
    applicant with many loans spans several slices, and each loan adds a bounded number of rows.
    """
    loans = loans.select(APPLICANT, LOAN).filter(col(APPLICANT).isNotNull())
    if has_hot_value(loans, [APPLICANT, LOAN]):
        sliced_loans = with_slices(
            loans.groupBy(APPLICANT, LOAN).count(), [APPLICANT, LOAN]
        )
        join = partial(salted_join, key_rows=loans)
        history = tallied_history(sliced_loans, balances, padded=True, join=join)
        history = history.withColumn(ROWS, col(ROWS) * col("count"))
    else:
        history = tallied_history(loans, balances, padded=True, join=type(loans).join)
        history = history.repartition(APPLICANT).withColumn(SLICE, lit(0))
    return lookback.trend_segments(
        history, APPLICANT, MONTH, LEVEL, [LOAN, LEVEL], ROWS, keep
    )
