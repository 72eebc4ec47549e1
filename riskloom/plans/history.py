"""Applicant history: the monthly balance reports for all of an applicant's bureau loans.

A null month defaults to 0 and a null status to '0'. Reports and loan records are not deduplicated.
A single pooled account can hold a large share of all reports, so the history is built in one of
two ways to handle the skew:

* ``tallied_history`` pre-aggregates identical reports before the join, with the count in ``ROWS``.
  This suits jobs that do not need full monthly granularity, since each loan reduces to a few rows.
* ``history_rows`` keeps one row per report and salts the join for loans with the most reports.

Both also salt the join for loans that are hot keys in the bureau table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from riskloom.functions.scalar import equals_flag
from riskloom.functions.status import STATUS_CODES, UNKNOWN, decode_status
from riskloom.operators.joins import join_history_to_accounts, salted_join
from riskloom.operators.lookback import filter_lookback, period_start
from riskloom.operators.ordering import recency_index
from riskloom.operators.tables import fill_missing
from riskloom.session import resolve_output_folder, sized_session, get_sized_task_count
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, LOAN, MONTH, STATUS
from riskloom.sources.stored import overwrite_table

LEVEL = "bureau_balance_dpd_level"
UNKNOWN_FLAG = "bureau_balance_status_unknown"
ROWS = "tally"

# Sort order for deduplicating reports on the same loan and month; the last one is kept.
REPORT_ORDER = ("reported_at", "report_id")

_SLICES_PER_TASK = 5


def with_dpd_levels(reports: DataFrame) -> DataFrame:
    """Append the days-past-due level and the unknown-status flag."""
    return reports.withColumns(
        {LEVEL: decode_status(STATUS), UNKNOWN_FLAG: equals_flag(STATUS, UNKNOWN)}
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Fill nulls in raw reports and keep those whose status exactly matches a valid code."""
    return fill_missing(reports, 0).filter(col(STATUS).isin(*STATUS_CODES))


def invalid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with an invalid status code, unmodified."""
    return reports.filter(~col(STATUS).isin(*STATUS_CODES))


def history_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return a session sized to the report count, so that per-task memory stays bounded."""
    return sized_session(spark, read_table(spark, data_dir, "bureau_balance").count())


def read_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the balance reports, filling a null month or status with 0."""
    return fill_missing(read_table(spark, data_dir, "bureau_balance"), 0)


def recent_balances(
    balances: DataFrame, period: int, also: Column | bool = False
) -> DataFrame:
    """Keep reports in the period, plus earlier ones that match ``also``, then fill nulls.

    Filtering on the raw values allows predicate pushdown to the scan.
    """
    include_null_month = col(MONTH).isNull() & (period >= 0)
    return fill_missing(
        filter_lookback(balances, MONTH, period, include_null_month | also), 0
    )


def balances_by_period(balances: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Return null-filled reports within any of ``periods``, with months bucketed by period."""
    return recent_balances(balances, max(periods)).withColumn(
        MONTH, period_start(MONTH, periods)
    )


def tallied_history(
    loans: DataFrame,
    balances: DataFrame,
    *,
    padded: bool = False,
    join: Callable[..., DataFrame] = salted_join,
) -> DataFrame:
    """Count identical rows of null-filled ``balances``, ``join`` to ``loans`` and decode statuses.

    With ``padded``, a loan without balances is kept as one row with null month, status and level.
    """
    report_counts = balances.groupBy(*balances.columns).agg(count("*").alias(ROWS))
    if not padded:
        return with_dpd_levels(join(loans, report_counts, [LOAN], "inner"))
    # Force a sort-merge join: reports compress so well that Spark might broadcast the counts.
    return with_dpd_levels(
        join(loans, report_counts.hint("merge"), [LOAN], "left").fillna({ROWS: 1})
    )


def read_period_history(
    spark: SparkSession, data_dir: str, periods: Sequence[int], *, padded: bool = False
) -> DataFrame:
    """Read the history, pre-aggregated to the coarsest grain for lookbacks over ``periods``."""
    spark = history_session(spark, data_dir)
    balances = balances_by_period(
        read_table(spark, data_dir, "bureau_balance"), periods
    )
    return tallied_history(
        read_table(spark, data_dir, "bureau"), balances, padded=padded
    )


def history_rows(
    loans: DataFrame, balances: DataFrame, *, padded: bool = False
) -> DataFrame:
    """Join null-filled ``balances`` to every matching loan record and decode statuses.

    With ``padded``, a loan without balances is kept as one row with null month, status and level.
    """
    owners = loans.select(LOAN, APPLICANT)
    num_tasks = get_sized_task_count(balances)
    if padded:
        joined_df = join_history_to_accounts(balances, owners, LOAN, tasks=num_tasks)
    else:
        joined_df = salted_join(
            balances, owners, [LOAN], many_partners=True, tasks=num_tasks
        )
    return with_dpd_levels(joined_df.select(APPLICANT, LOAN, MONTH, STATUS))


def read_history_rows(
    spark: SparkSession, data_dir: str, *, padded: bool = False
) -> DataFrame:
    """Read all reports and return their ``history_rows``."""
    spark = history_session(spark, data_dir)
    loans = read_table(spark, data_dir, "bureau")
    return history_rows(loans, read_balances(spark, data_dir), padded=padded)


def prepared_history_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the null-filled, decoded history with applicant IDs. Fails on an undecodable status."""
    path = f"{resolve_output_folder(spark, output_dir)}/prepared_history"
    return overwrite_table(read_history_rows(spark, data_dir, padded=True), path)


def history_recency_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each applicant's history, indexed in the order used to fit trends.

    Rows are ordered by month descending, then by loan and level. Within a file, an applicant's rows
    are contiguous and sorted; a very long history can span multiple files.
    """
    history = read_history_rows(spark, data_dir, padded=True).select(
        APPLICANT, LOAN, MONTH, col(LEVEL).alias("level")
    )
    sized_spark = history.sparkSession
    num_slices = None
    if sized_spark is not spark:
        # One task can get several slices of a long history, so size each as a fraction of its load.
        num_slices = _SLICES_PER_TASK * int(
            sized_spark.conf.get("spark.sql.shuffle.partitions")
        )
    indexed_df = (
        recency_index(history, APPLICANT, MONTH, [LOAN, "level"], num_slices)
        .select(APPLICANT, "recency_index", LOAN, MONTH, "level")
        .sortWithinPartitions(APPLICANT, "recency_index")
    )
    return overwrite_table(
        indexed_df, f"{resolve_output_folder(spark, output_dir)}/history_by_recency"
    )
