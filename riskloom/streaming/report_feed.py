"""Streaming jobs for unvalidated monthly reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from riskloom.functions.status import STATUS_CODES, decode_status
from riskloom.operators.ordering import preceding_frame
from riskloom.operators.tables import fill_missing
from riskloom.plans.history import (
    invalid_reports,
    filter_valid_reports,
    with_dpd_levels,
)
from riskloom.session import checkpoint, resolve_output_folder
from riskloom.sources.folders import exists
from riskloom.sources.inputs import local_table, read_table
from riskloom.sources.schemas import LOAN, STATUS
from riskloom.sources.stored import EventLog, KeyedTable, append_new_rows
from riskloom.streaming.feeds import AVAILABLE_NOW, Pace

REPORT_ID = "report_id"

_ALERT_COLUMNS = (REPORT_ID, LOAN, "level", "previous_worst")
_ALERT_LOG_SCHEMA = (
    f"{REPORT_ID} long, {LOAN} long, level int, previous_worst int, change long"
)


def stream_balance_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate, deduplicate, decode and store incoming reports, quarantining invalid ones."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/balance_ingest"
    stream = pace.read(spark, data_dir, "balance_updates")
    valid_log = EventLog(
        spark,
        f"{job_dir}/reports",
        with_dpd_levels(stream).schema,
        REPORT_ID,
        "received_at",
    )
    quarantine_log = EventLog(
        spark, f"{job_dir}/quarantine", stream.schema, REPORT_ID, "received_at"
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        valid_log.append(with_dpd_levels(filter_valid_reports(batch).distinct()))
        quarantine_log.append(invalid_reports(batch).distinct())

    pace.run(stream, job_dir, process_batch)
    return valid_log.read()


def stream_daily_delinquency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain delinquency metrics per report date. A late report updates the row for its date.

    Reports are deduplicated across batches before their counts are added to the stored totals.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/daily_delinquency"
    stream = pace.read(spark, data_dir, "balance_updates")
    stream = fill_missing(
        stream.select(REPORT_ID, STATUS, "reported_at", "received_at"), 0
    )
    seen_schema = stream.select(REPORT_ID, "received_at").schema
    seen_log = EventLog(
        spark, f"{job_dir}/reports", seen_schema, REPORT_ID, "received_at"
    )
    daily_table = KeyedTable(
        spark,
        f"{job_dir}/days",
        _aggregate_by_day(_compute_report_counts(stream)).schema,
        ["report_date"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_reports = checkpoint(seen_log.unseen(batch.distinct()))
        tag = f"batch{batch_id}"
        # Mark reports as seen only after counting them. The tag prevents double counting on retry.
        if daily_table.last_tag() != tag:
            daily_table.replace(
                _aggregate_by_day(
                    _compute_report_counts(new_reports).unionByName(
                        daily_table.read().drop("level_mean")
                    )
                ),
                tag,
            )
        seen_log.append(new_reports, all_unseen=True)

    pace.run(stream, job_dir, process_batch)
    return daily_table.read().drop("level_sum")


def stream_worsening_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert whenever a report exceeds a loan's previous worst delinquency level.

    Each batch appends its alerts to the Parquet table ``worsening_alerts/alerts``, with ``change``
    1. A late file can invalidate alerts that it should have preceded; those are retracted by
    appending them again with ``change`` -1. Replays and file order therefore do not affect the
    result of ``read_active_alerts``.

    Only a loan's first report at each level can raise an alert, so its state holds just those
    reports (at most six), each with the previous worst level.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    job_dir = f"{output_dir}/worsening_alerts"
    level = decode_status(STATUS).alias("level")
    stream = filter_valid_reports(pace.read(spark, data_dir, "balance_updates"))
    stream = stream.select(LOAN, "received_at", REPORT_ID, level).filter("level > 0")
    empty_reports = local_table(spark, [], stream.schema)
    schema = _get_first_reports_by_level(empty_reports).schema
    state_table = KeyedTable(spark, f"{job_dir}/loans", schema, [LOAN], bucketed=True)
    if not state_table.exists():
        history = read_table(spark, data_dir, "bureau_balance").select(LOAN, level)
        worst_levels = (
            history.filter("level > 0").groupBy(LOAN).agg(F.max("level").alias("level"))
        )
        state_table.replace(
            _get_first_reports_by_level(
                empty_reports.unionByName(worst_levels, allowMissingColumns=True)
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        old_state = checkpoint(state_table.lookup(batch))
        stored_reports = old_state.select(LOAN, inline("firsts")).drop("previous_worst")
        new_state = checkpoint(
            _get_first_reports_by_level(batch.unionByName(stored_reports))
        )
        changes = _compute_net_changes(
            _build_alert_changes(new_state, 1).union(
                _build_alert_changes(old_state, -1)
            )
        )
        # Write the state last: until it is committed, a restart recomputes the same changes.
        append_new_rows(changes, f"{job_dir}/alerts/batch={batch_id}", _ALERT_COLUMNS)
        state_table.upsert(new_state)

    pace.run(stream, job_dir, process_batch)
    return read_active_alerts(spark, output_dir)


def read_active_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the alerts that have not been retracted. Safe to call while the stream is running."""
    path = f"{output_dir}/worsening_alerts/alerts"
    if not exists(spark, path):
        return local_table(spark, [], _ALERT_LOG_SCHEMA).drop("change")
    return _compute_net_changes(
        spark.read.schema(_ALERT_LOG_SCHEMA).parquet(path)
    ).drop("change")


def _build_alert_changes(loan_state: DataFrame, change: int) -> DataFrame:
    first_reports = loan_state.select(LOAN, inline("firsts"))
    alerts = first_reports.filter(
        isnotnull(REPORT_ID) & (col("level") > col("previous_worst"))
    )
    return alerts.select(*_ALERT_COLUMNS, lit(change).alias("change"))


def _compute_net_changes(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy(*_ALERT_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def _compute_report_counts(reports: DataFrame) -> DataFrame:
    """Return each report's contribution to the daily metrics."""
    level = when(col(STATUS).isin(*STATUS_CODES), decode_status(STATUS))
    is_delayed = col("received_at") > col("reported_at") + expr("INTERVAL 24 HOURS")
    counts = {
        "reports": lit(1),
        "delayed_reports": is_delayed,
        "invalid_reports": level.isNull(),
        "overdue_reports": level > 0,
        "level_sum": level,
    }
    return reports.select(
        to_date("reported_at").alias("report_date"),
        *(zeroifnull(count.cast("long")).alias(name) for name, count in counts.items()),
    )


def _aggregate_by_day(counts: DataFrame) -> DataFrame:
    daily_totals = counts.groupBy("report_date").agg(
        *(F.sum(c).alias(c) for c in counts.columns[1:])
    )
    return daily_totals.withColumn(
        "level_mean", expr("try_divide(level_sum, reports - invalid_reports)")
    )


def _get_first_reports_by_level(reports: DataFrame) -> DataFrame:
    """Collect each loan's first report per level, with the previous worst level, into ``firsts``.

    The stored history is represented by a report with a null timestamp and ID, which sorts first.
    """
    arrival_key = struct("received_at", REPORT_ID)
    first_reports = reports.groupBy(LOAN, "level").agg(
        F.min(arrival_key).alias("arrival")
    )
    previous_worst = F.max("level").over(
        preceding_frame(Window.partitionBy(LOAN).orderBy("arrival"))
    )
    with_previous_worst = first_reports.withColumn(
        "previous_worst", zeroifnull(previous_worst)
    )
    report_struct = struct(
        "arrival.received_at", f"arrival.{REPORT_ID}", "level", "previous_worst"
    )
    return with_previous_worst.groupBy(LOAN).agg(
        collect_list(report_struct).alias("firsts")
    )
