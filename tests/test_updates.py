"""Tests that merge and streaming results are unaffected by batching, replays and interruptions."""

import os
import shutil
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.operators.cohorts import group_aggregate
from riskloom.plans import ingest, updates, updates_sql
from riskloom.sources import stored
from riskloom.sources.stored import EventLog, KeyedTable
from riskloom.streaming import (
    application_feed,
    application_feed_sql,
    balance_feed,
    balance_feed_sql,
    report_feed,
    report_feed_sql,
)
from riskloom.streaming.feeds import Pace
from tests.awkward import INVALID_STATUSES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    read_rows,
    write_table,
)

REPORTS = "balance_updates"
SUBMISSIONS = "application_updates"

MERGES = [
    (updates.balance_updates_upsert, REPORTS, updates_sql.BALANCE_UPDATES_UPSERT),
    (
        updates.application_updates_upsert,
        SUBMISSIONS,
        updates_sql.APPLICATION_UPDATES_UPSERT,
    ),
    (updates.history_features_refresh, REPORTS, updates_sql.HISTORY_FEATURES_REFRESH),
    (
        updates.cohort_statistics_refresh,
        SUBMISSIONS,
        updates_sql.COHORT_STATISTICS_REFRESH,
    ),
]
STREAMS = [
    (report_feed.stream_balance_ingest, REPORTS, report_feed_sql.INGESTED_REPORTS),
    (report_feed.stream_daily_delinquency, REPORTS, report_feed_sql.DAILY_DELINQUENCY),
    (report_feed.stream_worsening_alerts, REPORTS, report_feed_sql.WORSENING_ALERTS),
    (
        application_feed.stream_application_features,
        SUBMISSIONS,
        application_feed_sql.LIVE_APPLICATION_FEATURES,
    ),
    (
        application_feed.stream_cohort_statistics,
        SUBMISSIONS,
        application_feed_sql.LIVE_COHORT_STATISTICS,
    ),
    (
        balance_feed.stream_lookback_features,
        "bureau_balance",
        balance_feed_sql.LIVE_LOOKBACK_FEATURES,
    ),
]


def parametrize_jobs(cases):
    names = [job.__name__ for job, *_ in cases]
    return pytest.mark.parametrize("job, feed, sql", cases, ids=names)


class IncrementalSource:
    """A copy of a data directory with one table split into three batches delivered on demand."""

    def __init__(self, source_dir: str, base_dir: Path, table_name: str):
        self.data_dir = str(base_dir / "data")
        self.output_dir = str(base_dir / "output")
        self._rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
        self._files = Path(self.data_dir, f"{table_name}.parquet")
        self._files.mkdir(parents=True)
        # Copy file contents without permissions, since the source may be read-only.
        for table_path in Path(source_dir).glob("*.parquet"):
            if table_path.stem != table_name:
                shutil.copyfile(table_path, Path(self.data_dir, table_path.name))

    def deliver(self, *batch_indices: int) -> None:
        batch_size = len(self._rows) // 3 + 1
        for batch_index in batch_indices:
            self._add(self._rows.slice(batch_index * batch_size, batch_size))

    def deliver_one_row(self, **changes) -> None:
        self._add(
            pa.Table.from_pylist(
                [self._rows.to_pylist()[0] | changes], self._rows.schema
            )
        )

    def _add(self, rows: pa.Table) -> None:
        file_index = len(list(self._files.iterdir()))
        path = self._files / f"{file_index}.parquet"
        pq.write_table(rows, path)
        os.utime(path, (1e9 + file_index, 1e9 + file_index))


class SimulatedCrash(Exception):
    pass


def run_until_first_write(monkeypatch, job, *job_args):
    """Simulate a crash after the job's first write, before it can checkpoint its progress."""

    def inject_crash(write):
        def write_and_crash(*args, **kwargs):
            write(*args, **kwargs)
            raise SimulatedCrash("stopped by the test")

        return write_and_crash

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        for cls, method in [
            (KeyedTable, "replace"),
            (KeyedTable, "upsert"),
            (EventLog, "append"),
        ]:
            patch.setattr(cls, method, inject_crash(getattr(cls, method)))
        job(*job_args)


@parametrize_jobs(MERGES)
def test_incremental_merge_matches_full_rebuild(
    spark, awkward_dir, tmp_path, monkeypatch, job, feed, sql
):
    first, second = (
        IncrementalSource(awkward_dir, tmp_path / name, feed)
        for name in ("first", "second")
    )
    first.deliver(0, 1)
    second.deliver(1, 2)
    job(spark, first.data_dir, first.output_dir)
    run_until_first_write(monkeypatch, job, spark, second.data_dir, first.output_dir)
    assert_matches_sql(job(spark, second.data_dir, first.output_dir), awkward_dir, sql)
    assert_matches_sql(job(spark, first.data_dir, first.output_dir), awkward_dir, sql)


@parametrize_jobs(STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job, feed, sql
):
    source = IncrementalSource(awkward_dir, tmp_path, feed)
    job_args = (spark, source.data_dir, source.output_dir, Pace(files_per_batch=1))
    source.deliver(0)
    assert_matches_sql(job(*job_args), source.data_dir, sql)
    source.deliver(1, 2, 0)
    run_until_first_write(monkeypatch, job, *job_args)
    assert_matches_sql(job(*job_args), source.data_dir, sql)


@pytest.mark.parametrize(
    "job, table",
    [
        (updates.balance_updates_upsert, "invalid_reports"),
        (report_feed.stream_balance_ingest, "balance_ingest/quarantine"),
    ],
)
def test_invalid_reports_are_quarantined_once(spark, awkward_dir, tmp_path, job, table):
    for _ in range(2):
        job(spark, awkward_dir, str(tmp_path))
    reports = {
        (row["report_id"], row["status"]) for row in read_rows(awkward_dir, REPORTS)
    }
    quarantined = (
        spark.read.parquet(str(tmp_path / table))
        .select("report_id", "status")
        .collect()
    )
    assert sorted(quarantined) == sorted(
        report for report in reports if report[1] in INVALID_STATUSES
    )


def test_alerts_are_appended_exactly_once_per_batch(spark, tmp_path, monkeypatch):
    write_table(tmp_path, "bureau_balance", [{"sk_id_bureau": 1, "status": "1"}])
    write_table(tmp_path, REPORTS, [{"sk_id_bureau": 1}])
    source = IncrementalSource(str(tmp_path), tmp_path / "run", REPORTS)
    job_args = (spark, source.data_dir, source.output_dir)
    log_dir = Path(source.output_dir, "worsening_alerts/alerts")

    def deliver_report(report_id, status):
        received_at = datetime(2025, 3, report_id)
        source.deliver_one_row(
            report_id=report_id, status=status, received_at=received_at
        )

    def simulate_crash(*_):
        raise SimulatedCrash("stopped by the test")

    deliver_report(5, "3")
    assert report_feed.stream_worsening_alerts(*job_args).collect() == [(5, 1, 3, 1)]
    initial_files = set(log_dir.rglob("*.parquet"))
    deliver_report(2, "4")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "upsert", simulate_crash)
        report_feed.stream_worsening_alerts(*job_args)
    assert report_feed.read_active_alerts(spark, source.output_dir).collect() == [
        (2, 1, 4, 1)
    ]
    assert report_feed.stream_worsening_alerts(*job_args).collect() == [(2, 1, 4, 1)]
    appended = (
        spark.read.parquet(str(log_dir))
        .select("batch", "report_id", "change")
        .collect()
    )
    assert sorted(appended) == [(0, 5, 1), (1, 2, 1), (1, 5, -1)]
    assert initial_files < set(log_dir.rglob("*.parquet"))


def test_cohorts_are_rescanned_only_when_retraction_is_inexact(
    spark, tmp_path, monkeypatch
):
    def build_applications(predicate, update_id, credit="1000 + id % 7", annuity="id"):
        ids_df = spark.range(4000).filter(predicate)
        return ids_df.selectExpr(
            "id AS sk_id_curr",
            f"timestamp_seconds({update_id}) AS submitted_at",
            f"{update_id} AS update_id",
            "string(id % 2) AS name_education_type",
            "'Clerk' AS occupation_type",
            f"double({credit}) AS amt_credit",
            f"double({annuity}) AS amt_annuity",
            "double(NULL) AS ext_source_2",
        )

    def merge_and_count_full_bucket_scans(changes):
        scanned_buckets = set()
        original_read = KeyedTable.read

        def spy_read(table, buckets=None, places=()):
            if table.bucketed and not places:
                scanned_buckets.update(range(16) if buckets is None else buckets)
            return original_read(table, buckets, places)

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "read", spy_read)
            store.merge(changes)
        expected = group_aggregate(store.members.read(), store.recipe)
        assert_same_rows(store.statistics().toArrow(), expected.toArrow())
        return len(scanned_buckets)

    initial_df = build_applications(
        "true", 0, credit="if(id = 3000, 1e22, 1000 + id % 7)"
    )
    store = updates.CohortStore.open(
        str(tmp_path), application_feed.LIVE_RECIPE, initial_df
    )
    store.start(initial_df)
    assert (
        merge_and_count_full_bucket_scans(
            build_applications("id < 1000", 1, credit="0.1")
        )
        == 0
    )
    assert (
        merge_and_count_full_bucket_scans(
            build_applications("id = 3999", 2, annuity="0")
        )
        == 1
    )
    assert merge_and_count_full_bucket_scans(build_applications("id = 3000", 3)) == 1


def test_alerts_do_not_depend_on_file_order(spark, medium_dir, tmp_path):
    source = IncrementalSource(medium_dir, tmp_path, REPORTS)
    source.deliver(2, 0, 1)
    job_args = (spark, source.data_dir, source.output_dir, Pace(files_per_batch=1))
    alerts = report_feed.stream_worsening_alerts(*job_args)
    assert_matches_sql(alerts, medium_dir, report_feed_sql.WORSENING_ALERTS)


@pytest.mark.parametrize(
    "job, table",
    [
        (report_feed.stream_balance_ingest, "balance_ingest/reports"),
        (report_feed.stream_daily_delinquency, "daily_delinquency/reports"),
        (application_feed.stream_application_features, "application_features/features"),
        (ingest.application_csv_ingest, "loaded_applications"),
        (updates.balance_updates_upsert, "invalid_reports"),
    ],
)
def test_files_from_aborted_append_are_never_committed(
    spark, small_dir, tmp_path, job, table
):
    clean_dir = tmp_path / "whole"
    aborted_dir = tmp_path / "killed"
    expected = job(spark, small_dir, str(clean_dir)).count()
    # Simulate the files left by a job killed between task commit and job commit.
    shutil.copytree(
        clean_dir / table,
        aborted_dir / table / "_temporary/0/task_202501010000_0001_m_000000",
    )
    assert job(spark, small_dir, str(aborted_dir)).count() == expected
    assert (
        pq.read_table(aborted_dir / table).num_rows
        == pq.read_table(clean_dir / table).num_rows
        > 0
    )


@parametrize_jobs([STREAMS[2], *STREAMS[4:]])
def test_small_batch_reads_only_affected_buckets(
    spark, small_dir, tmp_path, monkeypatch, job, feed, sql
):
    source = IncrementalSource(small_dir, tmp_path, feed)
    source.deliver(0, 1, 2)
    job(spark, source.data_dir, source.output_dir)
    overrides = {
        "status": "5",
        "months_balance": 0,
        "submitted_at": datetime(2100, 1, 1),
    }
    source.deliver_one_row(report_id=-1, update_id=-1, amt_credit=1.0, **overrides)

    buckets_read = defaultdict(set)
    original_read = stored._read
    original_run = Pace.run

    def spy_read(session, schema, paths):
        for path in (Path(path) for path in paths if "bucket=" in path):
            buckets_read[path.parents[1]].add(path.name)
        return original_read(session, schema, paths)

    def run_with_read_spy(*args):
        with monkeypatch.context() as patch:
            patch.setattr(stored, "_read", spy_read)
            original_run(*args)

    monkeypatch.setattr(Pace, "run", run_with_read_spy)
    assert_matches_sql(
        job(spark, source.data_dir, source.output_dir), source.data_dir, sql
    )
    assert buckets_read
    for table_dir, buckets in buckets_read.items():
        assert (
            len(buckets) == 1
            and len({path.name for path in table_dir.glob("*/bucket=*")}) > 8
        )


@pytest.mark.parametrize(
    "job", [updates.balance_updates_upsert, updates.application_updates_upsert]
)
def test_initial_merge_skips_stored_version_lookup(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    plans, original_upsert = [], KeyedTable.upsert

    def spy_upsert(table, changes):
        plans.append(get_physical_plan(changes))
        original_upsert(table, changes)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    first_result, rerun_result = (
        job(spark, awkward_dir, str(tmp_path)).toArrow() for _ in range(2)
    )
    assert ["_stored" in plan for plan in plans] == [False, True]
    assert_same_rows(first_result, rerun_result)


def test_initial_merge_handles_null_keys_duplicates_and_empty_tables(spark, tmp_path):
    fields = ("sk_id_bureau", "months_balance", "status", "report_id", "reported_at")

    def run_merge(name, balances, reports):
        (data_dir := tmp_path / name).mkdir()
        for table, rows in (("bureau_balance", balances), (REPORTS, reports)):
            write_table(data_dir, table, [dict(zip(fields, row)) for row in rows])
        return Counter(
            map(tuple, updates.balance_updates_upsert(spark, str(data_dir)).collect())
        )

    balances = [(1, -1, "0"), (1, -1, "1"), (2, None, None), (3, -1, "C"), (3, -1, "C")]
    balances += [(None, -1, "X")]
    reports = [
        (1, -1, "2", 7, 20),
        (1, -1, "2", 7, 20),
        (1, -1, "3", 8, 10),
        (2, 0, "4", 9, None),
    ]
    reports += [(None, -1, "5", 10, 10)]
    # A null loan ID is filled with 0, like any other missing value.
    latest = Counter([(1, -1, "2", 7), (2, 0, "4", 9), (0, -1, "5", 10)])
    unchanged = Counter({(3, -1, "C", None): 2})
    replaced = Counter(
        [(1, -1, "0", None), (1, -1, "1", None), (2, 0, "0", None), (0, -1, "X", None)]
    )
    assert run_merge("both", balances, reports) == latest + unchanged
    assert run_merge("no_balances", [], reports) == latest
    assert run_merge("no_reports", balances, []) == replaced + unchanged
