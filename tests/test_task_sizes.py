"""Tests that history jobs scale their task count with report volume without changing results."""

import uuid
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from riskloom.plans import (
    borrowers,
    borrowers_sql,
    early_warning,
    history,
    history_features,
    history_features_sql,
    history_sql,
    updates,
    updates_sql,
)
from riskloom.session import ROWS_PER_TASK_SETTING, sized_session
from riskloom.steps import history_steps, history_steps_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    session_settings,
    write_table,
)


@pytest.fixture(scope="module")
def reports_dir(tmp_path_factory):
    """Create a skewed dataset of 6,000 reports, 10% of which belong to one loan."""
    data_dir = tmp_path_factory.mktemp("reports")
    rng = np.random.default_rng(2)
    reports = [
        {
            "sk_id_bureau": int(rng.integers(2000)) if i % 10 else 0,
            "months_balance": -int(rng.integers(20)),
            "status": str(rng.choice(list("000123CX"))),
        }
        for i in range(6000)
    ]
    updates = [
        report | {"status": "5", "report_id": i, "reported_at": i, "received_at": i}
        for i, report in enumerate(reports[:50])
    ]
    write_table(
        data_dir,
        "bureau",
        [{"sk_id_bureau": n, "sk_id_curr": n // 2} for n in range(2000)],
    )
    write_table(data_dir, "bureau_balance", reports)
    write_table(data_dir, "balance_updates", updates)
    return str(data_dir)


@contextmanager
def more_tasks_than_cores(spark):
    """Run the block at 250 rows per task and assert a stage exceeds twice the usual 8 tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, {ROWS_PER_TASK_SETTING: "250"}):
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    assert max(stage.numCompletedTasks for stage in stages if stage) > 16


def test_sized_session_inherits_caller_config_without_modifying_it(spark):
    settings = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session_settings(spark, settings):
        original_conf = spark.conf.getAll
        sized_conf = sized_session(spark, 800_000_000).conf
        assert spark.conf.getAll == original_conf
    assert sized_conf.get("spark.sql.shuffle.partitions") == "800"
    assert (
        sized_conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8000000"
    )
    assert sized_conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
    assert sized_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert sized_session(spark, 1000) is spark


@pytest.mark.parametrize(
    "job, sql",
    [
        (history.history_recency_index, history_sql.HISTORY_RECENCY_INDEX),
        (borrowers.lookback_backfill, borrowers_sql.LOOKBACK_BACKFILL),
        (borrowers.user_function_unknown_statuses, borrowers_sql.UNKNOWN_STATUSES),
        (updates.balance_updates_upsert, updates_sql.BALANCE_UPDATES_UPSERT),
        (
            history_features.multi_period_trends,
            history_features_sql.MULTI_PERIOD_TRENDS,
        ),
        (borrowers.user_group_function, borrowers_sql.RECENT_CONDUCT),
        (borrowers.latest_reports_stats, borrowers_sql.LATEST_REPORTS_STATS),
        (history_steps.loan_level_trends, history_steps_sql.LOAN_LEVEL_TRENDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_task_count_scales_with_report_count(spark, at_scale, reports_dir, job, sql):
    with more_tasks_than_cores(spark):
        assert_matches_sql(job(spark, reports_dir), reports_dir, sql)


def test_early_warnings_do_not_depend_on_task_count(spark, at_scale, reports_dir):
    def compute_scores():
        return early_warning.delinquency_early_warning(
            spark, reports_dir, as_of_months=[0]
        )

    with more_tasks_than_cores(spark):
        high_parallelism_scores = compute_scores().toArrow()
    assert_same_rows(high_parallelism_scores, compute_scores().toArrow())


def embed_in_caller_plan(spark, df):
    """Return the rows of ``df`` in a plan bound to ``spark``, so that session's config applies."""
    return broadcast(spark.range(1).drop("id")).crossJoin(df)


@pytest.mark.parametrize("padded", [True, False])
@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_history_partitions_stay_small_in_caller_plan(
    spark, reports_dir, padded, broadcast_limit
):
    settings = {
        ROWS_PER_TASK_SETTING: "250",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with session_settings(spark, settings):
        history_df = history.read_history_rows(spark, reports_dir, padded=padded)
        partition_ids = (
            embed_in_caller_plan(spark, history_df)
            .select(spark_partition_id())
            .toArrow()
        )
    partition_sizes = np.bincount(partition_ids.column(0))
    assert partition_sizes.sum() >= 6000
    assert partition_sizes.max() <= 2 * 250


@pytest.mark.parametrize(
    "job, sql",
    [
        (borrowers.user_group_function, borrowers_sql.RECENT_CONDUCT),
        (borrowers.user_function_unknown_statuses, borrowers_sql.UNKNOWN_STATUSES),
        (borrowers.latest_reports_stats, borrowers_sql.LATEST_REPORTS_STATS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_feature_partitions_stay_small_when_joined_by_caller(
    spark, reports_dir, job, sql
):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "250"}):
        features = embed_in_caller_plan(spark, job(spark, reports_dir))
        actual = features.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), run_sql(reports_dir, sql))
    assert np.bincount(actual["task"]).max() <= 250
