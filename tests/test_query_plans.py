"""Test the physical plan properties that the main jobs need in order to scale."""

import re

import pytest

from riskloom.operators import joins
from riskloom.operators.cohorts import cohort_statistics
from riskloom.plans import borrowers
from riskloom.plans.applications import (
    RECIPES,
    application_features,
    application_row_features,
    read_applications,
)
from riskloom.plans.borrowers import latest_reports_stats
from riskloom.plans.history import history_rows, tallied_history
from riskloom.plans.history_features import (
    add_history_features,
    history_features,
    multi_period_fractions,
)
from riskloom.plans.history_features_sql import HISTORY_FEATURES
from riskloom.plans.loans import status_roll_rates
from riskloom.plans.peers import cohort_top_deviators
from riskloom.sources.inputs import read_table
from riskloom.steps.history_steps import loan_level_trends, short_period_balances
from tests.support import assert_matches_sql, get_physical_plan, session_settings


def test_applications_are_never_shuffled(spark, small_dir):
    plan = get_physical_plan(application_features(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 7
    assert not re.search("Exchange (hash|range|Single)|Window|Python|Arrow", plan)
    assert "Exchange" not in get_physical_plan(
        application_row_features(spark, small_dir)
    )


def test_history_job_scans_each_table_once_and_stays_in_jvm(spark, at_scale, small_dir):
    plan = get_physical_plan(history_features(spark, small_dir))
    assert plan.count("FileScan") == 4
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python|Arrow|amt_credit", plan
    )


@pytest.mark.parametrize("is_hot, shuffles", [(False, 5), (True, 8)])
def test_history_is_sliced_only_for_hot_keys_and_always_matches_sql(
    spark, at_scale, awkward_dir, monkeypatch, is_hot, shuffles
):
    monkeypatch.setattr(
        "riskloom.plans.history_features.has_hot_value", lambda *_: is_hot
    )
    features = history_features(spark, awkward_dir)
    assert (
        len(re.findall("Exchange (hash|range)", get_physical_plan(features)))
        == shuffles
    )
    assert_matches_sql(features, awkward_dir, HISTORY_FEATURES)


def test_cohort_statistics_prune_unused_history_join(spark, small_dir):
    tables = (
        read_table(spark, small_dir, name) for name in ("bureau", "bureau_balance")
    )
    with_history = add_history_features(read_applications(spark, small_dir), *tables)
    assert "Join" not in get_physical_plan(cohort_statistics(with_history, RECIPES))


@pytest.mark.parametrize("padded", [False, True])
@pytest.mark.parametrize("build", [tallied_history, history_rows])
def test_aqe_skew_join_splits_hot_loan_partition(
    spark, at_scale, monkeypatch, build, padded
):
    """Salting would remove the skew, so disable hot key detection to exercise the AQE fallback."""
    monkeypatch.setattr(joins, "_PROBED_SHARE", 1e-12)
    loans = spark.range(0, 60000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS sk_id_bureau", "xxhash64(id) AS sk_id_curr"
    )
    balances = spark.range(50).selectExpr(
        "id sk_id_bureau", "0 months_balance", "'1' status"
    )
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, thresholds):
        history = build(loans, balances, padded=padded)
        history.toArrow()
    assert "skew=true" in get_physical_plan(history)


@pytest.mark.parametrize(
    "job, earliest",
    [
        (multi_period_fractions, -60),
        (history_features, -12),
        (short_period_balances, -6),
        (loan_level_trends, -12),
        (borrowers.monthly_worst_level_trend, -24),
        (borrowers.lookback_backfill, -36),
    ],
)
def test_lookback_filter_is_pushed_down_to_scan(
    spark, small_dir, monkeypatch, job, earliest
):
    monkeypatch.setattr(borrowers, "replace_partitions", lambda features, *_: features)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(job(spark, small_dir))
    assert re.search(
        rf"PushedFilters: [^\]]*GreaterThanOrEqual\(months_balance,{earliest}\)", plan
    )


def test_cohort_statistics_preaggregate_before_expanding_key_sets(spark, small_dir):
    plan = get_physical_plan(
        cohort_statistics(read_applications(spark, small_dir), RECIPES)
    )
    assert "HashAggregate" in plan.partition("Expand")[2]


def test_roll_rates_shuffle_loans_once(spark, small_dir):
    plan = get_physical_plan(status_roll_rates(spark, small_dir))
    assert plan.count("hashpartitioning(sk_id_bureau") == 1


@pytest.mark.parametrize("job", [latest_reports_stats, cohort_top_deviators])
def test_rank_limits_apply_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", get_physical_plan(job(spark, small_dir))
    )
