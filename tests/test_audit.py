"""Tests for counting changes between two feature builds."""

from collections import Counter
from math import inf, isfinite, nan

import pyarrow.compute as pc
import pytest

from riskloom.operators.changes import CHANGE_TYPES, count_changes
from riskloom.plans import history
from riskloom.plans.applications_sql import APPLICATION_FEATURES
from riskloom.plans.audit import feature_rebuild_audit
from riskloom.plans.history_features_sql import HISTORY_FEATURES
from riskloom.plans.updates_sql import (
    APPLICATION_UPDATES_UPSERT,
    BALANCE_UPDATES_UPSERT,
)
from riskloom.session import ROWS_PER_TASK_SETTING, sized_session, get_sized_task_count
from riskloom.sources.inputs import local_table
from tests.support import (
    read_rows,
    collect_by_key,
    run_sql,
    session_settings,
    write_table,
)


def test_counts_every_change_type(spark):
    pairs = [
        (1.0, None),
        (nan, 2.0),
        (None, nan),
        (inf, inf),
        (1e6, 1e6 + 1),
        (0.0, -0.0),
    ]
    pairs += [(inf, -inf), (inf, 1.0), (1.0, inf), (0.0, 2e-6), (5.0, 4.5)]
    before_df, after_df = (
        local_table(
            spark, [*enumerate(values), (unmatched_id, 9.0)], "id int, `a.b` double"
        )
        for values, unmatched_id in zip(zip(*pairs), (-1, -2))
    )
    assert count_changes(before_df, after_df, "id", ["a.b"]).collect() == [
        ("a.b", 1, 1, 1, 1, 4, 5, 0.5)
    ]
    no_changes_df = count_changes(before_df.limit(0), after_df.limit(0), "id", ["a.b"])
    assert no_changes_df.collect() == [("a.b", 0, 0, 0, 0, 0, 0, None)]


def load_all_features(data_dir):
    history_by_id = {
        row["sk_id_curr"]: row
        for row in run_sql(data_dir, HISTORY_FEATURES).to_pylist()
    }
    applications = run_sql(data_dir, APPLICATION_FEATURES).to_pylist()
    return {
        row["sk_id_curr"]: row | history_by_id[row["sk_id_curr"]]
        for row in applications
    }


def classify_change(old, new):
    if (old is None) != (new is None):
        return "became_null" if new is None else "became_present"
    is_unchanged = (
        old == new or isfinite(old - new) and abs(old - new) <= 1e-6 * (1 + abs(old))
    )
    return "unchanged" if is_unchanged else "changed"


def test_audit_matches_diff_of_two_sql_builds(spark, awkward_dir, tmp_path):
    merged = run_sql(awkward_dir, APPLICATION_UPDATES_UPSERT)
    for name, application_type in (("application_train", 1), ("application_test", 0)):
        write_table(
            tmp_path,
            name,
            merged.filter(pc.field("type") == application_type).to_pylist(),
        )
    balances = run_sql(awkward_dir, BALANCE_UPDATES_UPSERT)
    write_table(tmp_path, "bureau_balance", balances.to_pylist())
    write_table(tmp_path, "bureau", read_rows(awkward_dir, "bureau"))
    before = load_all_features(awkward_dir)
    after = load_all_features(str(tmp_path))

    report = collect_by_key(feature_rebuild_audit(spark, awkward_dir), "feature_name")
    assert len(report) == 174
    for name, row in report.items():
        pairs = [
            (before[applicant_id][name], after[applicant_id][name])
            for applicant_id in before
        ]
        expected = Counter(
            [classify_change(*pair) for pair in pairs], added=len(after) - len(before)
        )
        assert (
            Counter(
                {change_type: row.get(change_type, 0) for change_type in CHANGE_TYPES}
            )
            == expected
        ), name
        abs_changes = [
            abs(old - new)
            for old, new in pairs
            if classify_change(old, new) == "changed"
        ]
        assert row["max_abs_change"] == pytest.approx(
            max(filter(isfinite, abs_changes), default=None)
        )


def test_audit_sizes_session_once_from_balance_row_count(
    spark, awkward_dir, monkeypatch
):
    row_counts = []

    def sized_session_spy(session, row_count):
        row_counts.append(row_count)
        return sized_session(session, row_count)

    monkeypatch.setattr(history, "sized_session", sized_session_spy)
    balance_count = len(read_rows(awkward_dir, "bureau_balance"))
    with session_settings(spark, {ROWS_PER_TASK_SETTING: str(balance_count // 12)}):
        report_df = feature_rebuild_audit(spark, awkward_dir)
    assert row_counts == [balance_count]
    assert get_sized_task_count(report_df) == 16
