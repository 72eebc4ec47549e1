"""Tests for the early warning model: output rows, labels, accuracy and future data leakage."""

import logging

import numpy as np
import pandas as pd
import pytest

from riskloom.plans.early_warning import delinquency_early_warning
from riskloom.plans.inputs_sql import HISTORY
from tests.support import read_rows, run_sql, write_table

KEY_COLUMNS = ["as_of_month", "sk_id_curr"]
OUTCOMES_SQL = f"""
WITH {HISTORY}
SELECT sk_id_curr, as_of_month, avg(level) FILTER (months_balance <= as_of_month) AS level_mean,
       (max(level) FILTER (months_balance > as_of_month AND as_of_month < 0) >= 2)::INT AS outcome
FROM history, (VALUES (-24), (-18), (-12), (-6), (0)) months(as_of_month)
WHERE months_balance BETWEEN as_of_month - 12 AND as_of_month + 6
GROUP BY ALL HAVING level_mean IS NOT NULL"""


def compute_warning_scores(spark, *args):
    scores = delinquency_early_warning(spark, *args).toArrow()
    return scores.to_pandas().set_index(KEY_COLUMNS).sort_index()


def check_scores_against_sql(scores, data_dir):
    expected = (
        run_sql(data_dir, OUTCOMES_SQL).to_pandas().set_index(KEY_COLUMNS).sort_index()
    )
    pd.testing.assert_series_equal(scores.outcome, expected.outcome)
    assert scores.late_probability.between(0, 1).all()
    return scores.assign(level_mean=expected.level_mean)


def auc(scores, labels):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def test_backtest_outperforms_mean_level_baseline(spark, large_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "riskloom")
    scores = check_scores_against_sql(
        compute_warning_scores(spark, large_dir, str(tmp_path)), large_dir
    )
    report = pd.read_parquet(tmp_path / "early_warning_back_test").set_index(
        "as_of_month"
    )
    assert sorted(report.index) == [-24, -18, -12, -6]
    for month, rows in scores.dropna().groupby("as_of_month"):
        assert report.auc[month] == pytest.approx(
            auc(rows.late_probability, rows.outcome)
        )
        assert report.auc[month] > auc(rows.level_mean, rows.outcome)
        assert np.mean((rows.late_probability - rows.outcome) ** 2) < 0.9 * np.var(
            rows.outcome
        )
        assert f"as of month {month}: AUC 0." in caplog.text


def test_future_months_do_not_leak_into_predictions(
    spark, at_scale, awkward_dir, tmp_path
):
    balances = read_rows(awkward_dir, "bureau_balance")
    past_rows = [row for row in balances if (row["months_balance"] or 0) <= -6]
    # Synthetic change: drop half of the future rows and mark the rest as delinquent.
    future_rows = [
        row | {"status": "5"} for row in balances if (row["months_balance"] or 0) > -6
    ]
    write_table(tmp_path, "bureau_balance", past_rows + future_rows[::2])
    write_table(tmp_path, "bureau", read_rows(awkward_dir, "bureau"))
    original = check_scores_against_sql(
        compute_warning_scores(spark, awkward_dir), awkward_dir
    ).late_probability
    altered = compute_warning_scores(spark, str(tmp_path)).late_probability
    pd.testing.assert_series_equal(
        original.loc[:-6], altered.loc[:-6], rtol=0, atol=1e-9
    )
    assert altered.loc[0].mean() > original.loc[0].mean()


def test_borrowers_are_scored_without_known_outcomes(spark, tmp_path):
    write_table(tmp_path, "bureau", [{"sk_id_bureau": 1, "sk_id_curr": 1}])
    write_table(tmp_path, "bureau_balance", [{"sk_id_bureau": 1}])
    (row,) = delinquency_early_warning(spark, str(tmp_path)).collect()
    assert row[:3] == (1, 0, None) and 0 <= row.late_probability <= 1
