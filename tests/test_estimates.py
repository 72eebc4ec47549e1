"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import numpy as np
import pytest

from riskloom.plans import estimates
from riskloom.plans.inputs_sql import APPLICATIONS, HISTORY, unpivot_subquery
from tests.support import run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_history(data_dir):
    sql = f"WITH {HISTORY} SELECT sk_id_curr, months_balance, level FROM history WHERE level >= 0"
    return run_sql(data_dir, sql).to_pandas()


def test_quartiles_are_within_rank_error_bound(spark, data_dir):
    columns = ["amt_income_total", "amt_annuity", "ext_source_2"]
    values = unpivot_subquery(
        "applications", "code_gender, name_education_type", columns
    )
    exact = run_sql(data_dir, f"WITH {APPLICATIONS} FROM {values}").to_pandas().dropna()
    cohorts = dict(list(exact.groupby(list(exact.columns[:3])).value))
    actual = estimates.approx_cohort_quartiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(cohorts)
    for row in actual:
        values = cohorts[row[:3]]
        assert row.value_count == len(values)
        for quantile, estimate in zip([0.25, 0.5, 0.75], row[4:], strict=True):
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_borrower_counts_are_within_tolerance(spark, data_dir):
    history = load_history(data_dir)
    actual = estimates.approx_lookback_borrowers(spark, data_dir).collect()
    assert sorted(row.as_of_month for row in actual) == sorted(
        set(history.months_balance)
    )
    for row in actual:
        window = history[
            history.months_balance.between(row.as_of_month - 12, row.as_of_month)
        ]
        exact = np.array(
            [window.sk_id_curr.nunique(), window.sk_id_curr[window.level > 0].nunique()]
        )
        assert row.row_count == len(window)
        assert [row.borrowers, row.late_borrowers] == pytest.approx(
            exact, rel=0.04, abs=1
        )


def test_all_heavy_hitter_applicants_are_detected(spark, data_dir):
    row_counts = load_history(data_dir).sk_id_curr.value_counts()
    heavy_hitters = row_counts[row_counts > 0.0004 * row_counts.sum()].to_dict()
    assert (
        dict(estimates.approx_heavy_applicants(spark, data_dir).collect())
        == heavy_hitters
    )
