"""Tests for application and history features against hand-computed values on synthetic data."""

from math import inf

import pytest
from pyspark.errors import PySparkException

from riskloom.plans.applications import engineer_applications
from riskloom.plans.history import LEVEL, UNKNOWN_FLAG, prepared_history_table
from riskloom.plans.history_features import (
    all_history_stats,
    history_features,
    lookback_order_stats,
)
from tests.support import collect_by_key, create_input_df, write_table

APPLICATIONS = {
    "sk_id_curr": [1, 2, 3, 4],
    "code_gender": ["F", "F", "M", "XNA"],
    "name_education_type": ["Higher"] * 4,
    "cnt_children": [1, 2, 0, 0],
    "cnt_fam_members": [3, 2, 0, None],
    "amt_income_total": [120000, 60000, 80000, 50000],
    "amt_annuity": [12000, 9000, None, 5000],
    "days_birth": [-16000, -14000, -10000, -20000],
    "days_employed": [-4000, -2000, 0, None],
    "days_last_phone_change": [-800, 0, -500, -100],
    "own_car_age": [8, None, None, 3],
    "ext_source_1": [0.25, 0.75, None, None],
    "ext_source_2": [0.5, None, None, 0.125],
    "ext_source_3": [1, 0.5, None, None],
}

COHORT_PREFIX = "code_gender_name_education_type"
APPLICATION_FEATURES = {
    "annuity_income_percentage": [0.1, 0.15, None, 0.1],
    "children_ratio": [1 / 3, 1, None, None],
    "income_per_child": [60000, 20000, 80000, 50000],
    "phone_to_employ_ratio": [0.2, None, -inf, None],
    "income_per_non_child": [60000, inf, inf, None],
    "external_sources_weighted": [6, None, None, None],
    "short_employment": [1, 0, 0, 0],
    "young_age": [1, 0, 0, 1],
    "external_sources_min": [0.25, 0.5, None, 0.125],
    "external_sources_max": [1, 0.75, None, 0.125],
    "external_sources_sum": [1.75, 1.25, 0, 0.125],
    "external_sources_mean": [1.75 / 3, 0.625, None, 0.125],
    "external_sources_nanmedian": [0.5, 0.625, None, 0.125],
    f"{COHORT_PREFIX}_max_amt_annuity": [12000, 12000, None, None],
    f"{COHORT_PREFIX}_mean_ext_source_1": [0.5, 0.5, None, None],
    f"{COHORT_PREFIX}_sum_own_car_age": [8, 8, 0, None],
    f"{COHORT_PREFIX}_max_amt_annuity_diff": [0, -3000, None, None],
    f"{COHORT_PREFIX}_max_amt_annuity_abs_diff": [0, 3000, None, None],
}

# Each entry is (applicant ID, loan ID, list of (month, status) reports).
HISTORIES = [
    (1, 10, [(0, "2"), (-1, "1"), (-6, "0"), (-7, "X"), (-12, "3"), (-13, "5")]),
    (1, 11, [(0, "C"), (-1, "X")]),
    (1, 12, []),
    (2, 20, [(0, "0"), (-1, None), (-2, "C")]),
    (3, 30, []),
    (4, 40, [(-9, "1")]),
    (5, 50, [(None, "2")]),
    (7, 70, [(0, "0"), (-1, "0"), (-2, "1"), (-8, "1")]),
    (9, 90, [(0, "1")]),
    (None, 99, [(0, "4"), (-1, "no status")]),
]

STATISTICS = [
    *(f"{LEVEL}_{name}" for name in ("sum", "mean", "max", "std", "skew", "kurt")),
    *(f"{UNKNOWN_FLAG}_{name}" for name in ("sum", "mean")),
]
EMPTY_STATISTICS = [0, None, None, None, None, None, 0, None]
HISTORY_FEATURES = {
    ("last_6", 1): [3, 0.6, 2, 0.894427, 0.84375, -0.921875, 1, 0.2],
    ("last_6", 2): [0, 0, 0, 0, 0, -3, 0, 0],
    ("last_6", 3): EMPTY_STATISTICS,
    ("last_6", 4): EMPTY_STATISTICS,
    ("last_6", 5): [2, 2, 2, None, 0, -3, 0, 0],
    ("last_6", 7): [1, 0.333333, 1, 0.57735, 0.707107, -1.5, 0, 0],
    ("last_12", 1): [6, 0.857143, 3, 1.214986, 0.884904, -0.773673, 2, 0.285714],
    ("last_12", 3): EMPTY_STATISTICS,
    ("last_12", 4): [1, 1, 1, None, 0, -3, 0, 0],
    ("last_12", 7): [2, 0.5, 1, 0.57735, 0, -2, 0, 0],
    ("last_6by12_fraction", 1): [
        0.5,
        0.7,
        0.666667,
        0.736163,
        0.953493,
        1.191556,
        0.5,
        0.7,
    ],
    ("last_6by12_fraction", 2): [0, 0, 0, 0, 0, 1, 0, 0],
    ("last_6by12_fraction", 3): [0] * 8,
    ("last_6by12_fraction", 4): [0] * 8,
    ("last_6by12_fraction", 5): [1, 1, 1, 0, 0, 1, 0, 0],
    ("last_6by12_fraction", 7): [0.5, 0.666667, 1, 1, inf, 0.75, 0, 0],
}


def write_histories(data_dir, histories):
    loans = [
        {"sk_id_curr": applicant, "sk_id_bureau": loan}
        for applicant, loan, _ in histories
        if applicant
    ]
    balances = [
        {"sk_id_bureau": loan, "months_balance": month, "status": status}
        for _, loan, reports in histories
        for month, status in reports
    ]
    write_table(
        data_dir,
        "application_train",
        [{"sk_id_curr": i, "target": 0} for i in range(1, 7)],
    )
    write_table(data_dir, "application_test", [{"sk_id_curr": 7}])
    write_table(data_dir, "bureau", loans)
    write_table(data_dir, "bureau_balance", balances)
    return str(data_dir)


@pytest.fixture
def history_dir(tmp_path):
    return write_histories(tmp_path, HISTORIES)


def approx_statistics(row, prefix, stat_names=STATISTICS):
    return pytest.approx([row[f"{prefix}_{name}"] for name in stat_names], abs=1e-6)


def test_application_features(spark):
    rows = [dict(zip(APPLICATIONS, values)) for values in zip(*APPLICATIONS.values())]
    applications = create_input_df(spark, "application_test", rows)
    features = engineer_applications(applications)
    assert features.columns[:29] == applications.columns
    assert len(features.columns) == 29 + 28 + 41 + 80
    assert f"{COHORT_PREFIX}_sum_own_car_age_diff" not in features.columns
    actual = collect_by_key(features, "sk_id_curr")
    for name, expected in APPLICATION_FEATURES.items():
        assert [actual[i][name] for i in range(1, 5)] == pytest.approx(expected), name


def test_history_features(spark, history_dir):
    actual = collect_by_key(history_features(spark, history_dir), "sk_id_curr")
    assert sorted(actual) == [1, 2, 3, 4, 5, 6, 7]
    assert list(actual[6].values()) == [6] + [None] * 25
    for (prefix, applicant), expected in HISTORY_FEATURES.items():
        assert approx_statistics(actual[applicant], prefix) == expected, (
            prefix,
            applicant,
        )
    trends = [actual[applicant][f"6_period_trend_{LEVEL}"] for applicant in range(1, 8)]
    assert trends == [-0.4, 0, None, None, 0, None, 0.5]


def test_all_history_stats_treat_loan_without_reports_as_missing_value(
    spark, history_dir
):
    actual = collect_by_key(all_history_stats(spark, history_dir), "sk_id_curr")
    partially_reported, unreported = (
        approx_statistics(actual[applicant], "all_installment") for applicant in (1, 3)
    )
    assert partially_reported == [11, 1.375, 5, 1.846812, None, None, 2, 2 / 9]
    assert unreported == [0, None, None, None, None, None, 0, 0]


def test_order_statistics(spark, history_dir):
    actual = collect_by_key(lookback_order_stats(spark, history_dir), "sk_id_curr")
    expected = {
        1: [0, 5, 0, 1],
        3: [None, 0, None, None],
        5: [2, 1, 2, 0],
        7: [0, 3, 0, 0.5],
    }
    stat_names = ("min", "count", "median", "iqr")
    for applicant, values in expected.items():
        assert (
            approx_statistics(actual[applicant], f"last_6_{LEVEL}", stat_names)
            == values
        )


@pytest.mark.parametrize("job", [history_features, prepared_history_table])
@pytest.mark.parametrize("month", [0, -80])
def test_invalid_status_for_known_loan_fails_job(spark, tmp_path, job, month):
    data_dir = write_histories(tmp_path, [*HISTORIES, (8, 80, [(month, "1.5")])])
    with pytest.raises(PySparkException, match="invalid status '1.5'"):
        job(spark, data_dir).collect()
