"""Test the scorecard, neighbour default rates and feature pruning against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import neighbours
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.plans import scorecard
from riskloom.plans.applications import SCORES
from riskloom.plans.cohort_discovery import neighbour_default_rate
from riskloom.plans.pruning import classify_features, redundant_feature_pruning
from riskloom.plans.training_table_sql import TRAINING_TABLE
from riskloom.sources.inputs import local_table
from tests.support import get_physical_plan, run_sql, write_table
from tests.test_models import (
    load_applicants,
    collect_by_applicant,
    fit_reference_logistic,
    standardise,
)


def logit(probability):
    return np.log(probability / (1 - probability))


def test_points_and_reasons_match_weight_of_evidence_reference(spark, awkward_dir):
    names = {"pace": "payment_rate", "burden": "credit_to_income_ratio"}
    rows = load_applicants(awkward_dir).rename(
        columns=names | {"level_mean": "last_12_level_mean"}
    )
    is_train = rows.target.notna()
    base_rate = rows.target.mean()
    woe = {}
    for name in scorecard.FEATURES:
        bins = rows[name]
        if name in scorecard.NUMERIC_FEATURES:
            train_values = np.sort(bins[is_train & np.isfinite(bins)])
            deciles = np.minimum(
                10 * np.searchsorted(train_values, bins) // max(len(train_values), 1), 9
            )
            bins = pd.Series(deciles, rows.index).where(np.isfinite(bins))
        labels = rows.target.groupby(bins, dropna=False)
        rate = (labels.transform("sum") + 20 * base_rate) / (
            labels.transform("count") + 20
        )
        woe[name] = logit(rate) - logit(base_rate)
    woe = pd.DataFrame(woe).to_numpy()
    log_odds = fit_reference_logistic(
        woe[is_train], rows.target[is_train].to_numpy(), 0.001
    )

    scored = collect_by_applicant(scorecard.credit_scorecard(spark, awkward_dir))
    np.testing.assert_allclose(
        scored.points, 500 - 20 * log_odds(woe) / np.log(2), atol=1e-6
    )
    contributions = woe * (log_odds(np.eye(30)) - log_odds(np.zeros(30)))
    reason_contributions = contributions[
        np.arange(len(rows)), [scorecard.FEATURES.index(n) for n in scored.main_reason]
    ]
    np.testing.assert_allclose(
        reason_contributions, contributions.max(axis=1), atol=1e-6
    )


def test_single_training_applicant_has_no_score_or_neighbours(spark, tmp_path):
    write_table(tmp_path, "application_train", [{"sk_id_curr": 1, "target": 1}])
    write_table(tmp_path, "application_test", [{"sk_id_curr": 2}])
    for name in ("bureau", "bureau_balance"):
        write_table(tmp_path, name, [])
    scored_df = scorecard.credit_scorecard(spark, str(tmp_path))
    assert sorted(scored_df.collect()) == [(1, None, None), (2, None, None)]
    rates_df = neighbour_default_rate(spark, str(tmp_path))
    assert sorted(rates_df.collect()) == [(1, 0, None, None), (2, 1, 1.0, 0.0)]


def test_cell_size_is_bounded_with_small_sample(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 3)) * (rng.random((1500, 3)) < 0.7)
    df = local_table(spark, enumerate(points), "id long, point array<double>")
    original_search = neighbours._search

    def checked_search(count, queries, candidates):
        if len(candidates) > 4 * 60:
            raise MemoryError(f"a cell of {len(candidates)} candidates")
        return original_search(count, queries, candidates)

    monkeypatch.setattr(neighbours, "_search", checked_search)
    knn_df = nearest_neighbours(df, df, "id", 6, cell_size=60, max_sample=40).orderBy(
        "id"
    )
    expected = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[:, 1:7]
    actual = [row.distance for row in knn_df.select("neighbours.distance").collect()]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


@pytest.mark.parametrize("count, max_sample", [(5, 400), (40, 5000)])
def test_neighbours_are_exact_with_ties_and_many_duplicates(
    spark, at_scale, count, max_sample
):
    rng = np.random.default_rng(count)
    points = (rng.standard_cauchy((900, 3)) * (rng.random((900, 3)) < 0.4)).round(1)
    df = local_table(spark, enumerate(points), "id long, point array<double>")
    knn_df = nearest_neighbours(df, df.where("id < 800"), "id", count, 20, max_sample)
    distances = np.linalg.norm(points[:, None] - points[:800], axis=2)
    np.fill_diagonal(distances, np.inf)
    knn_table = (
        knn_df.orderBy("id").select("neighbours.id", "neighbours.distance").toArrow()
    )
    ids, actual = (np.array(column.to_pylist()) for column in knn_table.columns)
    np.testing.assert_allclose(actual, np.sort(distances, axis=1)[:, :count])
    np.testing.assert_allclose(actual, np.take_along_axis(distances, ids, axis=1))
    assert all(len(set(row)) == count for row in ids)


def test_neighbour_lists_are_not_shuffled_and_skewed_queries_are_split(
    spark, monkeypatch
):
    points = (
        np.random.default_rng(4).normal(size=(3000, 2))
        * (np.arange(3000) < 500)[:, None]
    )
    df = local_table(spark, enumerate(points), "id long, point array<double>")
    original_search = neighbours._search_region

    def checked_search(count, schema, queries, cells):
        if len(queries) > 1000:
            raise MemoryError(f"a task of {len(queries)} rows")
        return original_search(count, schema, queries, cells)

    monkeypatch.setattr(neighbours, "_search_region", checked_search)
    knn_df = nearest_neighbours(df, df, "id", 3, cell_size=12)
    assert (
        "Exchange"
        not in get_physical_plan(knn_df).partition("FlatMapCoGroupsInArrow")[0]
    )
    expected = np.sort(np.linalg.norm(points[:, None] - points[:504], axis=2))[:, 1:4]
    actual = [
        row.distance
        for row in knn_df.orderBy("id").select("neighbours.distance").collect()
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_neighbour_default_rates_match_brute_force(spark, medium_dir):
    applicants = load_applicants(medium_dir)
    is_train = applicants.target.notna().to_numpy()
    features = applicants[list(SCORES)].assign(
        term=applicants.amt_credit / applicants.amt_annuity
    )
    points = standardise(features, features[is_train])
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances[:, is_train], axis=1)[:, :101]
    kth_dist, next_dist = np.take_along_axis(
        distances[:, is_train], nearest[:, -2:], axis=1
    ).T
    rates = applicants.target.to_numpy()[is_train][nearest[:, :100]].mean(axis=1)

    actual = collect_by_applicant(neighbour_default_rate(spark, medium_dir))
    untied = next_dist > kth_dist + 1e-9
    assert set(actual.neighbour_count) == {100} and untied.mean() > 0.9
    np.testing.assert_allclose(actual.max_distance, kth_dist, atol=1e-9)
    np.testing.assert_allclose(actual.default_rate[untied], rates[untied])


def test_dropped_feature_does_not_make_others_redundant(spark):
    columns = {
        "a": "sin(id)",
        "b": "-sin(id + 0.25)",
        "c": "sin(id + 0.5)",
        "flat": "1 + id * 1e-13",
        "rare": "if(id < 29, id, double('inf'))",
    }
    df = spark.range(1000).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    assert [row[2:] for row in classify_features(df, list(columns), 30, 0.95)] == [
        (1000, "kept", None, None),
        (1000, "redundant", "a", pytest.approx(-np.cos(0.25), abs=1e-3)),
        (1000, "kept", None, None),
        (1000, "constant", None, None),
        (29, "sparse", None, None),
    ]


def test_pruned_table_contains_selected_features(spark, small_dir, tmp_path):
    report = (
        redundant_feature_pruning(spark, small_dir, str(tmp_path)).toArrow().to_pandas()
    )
    table = (
        run_sql(small_dir, TRAINING_TABLE)
        .to_pandas()
        .drop(columns=["sk_id_curr", "target"])
    )
    assert list(report.feature_name) == list(table)
    selected = list(report.feature_name[report.verdict == "kept"])
    assert list(pd.read_parquet(tmp_path / "pruned_features")) == [
        "sk_id_curr",
        "type",
        *selected,
    ]
    correlations = table.where(np.isfinite(table)).corr(min_periods=30)
    assert np.nanmax(np.abs(np.triu(correlations.loc[selected, selected], 1))) <= 0.95
    for row in report[report.verdict == "redundant"].itertuples():
        assert row.correlation == pytest.approx(
            correlations[row.feature_name][row.covered_by]
        )
