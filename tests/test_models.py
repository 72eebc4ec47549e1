"""Test the models against their optimality conditions and on held-out applicants."""

import numpy as np
import pandas as pd
import pytest

from riskloom.models.additive import additive_effects
from riskloom.models.clusters import Clustering
from riskloom.models.logistic import (
    LogisticModel,
    Trial,
    fit_models,
    held_out_losses,
    predict_probability,
)
from riskloom.models.scaling import Scaler
from riskloom.models.selection import (
    SharedStatistics,
    fit_candidate_scalers,
    estimate_gains,
)
from riskloom.operators import medians
from riskloom.plans import cohort_discovery, default_models
from riskloom.plans.applications import SCORES, read_applications
from riskloom.plans.cohort_discovery import cohort_recipe_search, learned_cohorts
from riskloom.plans.cohort_fits import cohort_additive_effects
from riskloom.plans.inputs_sql import APPLICATIONS, HISTORY, LEVEL_MEANS
from riskloom.sources.inputs import local_table
from riskloom.sources.schemas import NUMERIC_COLUMNS
from tests.support import assert_same_rows, get_physical_plan, run_sql, write_table

EXAMPLES_SCHEMA = "values array<double>, label int, fold int"


def load_applicants(data_dir):
    sql = f"""WITH {APPLICATIONS}, {HISTORY}, {LEVEL_MEANS}
        SELECT *, amt_credit / amt_income_total AS burden, amt_annuity / amt_credit AS pace
        FROM submitted LEFT JOIN level_means USING (sk_id_curr)"""
    return run_sql(data_dir, sql).to_pandas().set_index("sk_id_curr").sort_index()


def collect_by_applicant(df):
    return df.toArrow().to_pandas().set_index("sk_id_curr").sort_index()


def standardise(features, reference):
    features, reference = (
        table.where(np.isfinite(table)) for table in (features, reference)
    )
    return (
        ((features - reference.mean()) / reference.std().where(reference.nunique() > 1))
        .fillna(0)
        .to_numpy()
    )


def fit_reference_logistic(inputs, labels, penalty):
    """Fit ridge logistic regression by momentum gradient descent and return a log-odds function."""
    design = np.column_stack([np.ones(len(labels)), inputs])
    penalties = np.append(0, np.full(inputs.shape[1], penalty))
    learning_rate = 1 / (np.linalg.norm(design, 2) ** 2 / len(labels) / 4 + penalty)
    weights = velocity = np.zeros(design.shape[1])
    for _ in range(100000):
        errors = 1 / (1 + np.exp(-design @ weights)) - labels
        gradient = design.T @ errors / len(labels) + penalties * weights
        if np.abs(gradient).max() < 1e-14:
            return lambda rows: weights[0] + rows @ weights[1:]
        velocity = 0.95 * velocity - learning_rate * gradient
        weights = weights + velocity
    raise AssertionError("gradient descent did not converge")


def auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def compute_external_score_auc(applicants):
    return auc(1 - applicants[list(SCORES)].mean(axis=1).fillna(0.5), applicants.target)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_logistic_model_matches_reference_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    applicants = load_applicants(data_dir)
    features = applicants[[*SCORES, "days_birth", "burden", "pace", "level_mean"]]
    is_train = applicants.target.notna().to_numpy()
    inputs = standardise(features, features[is_train])
    predict = fit_reference_logistic(
        inputs[is_train], applicants.target[is_train].to_numpy(), 0.01
    )
    scored = collect_by_applicant(
        default_models.default_model_logistic(spark, data_dir)
    )
    assert list(scored.index) == list(applicants.index[~is_train])
    expected = 1 / (1 + np.exp(-predict(inputs[~is_train])))
    np.testing.assert_allclose(scored.default_probability, expected, rtol=1e-8)


def test_tuning_matches_reference_cross_validation(spark, awkward_dir, tmp_path):
    train = load_applicants(awkward_dir).dropna(subset="target")
    features = train[list(NUMERIC_COLUMNS)]
    inputs = standardise(features, features)
    labels = train.target.to_numpy()
    folds = train.index % 5
    expected = {}
    for exponent in range(-4, 1):
        log_odds = np.zeros(len(train))
        for held_out in (folds == fold for fold in range(5)):
            predict = fit_reference_logistic(
                inputs[~held_out], labels[~held_out], 10.0**exponent
            )
            log_odds[held_out] = predict(inputs[held_out])
        expected[exponent] = np.logaddexp(
            0, np.where(labels == 1, -log_odds, log_odds)
        ).mean()

    actual = default_models.default_model_tuning(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    best_exponent = min(expected, key=expected.get)
    assert {row[0]: row.log_loss for row in actual} == pytest.approx(expected, rel=1e-8)
    assert [row.penalty_exponent for row in actual if row.chosen] == [best_exponent]
    saved_model = LogisticModel.load(spark, str(tmp_path / "tuned_model"))
    expected_log_odds = fit_reference_logistic(inputs, labels, 10.0**best_exponent)(
        inputs
    )
    np.testing.assert_allclose(
        saved_model.log_odds(inputs), expected_log_odds, rtol=0, atol=1e-8
    )


def test_full_model_outperforms_external_scores_on_holdout(spark, large_dir, tmp_path):
    scored_df = default_models.default_model_all_features(
        spark, large_dir, str(tmp_path)
    )
    rows = load_applicants(large_dir).join(
        collect_by_applicant(scored_df), validate="one_to_one"
    )
    assert rows.default_probability.between(0, 1).all()
    splits = np.select(
        [rows.target.isna(), rows.index % 5 == 0], ["test", "holdout"], "fit"
    )
    assert list(rows.split) == list(splits)

    holdout = rows[rows.split == "holdout"]
    holdout_auc = auc(holdout.default_probability, holdout.target)
    assert holdout_auc > compute_external_score_auc(holdout)
    assert holdout.default_probability.mean() == pytest.approx(
        holdout.target.mean(), abs=0.02
    )
    assert pd.read_parquet(tmp_path / "holdout_auc").auc.item() == pytest.approx(
        holdout_auc
    )
    exported = pd.concat(map(pd.read_csv, (tmp_path / "test_scores").glob("*.csv")))
    assert sorted(exported.sk_id_curr) == list(rows.index[rows.split == "test"])


def test_cross_validation_excludes_held_out_fold_from_training(spark, tmp_path):
    # Synthetic data: the score correlates positively with the target in fold 0, by far the
    # largest, and negatively in all other folds.
    scores = np.random.default_rng(4).random(1500)
    ids = [*range(0, 5000, 5), *(i for i in range(625) if i % 5)]
    rows = [
        {
            "sk_id_curr": i,
            "ext_source_2": score,
            "target": int((score > 0.5) == (i % 5 == 0)),
        }
        for i, score in zip(ids, scores, strict=True)
    ]
    write_table(tmp_path, "application_train", rows)
    for name in ("application_test", "bureau", "bureau_balance"):
        write_table(tmp_path, name, [])

    scored_df = default_models.feature_family_cross_validation(
        spark, str(tmp_path), str(tmp_path)
    )
    predictions = scored_df.toArrow().to_pandas()
    assert predictions.groupby(
        "feature_set"
    ).sk_id_curr.nunique().to_dict() == dict.fromkeys(
        ["row", "cohort", "history"], 1500
    )
    saved_auc = (
        pd.read_parquet(tmp_path / "family_auc").set_index(["feature_set", "fold"]).auc
    )
    for (feature_set, fold), group in predictions.groupby(["feature_set", "fold"]):
        fold_auc = auc(group.default_probability, group.target)
        assert saved_auc[feature_set, fold] == pytest.approx(fold_auc)
        assert fold_auc < 0.01


def test_external_scores_rank_among_most_important_features(spark, large_dir):
    ranking = (
        default_models.feature_importance_ranking(spark, large_dir)
        .toArrow()
        .to_pandas()
    )
    assert list(ranking.importance_rank) == list(range(1, 197))
    assert ranking.family.value_counts().to_dict() == {
        "row": 50,
        "cohort": 121,
        "history": 25,
    }
    assert ranking.loss_increase.is_monotonic_decreasing
    assert ranking.feature_name.head(5).str.contains("ext").any()


def test_recipe_search_recovers_known_recipe(spark, tmp_path):
    # Synthetic data: default risk rises when income deviates from the occupation's mean.
    rng = np.random.default_rng(5)
    rows = [
        {
            "sk_id_curr": i,
            "occupation_type": f"job {i % 7}",
            "organization_type": f"employer {rng.integers(4)}",
            "amt_income_total": 10 * (i % 7) + deviation,
            "amt_credit": rng.random(),
            "target": int(rng.random() < 0.05 + 0.6 * (abs(deviation) > 1)),
        }
        for i, deviation in enumerate(rng.normal(size=3000))
    ]
    write_table(tmp_path, "application_train", rows)
    write_table(tmp_path, "application_test", [])
    baseline, *steps = cohort_recipe_search(
        spark, str(tmp_path), min_gain=0.01
    ).collect()
    assert [step[:4] for step in steps] == [
        (1, "occupation_type", "amt_income_total", "mean")
    ]
    assert steps[0].validation_log_loss < baseline.validation_log_loss - 0.1


def test_recipe_search_continues_while_loss_improves(spark, tmp_path):
    # Synthetic data: default risk rises as each of six columns deviates from its cohort mean.
    rng = np.random.default_rng(7)
    recipes = {
        "amt_income_total": "occupation_type",
        "amt_annuity": "reg_city_not_work_city",
        "own_car_age": "organization_type",
        "elevators_avg": "occupation_type",
        "ext_source_1": "organization_type",
        "days_registration": "occupation_type",
    }
    rows = []
    for i, deviations in enumerate(rng.normal(size=(3000, len(recipes)))):
        levels = {key: int(rng.integers(2)) for key in sorted(set(recipes.values()))}
        row = {
            key: n if key.startswith("reg") else f"kind {n}"
            for key, n in levels.items()
        }
        row |= {
            c: 10 * levels[key] + delta
            for (c, key), delta in zip(recipes.items(), deviations)
        }
        is_default = rng.logistic() < 1.2 * np.abs(deviations).sum() - 6
        rows.append(row | {"sk_id_curr": i, "target": int(is_default)})
    write_table(tmp_path, "application_train", rows)
    write_table(tmp_path, "application_test", [])
    key_sets = [[key] for key in sorted(set(recipes.values()))]
    _, *steps = cohort_recipe_search(
        spark, str(tmp_path), key_sets, statistics=["mean"]
    ).collect()
    assert sorted((step.column_name, step.cohort_keys) for step in steps) == sorted(
        recipes.items()
    )


def test_recipe_search_accepts_min_gain_below_noise_threshold(spark, awkward_dir):
    search_space = ([["code_gender"]], ["amt_credit"], ["mean", "sum"])
    _, *steps = cohort_recipe_search(
        spark, awkward_dir, *search_space, min_gain=-1.0
    ).collect()
    assert sorted(step.statistic for step in steps) == ["mean", "sum"]
    assert min(step.gain for step in steps) < np.log(2) / 263


def make_logistic_examples(spark, flipped_fold=None):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(2000, 5))
    folds = np.arange(2000) % 4
    labels = rng.random(2000) < 1 / (1 + np.exp(1 - values @ [1.0, 0.3, 0.2, 0.0, 0.0]))
    rows = zip(values, (labels ^ (folds == flipped_fold)).astype(int), folds)
    return local_table(spark, rows, EXAMPLES_SCHEMA).coalesce(1)


def test_estimated_gains_approximate_refit_gains(spark):
    examples = make_logistic_examples(spark)
    trials = [
        Trial(list(names), 0.01, fold)
        for names in ("a", "abc", "ade")
        for fold in range(4)
    ]
    models = fit_models(examples, Scaler.fit(examples, list("abcde")), trials)
    base_loss, *refit_losses = (
        held_out_losses(examples, trials, models).reshape(-1, 4).sum(axis=1)
    )

    base_expr = "slice(values, 1, 1) AS values"
    candidate_expr = "slice(values, 2, 4) AS offered"
    df = examples.selectExpr(candidate_expr, base_expr, "label", "fold")

    def get_candidates(batch):
        return [(batch, [batch["offered"].flatten().to_numpy().reshape(-1, 4)])]

    (model,) = fit_models(df, Scaler.fit(df, ["a"]), [Trial(["a"], 0.01)])
    scalers = fit_candidate_scalers(df, get_candidates, 1, list("bcde"))
    np.testing.assert_allclose(scalers[0].deviations, models[0].scaler.deviations[1:])
    gains = estimate_gains(df, get_candidates, model, scalers, 4, 0.01)
    np.testing.assert_allclose(gains[0], base_loss - refit_losses, atol=1e-3)


def test_shared_statistics_gains_match_dense_column_gains(spark):
    rng = np.random.default_rng(8)
    statistics = np.where(
        rng.random((9, 2, 3)) < 0.2, np.nan, rng.standard_cauchy((9, 2, 3))
    )
    statistics[:, 1, 0] = 0.5
    df = make_logistic_examples(spark).selectExpr(
        "slice(values, 2, 2) AS own", "slice(values, 1, 1) AS values", "label", "fold"
    )

    def get_shared_candidates(batch):
        row_values = batch["own"].flatten().to_numpy().reshape(-1, 2)
        stats_index = np.log1p(np.arange(len(batch))).astype(int)
        masked_values = np.where(row_values > 1.5, np.nan, row_values)
        return [
            (
                batch,
                SharedStatistics(
                    statistics, stats_index, masked_values, np.array([0, 2])
                ),
            )
        ]

    def get_dense_candidates(batch):
        ((_, candidates),) = get_shared_candidates(batch)
        row_values = np.insert(candidates.own, 1, np.nan, axis=1)
        by_group = statistics[candidates.pack_of].swapaxes(0, 1)
        return [
            (
                batch,
                [
                    np.dstack([s, np.abs(row_values - s)]).reshape(-1, 6)
                    for s in by_group
                ],
            )
        ]

    def compute_gains(get_candidates):
        scalers = fit_candidate_scalers(
            df, get_candidates, 2, list("bcdefg"), limit=1.5
        )
        return estimate_gains(df, get_candidates, model, scalers, 4, 0.01)

    model = LogisticModel(Scaler(["a"], [0.0], [1.0]), -1.0, np.ones(1))
    np.testing.assert_allclose(
        compute_gains(get_shared_candidates),
        compute_gains(get_dense_candidates),
        atol=1e-12,
    )


def test_candidate_statistics_are_exact_without_exploding_rows_per_key_set(
    spark, monkeypatch
):
    df = spark.range(3000).selectExpr(
        "id AS sk_id_curr",
        "if(id % 7 = 0, NULL, 1) AS target",
        "nullif(pmod(hash(id), 3), 2) AS a",
        "if(id < 4, id + 1, 0) AS b",
        "if(id % 5 = 1, NULL, hash(id, 1) / 7) AS x",
        "pmod(hash(id, 2), 4) AS y",
    )
    key_sets = [["a"], ["b"], ["a", "b"]]
    specs = [
        (c, s) for c in "xy" for s in ("mean", "median", "max", "min", "sum", "count")
    ]
    row_counts = []
    original_memberships = cohort_discovery._memberships

    def memberships_spy(table, key_sets):
        row_counts.append(table.count())
        return original_memberships(table, key_sets)

    monkeypatch.setattr(cohort_discovery, "_memberships", memberships_spy)
    monkeypatch.setattr(medians, "_VALUES_PER_SLICE", 750)
    actual = cohort_discovery._Candidates.of(df, key_sets, specs).statistics.collect()
    assert actual and max(row_counts) < 10
    table = df.toPandas()
    for keys, _, statistics in actual:
        for names, cohort_stats in zip(
            key_sets, map(np.frombuffer, statistics), strict=True
        ):
            cohort = table[
                np.all([table[name] == keys[name] for name in names], axis=0)
            ]
            expected = [
                cohort[c].dropna().agg(s) if len(cohort) else np.nan for c, s in specs
            ]
            np.testing.assert_allclose(cohort_stats, expected, rtol=1e-10)


def test_early_stopping_does_not_leak_held_out_labels(spark):
    def score_fold_0(examples):
        trials = [Trial(list("abcde"), 0.03, fold) for fold in range(4)]
        models = fit_models(
            examples, Scaler.fit(examples, list("abcde")), trials, tolerance=0.5
        )
        scores = examples.where("fold = 0").select(
            predict_probability(models, examples.fold)
        )
        assert "Python" not in get_physical_plan(scores)
        return [score for (score,) in scores.collect()]

    flipped_df = make_logistic_examples(spark, flipped_fold=0)
    assert score_fold_0(flipped_df) == score_fold_0(make_logistic_examples(spark))


@pytest.mark.parametrize(
    "labels", [[], [0, 0, 0, 0], [1, 1, 1, 1], [0, 0, 1, 1], [1, 0, 0, 0]]
)
def test_degenerate_labels_produce_finite_coefficients(spark, labels):
    rows = [([float(i), None], label, i) for i, label in enumerate(labels)]
    examples = local_table(spark, rows, EXAMPLES_SCHEMA).coalesce(1)
    scaler = Scaler.fit(examples, ["a", "b"])
    (model,) = fit_models(examples, scaler, [Trial(["a", "b"], 1e-4, held_out=0)])
    assert np.isfinite([model.intercept, *model.weights]).all()


def test_learned_cohorts_are_compact_and_match_saved_model(spark, medium_dir, tmp_path):
    cohorts_df = learned_cohorts(spark, medium_dir, str(tmp_path))
    assignments = collect_by_applicant(cohorts_df)
    columns = ["days_birth", "cnt_fam_members", "amt_credit", "ext_source_2"]
    features = load_applicants(medium_dir)[columns]
    points = standardise(features, features)
    cohorts = assignments.cohort_id.to_numpy()
    assert set(cohorts) == set(range(8))
    centroids = np.array(
        [points[cohorts == cohort].mean(axis=0) for cohort in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cohorts]
    np.testing.assert_allclose(
        assignments.centre_distance, assigned_distances, atol=1e-9
    )
    assert (distances.argmin(axis=1) == cohorts).mean() > 0.97
    assert (assigned_distances**2).sum() < 0.5 * (points**2).sum()

    saved_model = Clustering.load(spark, str(tmp_path / "learned_cohorts"))
    reassigned_df = saved_model.assign(read_applications(spark, medium_dir)).select(
        *cohorts_df.columns
    )
    assert_same_rows(reassigned_df.toArrow(), cohorts_df.toArrow())


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_clustering_assigns_rare_points_to_separate_cohorts(spark, distinct):
    values = [0.0] * 500 + [10.0**-power for power in range(1, distinct)]
    points = local_table(spark, zip(values), "x double")
    assignments = (
        Clustering.fit(points, ["x"], cohorts=8).assign(points).distinct().collect()
    )
    assert sorted(row.cohort_id for row in assignments) == list(range(distinct))


def test_additive_effects_match_ridge_solution(spark, medium_dir):
    keys = ["name_education_type", "occupation_type", "organization_type"]
    rows = load_applicants(medium_dir).dropna(subset=[*keys, "ext_source_2"])
    design = pd.get_dummies(rows[keys], prefix_sep="=", dtype=float)
    gram = design.T @ design + 10 * np.eye(design.shape[1])
    expected = np.linalg.solve(
        gram, design.T @ (rows.ext_source_2 - rows.ext_source_2.mean())
    )

    actual = cohort_additive_effects(spark, medium_dir).toArrow().to_pandas()
    actual = actual.set_index(actual.key_name + "=" + actual.key_value)
    assert actual.members.to_dict() == design.sum().to_dict()
    np.testing.assert_allclose(actual.effect[design.columns], expected, atol=1e-10)


def test_additive_effects_handle_high_cardinality_keys(spark, at_scale):
    df = spark.range(6000).selectExpr(
        "string(id % 1200) AS a",
        "nullif(pmod(hash(id), 3), 2) AS b",
        "id % 3 + sin(id) AS y",
    )
    table = df.dropna().toArrow().to_pandas().astype({"b": str})
    design = pd.get_dummies(table[["a", "b"]], prefix_sep="=", dtype=float)
    gram = design.T @ design + 10 * np.eye(design.shape[1])
    expected = np.linalg.solve(gram, design.T @ (table.y - table.y.mean()))
    actual = {
        f"{a}={b}": x
        for a, b, _, x in additive_effects(df, ["a", "b"], "y", 10).collect()
    }
    np.testing.assert_allclose(
        [actual[name] for name in design.columns], expected, atol=1e-9
    )
    assert additive_effects(df.limit(0), ["a", "b"], "y", 10).collect() == []
