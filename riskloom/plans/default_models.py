"""Default risk models: training, tuning, scoring and feature evaluation.

All models are ridge-penalised logistic regressions on standardised features. Applicants are
assigned to folds by id.
"""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, posexplode, when

from riskloom.models.logistic import (
    FOLD,
    LABEL,
    LogisticModel,
    Trial,
    fit_models,
    held_out_losses,
    log_loss,
    predict_probability,
)
from riskloom.models.scaling import VALUES, Scaler, feature_array
from riskloom.models.sums import sum_over_batches
from riskloom.operators.association import area_under_curve
from riskloom.operators.joins import assemble_features
from riskloom.plans.applications import read_applications, row_features
from riskloom.plans.history_features import read_level_means
from riskloom.plans.training_table import feature_families, training_table
from riskloom.session import checkpoint, resolve_output_folder
from riskloom.sources.csv_files import write_csv
from riskloom.sources.inputs import local_table, read_table
from riskloom.sources.schemas import APPLICANT, NUMERIC_COLUMNS, TARGET
from riskloom.sources.stored import overwrite_table

FOLDS = 5
HOLDOUT_FOLD = 0
PROBABILITY = "default_probability"

# The engineered features are numerous, correlated and heavy-tailed, so models that use them are
# strongly regularised and clip values to within a few standard deviations of the mean.
WIDE_PENALTY = 0.03
WIDE_LIMIT = 4.0
WIDE_TOLERANCE = 0.02

_log = logging.getLogger(__name__)


def prepare_model_inputs(
    applications: DataFrame,
    features: Sequence[str],
    num_folds: int = FOLDS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select each applicant's label, fold and features, checkpointed for reuse during fitting."""
    model_inputs = applications.select(
        APPLICANT,
        col(TARGET).alias(LABEL),
        pmod(APPLICANT, lit(num_folds)).cast("int").alias(FOLD),
        feature_array(features),
        *extra_columns,
    )
    return checkpoint(model_inputs.repartition(APPLICANT))


def default_model_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.01,
) -> DataFrame:
    """Train and save an interpretable seven-feature model, then score the test applicants."""
    ratios = row_features("credit_to_income_ratio", "payment_rate")
    features = [
        "ext_source_1",
        "ext_source_2",
        "ext_source_3",
        "days_birth",
        *ratios,
        "level_mean",
    ]
    applications = read_applications(spark, data_dir).withColumns(ratios)
    level_means = read_level_means(spark, data_dir)
    model_inputs = prepare_model_inputs(
        assemble_features(applications, [level_means], APPLICANT), features
    )

    train = _filter_labelled(model_inputs)
    (model,) = fit_models(
        train, Scaler.fit(train, features), [Trial(features, penalty)]
    )
    path = f"{resolve_output_folder(spark, output_dir)}/small_model"
    model.save(spark, path)
    return _score(model_inputs.filter(col(LABEL).isNull()), path).select(
        APPLICANT, PROBABILITY
    )


def default_model_all_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on all features, evaluate it on the holdout fold, and score all applicants.

    Saves the model and the holdout AUC, and writes the test applicants' scores as CSV.
    """
    folder = resolve_output_folder(spark, output_dir)
    model_inputs, families = _load_all_features(spark, data_dir)
    _fit_without_holdout(model_inputs, list(families)).save(
        spark, f"{folder}/full_model"
    )

    label = col(LABEL)
    split = when(label.isNull(), "test").when(col(FOLD) == HOLDOUT_FOLD, "holdout")
    scored = _score(model_inputs, f"{folder}/full_model").withColumn(
        "split", split.otherwise("fit")
    )
    scored = checkpoint(scored.select(APPLICANT, "split", PROBABILITY, label))

    holdout_auc = area_under_curve(
        scored.filter("split = 'holdout'"), ["split"], PROBABILITY, LABEL
    )
    for row in overwrite_table(holdout_auc, f"{folder}/holdout_auc").collect():
        _log.info("AUC on %d held-out applicants: %s", row.value_count, row.auc)
    test_scores = scored.filter("split = 'test'").select(APPLICANT, PROBABILITY)
    write_csv(test_scores, f"{folder}/test_scores")
    return scored.drop(LABEL)


def default_model_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exponents: Sequence[int] = (-4, -3, -2, -1, 0),
) -> DataFrame:
    """Grid-search penalties of ``10 ** exponent`` by cross-validated log loss on the raw columns.

    The model with the best penalty is refitted on all training applicants and saved.
    """
    train = prepare_model_inputs(
        read_table(spark, data_dir, "application_train"), NUMERIC_COLUMNS
    )
    scaler = Scaler.fit(train, NUMERIC_COLUMNS)
    trials = [
        Trial(NUMERIC_COLUMNS, 10.0**e, fold)
        for e in exponents
        for fold in range(FOLDS)
    ]
    models = fit_models(train, scaler, trials)
    losses = held_out_losses(train, trials, models).reshape(-1, FOLDS).sum(axis=1)

    best = int(losses.argmin())
    refit_trial = Trial(NUMERIC_COLUMNS, 10.0 ** exponents[best])
    (model,) = fit_models(train, scaler, [refit_trial], start=models[best * FOLDS])
    model.save(spark, f"{resolve_output_folder(spark, output_dir)}/tuned_model")
    results = [
        (exponent, losses[index], index == best)
        for index, exponent in enumerate(exponents)
    ]
    return local_table(
        spark, results, "penalty_exponent int, log_loss double, chosen boolean"
    )


def feature_family_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions for cumulative feature sets: row, then cohort, then history.

    The AUC of each feature set and fold is saved to show each family's incremental contribution.
    """
    model_inputs, families = _load_all_features(spark, data_dir)
    train = _filter_labelled(model_inputs)
    feature_sets = list(dict.fromkeys(families.values()))
    trials = [
        Trial(
            [n for n in families if families[n] in feature_sets[:count]],
            WIDE_PENALTY,
            fold,
        )
        for fold in range(FOLDS)
        for count in range(1, len(feature_sets) + 1)
    ]
    scaler = Scaler.fit(train, list(families), WIDE_LIMIT)
    models = fit_models(train, scaler, trials, WIDE_TOLERANCE)

    exploded = train.select(
        "*", posexplode(lit(feature_sets)).alias("number", "feature_set")
    )
    oof_probability = predict_probability(
        models, col(FOLD) * len(feature_sets) + col("number")
    )
    predictions = checkpoint(
        exploded.select(
            APPLICANT, FOLD, LABEL, "feature_set", oof_probability.alias(PROBABILITY)
        )
    )
    family_auc = area_under_curve(
        predictions, ["feature_set", FOLD], PROBABILITY, LABEL
    )
    overwrite_table(
        family_auc, f"{resolve_output_folder(spark, output_dir)}/family_auc"
    )
    target = col(LABEL).alias(TARGET)
    return predictions.select(APPLICANT, "feature_set", FOLD, target, PROBABILITY)


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full model's features by ablation importance on the holdout fold.

    ``loss_increase`` is the increase in mean log loss when the feature is fixed at its mean; a
    negative value means the feature hurts the model. ``mean_contribution`` is its mean absolute
    contribution to the log odds.
    """
    model_inputs, families = _load_all_features(spark, data_dir)
    features = list(families)
    model = _fit_without_holdout(model_inputs, features)

    def compute_importance_sums(batch: pa.RecordBatch) -> np.ndarray:
        scaled = model.scaler.transform(batch[VALUES])
        labels = batch[LABEL].to_numpy()[:, None]
        log_odds = model.log_odds(scaled)[:, None]
        contributions = scaled * model.weights
        loss_deltas = log_loss(log_odds - contributions, labels) - log_loss(
            log_odds, labels
        )
        return np.concatenate(
            [[len(batch)], loss_deltas.sum(axis=0), np.abs(contributions).sum(axis=0)]
        )

    holdout = _filter_labelled(model_inputs).filter(col(FOLD) == HOLDOUT_FOLD)
    sums = sum_over_batches(holdout, compute_importance_sums, 1 + 2 * len(features))
    loss_increases, contributions = np.split(sums[1:] / max(sums[0], 1), 2)
    ranking = [
        (
            rank,
            features[i],
            families[features[i]],
            model.weights[i],
            contributions[i],
            loss_increases[i],
        )
        for rank, i in enumerate(np.argsort(-loss_increases, kind="stable"), start=1)
    ]
    return local_table(
        spark,
        ranking,
        "importance_rank int, feature_name string, family string,"
        " weight double, mean_contribution double, loss_increase double",
    )


def _load_all_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return model inputs built from both jobs' numeric columns, and each feature's family."""
    table = training_table(spark, data_dir)
    families = feature_families(table)
    return prepare_model_inputs(table, list(families)), families


def _filter_labelled(model_inputs: DataFrame) -> DataFrame:
    return model_inputs.filter(col(LABEL).isNotNull())


def _fit_without_holdout(
    model_inputs: DataFrame, features: Sequence[str]
) -> LogisticModel:
    train = _filter_labelled(model_inputs).filter(col(FOLD) != HOLDOUT_FOLD)
    scaler = Scaler.fit(train, features, WIDE_LIMIT)
    (model,) = fit_models(
        train, scaler, [Trial(features, WIDE_PENALTY)], WIDE_TOLERANCE
    )
    return model


def _score(model_inputs: DataFrame, model_path: str) -> DataFrame:
    model = LogisticModel.load(model_inputs.sparkSession, model_path)
    return model_inputs.withColumn(PROBABILITY, predict_probability([model]))
