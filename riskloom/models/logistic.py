"""L2-regularised logistic regression, with multiple models fitted together.

On a large table, training cost is driven by the number of scans. Newton's method needs about six,
and they are shared by all models in a cross-validation or hyperparameter search.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    from_json,
    get,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zip_with,
)

from riskloom.functions.columns import INFINITY, is_finite
from riskloom.models.scaling import VALUES, Scaler
from riskloom.models.sums import sum_over_batches
from riskloom.sources.inputs import local_table
from riskloom.sources.stored import overwrite_table

LABEL = "label"
FOLD = "fold"

_MAX_SCANS = 100
# Keeps the Hessian invertible even when no row constrains the intercept.
_MIN_CURVATURE = 1e-14
_MODEL_SCHEMA = (
    "intercept double, limit double,"
    " features array<struct<name string, mean double, deviation double, weight double>>"
)


@dataclass(frozen=True)
class Trial:
    """A model configuration, trained on all folds through ``last_fold`` except ``held_out``.

    The objective is the mean log loss plus ``penalty / 2`` times the sum of squared weights. The
    intercept is not penalised.
    """

    features: Sequence[str]
    penalty: float
    held_out: int | None = None
    last_fold: float = INFINITY

    def learns_from(self, folds: np.ndarray | int) -> np.ndarray | bool:
        """Return whether each fold is in the trial's training set."""
        return (folds != self.held_out) & (folds <= self.last_fold)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with one weight per scaler feature. Unused features have weight 0."""

    scaler: Scaler
    intercept: float
    weights: np.ndarray

    def log_odds(self, scaled: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for standardised rows."""
        return self.intercept + scaled @ self.weights

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its scaler as a single-row Parquet table."""
        scaler = self.scaler
        features = zip(
            scaler.names, scaler.means, scaler.deviations, self.weights, strict=True
        )
        row = (self.intercept, scaler.limit, list(features))
        overwrite_table(local_table(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by ``save``."""
        intercept, limit, features = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        names, means, stddevs, weights = zip(*features, strict=True)
        return cls(Scaler(names, means, stddevs, limit), intercept, np.array(weights))


def predict_probability(
    models: Sequence[LogisticModel], model_index: Column | int = 0
) -> Column:
    """Return the probability of label 1 for a row's ``VALUES``, using ``models[model_index]``.

    The models must share a scaler. They are embedded in the query plan as a single literal, so no
    Python runs per row.
    """
    scaler = models[0].scaler
    model_params = [
        {
            "intercept": m.intercept,
            "terms": list(zip(scaler.means, scaler.deviations, m.weights)),
        }
        for m in models
    ]
    schema = "array<struct<intercept double, terms array<array<double>>>>"
    model = get(from_json(lit(json.dumps(model_params)), schema), model_index)

    def compute_contribution(value: Column, term: Column) -> Column:
        scaled = try_divide(value - term[0], term[1])
        clipped = least(greatest(scaled, lit(-scaler.limit)), lit(scaler.limit))
        return when(is_finite(value) & (term[1] > 0), clipped * term[2]).otherwise(0.0)

    contributions = zip_with(VALUES, model["terms"], compute_contribution)
    log_odds = aggregate(contributions, model["intercept"], lambda acc, x: acc + x)
    return 1 / (1 + exp(-log_odds))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the log loss of each prediction, using the natural logarithm."""
    return np.logaddexp(0, log_odds) - labels * log_odds


def fit_models(
    examples: DataFrame,
    scaler: Scaler,
    trials: Sequence[Trial],
    tolerance: float = 1e-6,
    start: LogisticModel | None = None,
) -> list[LogisticModel]:
    """Fit every trial on ``examples``, which have ``VALUES``, a 0/1 ``LABEL`` and a ``FOLD``.

    A fit converges once a step changes no weight by more than ``tolerance``, leaving an error of
    about ``tolerance`` squared. Each fit is initialised from the mean label of its own training
    rows to avoid leaking held-out labels. Pass a similar model as ``start`` to warm-start the fits
    and save scans.
    """
    if start is None:
        fold_stats = examples.groupBy(FOLD).agg(F.sum(LABEL), F.count(LABEL)).collect()
    fits = [
        _FitState(trial, start or _fit_intercept_only(scaler, fold_stats, trial))
        for trial in trials
    ]
    for _ in range(_MAX_SCANS):
        active_fits = [fit for fit in fits if not fit.done]
        if not active_fits:
            return [fit.model(scaler) for fit in fits]
        for fit, summary in zip(
            active_fits,
            _aggregate_fit_summaries(examples, scaler, active_fits),
            strict=True,
        ):
            fit.advance(*fit.derivatives(summary), tolerance)
    raise RuntimeError(f"the models did not settle in {_MAX_SCANS} scans")


def held_out_losses(
    examples: DataFrame, trials: Sequence[Trial], models: Sequence[LogisticModel]
) -> np.ndarray:
    """Return each model's total log loss on its held-out fold, divided by the overall row count.

    Summing over the folds gives the cross-validated mean loss.
    """

    def compute_batch_losses(batch: pa.RecordBatch) -> np.ndarray:
        scaled = models[0].scaler.transform(batch[VALUES])
        labels = batch[LABEL].to_numpy()
        folds = batch[FOLD].to_numpy()
        held_out_folds = {trial.held_out for trial in trials}
        validation_sets = {
            fold: (scaled[folds == fold], labels[folds == fold])
            for fold in held_out_folds
        }
        totals = [len(batch)]
        for trial, model in zip(trials, models, strict=True):
            fold_features, fold_labels = validation_sets[trial.held_out]
            totals.append(log_loss(model.log_odds(fold_features), fold_labels).sum())
        return np.array(totals)

    sums = sum_over_batches(
        examples.select(VALUES, LABEL, FOLD), compute_batch_losses, 1 + len(models)
    )
    return sums[1:] / max(sums[0], 1)


def _fit_intercept_only(
    scaler: Scaler, fold_stats: Sequence[tuple], trial: Trial
) -> LogisticModel:
    """Fit an intercept-only model from (fold, label sum, row count) tuples."""
    positive_count = sum(
        total for fold, total, _ in fold_stats if trial.learns_from(fold)
    )
    row_count = sum(count for fold, _, count in fold_stats if trial.learns_from(fold))
    base_rate = np.clip(positive_count / max(row_count, 1), 1e-9, 1 - 1e-9)
    return LogisticModel(
        scaler, np.log(base_rate / (1 - base_rate)), np.zeros(len(scaler.names))
    )


class _FitState:
    """Optimiser state for one trial. Coefficient 0 is the intercept."""

    def __init__(self, trial: Trial, start: LogisticModel):
        self.trial = trial
        self.columns = np.array(
            [0, *(1 + start.scaler.names.index(n) for n in trial.features)]
        )
        self.penalties = np.where(self.columns > 0, trial.penalty, 0.0)
        self.coefficients = np.append(start.intercept, start.weights)[self.columns]
        self.best_coefficients = self.coefficients
        self.best_objective = np.inf
        self.done = False

    def summary_length(self) -> int:
        size = len(self.columns)
        return 2 + size + size * (size + 1) // 2

    def summarise(self, design_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the row count, loss, gradient and upper triangle of the Hessian as one vector.

        ``design_matrix`` has one row per feature.
        """
        inputs = design_matrix[self.columns]
        log_odds = self.coefficients @ inputs
        probabilities = sigmoid(log_odds)
        weighted = inputs * np.sqrt(probabilities * (1 - probabilities))
        return np.concatenate(
            [
                [len(labels), log_loss(log_odds, labels).sum()],
                inputs @ (probabilities - labels),
                (weighted @ weighted.T)[np.triu_indices(len(self.columns))],
            ]
        )

    def derivatives(self, summary: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Unpack an aggregated summary into the mean loss, its gradient and its Hessian."""
        size = len(self.columns)
        loss, gradient, upper_triangle = np.split(
            summary[1:] / max(summary[0], 1), [1, 1 + size]
        )
        hessian = np.zeros((size, size))
        hessian[np.triu_indices(size)] = upper_triangle
        return loss[0], gradient, hessian + np.triu(hessian, 1).T

    def advance(
        self, loss: float, gradient: np.ndarray, hessian: np.ndarray, tolerance: float
    ) -> None:
        """Take a Newton step, or backtrack by half if the last step increased the objective."""
        objective = loss + self.penalties @ self.coefficients**2 / 2
        if objective > self.best_objective + 1e-12:
            self.coefficients = (self.coefficients + self.best_coefficients) / 2
            return
        self.best_coefficients, self.best_objective = self.coefficients, objective

        gradient = gradient + self.penalties * self.coefficients
        hessian = hessian + np.diag(self.penalties + _MIN_CURVATURE)
        step = np.linalg.solve(hessian, gradient)
        self.coefficients = self.coefficients - step
        # The intercept diverges if all labels are equal, so also stop when the gradient vanishes.
        self.done = np.abs(step).max() <= tolerance or np.abs(gradient).max() < 1e-12

    def model(self, scaler: Scaler) -> LogisticModel:
        coefficients = np.zeros(1 + len(scaler.names))
        coefficients[self.columns] = self.coefficients
        return LogisticModel(scaler, coefficients[0], coefficients[1:])


def _aggregate_fit_summaries(
    examples: DataFrame, scaler: Scaler, fits: Sequence[_FitState]
) -> list[np.ndarray]:
    """Aggregate each fit's summary over all its training rows."""
    end_offsets = np.cumsum([fit.summary_length() for fit in fits])
    input_df = examples.select(VALUES, LABEL, FOLD)
    return np.split(
        sum_over_batches(
            input_df, partial(_summarise_batch, scaler, fits), end_offsets[-1]
        ),
        end_offsets[:-1],
    )


def _summarise_batch(
    scaler: Scaler, fits: Sequence[_FitState], batch: pa.RecordBatch
) -> np.ndarray:
    design_matrix = np.vstack([np.ones(len(batch)), scaler.transform(batch[VALUES]).T])
    labels = batch[LABEL].to_numpy()
    folds = batch[FOLD].to_numpy()
    training_sets, summaries = {}, []
    for fit in fits:
        if (
            split_key := (fit.trial.held_out, fit.trial.last_fold)
        ) not in training_sets:
            training_mask = fit.trial.learns_from(folds)
            training_sets[split_key] = (
                np.ascontiguousarray(design_matrix[:, training_mask]),
                labels[training_mask],
            )
        summaries.append(fit.summarise(*training_sets[split_key]))
    return np.concatenate(summaries)
