"""Score thousands of candidate features against a logistic model in a single scan."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.columns import INFINITY
from riskloom.models.logistic import FOLD, LABEL, LogisticModel, sigmoid
from riskloom.models.scaling import VALUES, Scaler
from riskloom.models.sums import sum_over_batches

# A standard deviation this small relative to the mean is rounding error in a constant column.
_ROUNDING_ERROR = 1e-12
# Sized so that a batch of distances fits in the CPU cache.
_DISTANCES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SharedStatistics:
    """Candidates that pair a shared statistic with each example's absolute distance from it.

    A pack is a run of examples that share the same statistics, so each statistic is processed
    once per pack instead of once per example. ``statistics`` is indexed by pack, group and
    candidate, and ``pack_of`` is non-decreasing. ``own`` holds the examples' values, with one
    column per candidate in ``compared``; the other candidates have no distance feature.
    """

    statistics: np.ndarray
    pack_of: np.ndarray
    own: np.ndarray
    compared: np.ndarray

    def moments(self, centres: np.ndarray) -> np.ndarray:
        """See ``_CandidateMatrices.moments``."""
        centres = centres.reshape(len(centres), -1, 2)
        sizes = np.bincount(self.pack_of, minlength=len(self.statistics)).astype(float)
        finite = np.isfinite(self.statistics)
        diffs = np.where(finite, self.statistics - centres[..., 0], 0.0)
        sums = np.zeros((3, *centres.shape))
        sums[..., 0] = [
            np.tensordot(sizes, terms, 1) for terms in (finite, diffs, diffs * diffs)
        ]

        means = centres[:, self.compared, 1]
        dist_sums = np.zeros((3, means.size))
        for pack, rows in self._packs(np.arange(len(self.own))):
            finite_counts = np.isfinite(self.own[rows]).sum(axis=0)
            dist_sums[0] += (
                finite[pack].take(self.compared, axis=1) * finite_counts
            ).ravel()
            for cols, diffs in self._distances(pack, rows, means, INFINITY):
                dist_sums[1, cols] += diffs.sum(axis=0)
                dist_sums[2, cols] += np.einsum("rc,rc->c", diffs, diffs)
        sums[..., 1][..., self.compared] = dist_sums.reshape(3, *means.shape)
        return sums.swapaxes(0, 1).reshape(len(centres), 3, -1)

    def products(
        self, scalers: Sequence[Scaler], weighted: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """See ``_CandidateMatrices.products``."""
        groups, count = self.statistics.shape[1:]
        means = np.reshape([scaler.means for scaler in scalers], (groups, count, 2))
        stddevs = np.reshape([scaler.deviations for scaler in scalers], means.shape)
        limits = np.reshape([scaler.limit for scaler in scalers], (groups, 1, 1))
        bounds = np.where(stddevs > 0, limits, 0.0) * stddevs
        centres, dist_bounds = (
            arr[..., 1].take(self.compared, axis=1) for arr in (means, bounds)
        )
        shared = np.where(
            np.isfinite(self.statistics), self.statistics - means[..., 0], 0.0
        )
        shared.clip(-bounds[..., 0], bounds[..., 0], out=shared)

        terms = weighted.shape[1]
        pack_sums = np.zeros((len(shared), terms))
        dist_sums = np.zeros((terms + 2, centres.size))
        for pack, rows in self._packs(row_indices):
            factors = weighted[rows].T
            pack_stats = shared[pack].take(self.compared, axis=1).ravel()
            pack_sums[pack], weights = factors.sum(axis=1), weighted[rows, 0]
            for cols, diffs in self._distances(pack, rows, centres, dist_bounds):
                dist_sums[:terms, cols] += (sums := np.dot(factors, diffs))
                dist_sums[terms, cols] += sums[0] * pack_stats[cols]
                dist_sums[terms + 1, cols] += np.dot(
                    weights, np.square(diffs, out=diffs)
                )

        padded = np.zeros((terms + 2, groups, count))
        padded[..., self.compared] = dist_sums.reshape(terms + 2, *centres.shape)
        cross = np.stack(
            [np.tensordot(pack_sums.T, shared, 1), padded[:terms]], axis=-1
        )
        squares = np.tensordot(pack_sums[:, 0], shared * shared, 1)
        gram = np.stack(
            [squares, padded[terms], padded[terms], padded[terms + 1]], axis=-1
        )
        scales = np.where(stddevs > 0, stddevs, 1.0)
        gram = (
            gram.reshape(groups, count, 2, 2) / scales[..., None] / scales[..., None, :]
        )
        return (cross / scales).swapaxes(0, 1).reshape(groups, terms, -1), gram

    def _packs(self, row_indices: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        packs, starts = np.unique(self.pack_of[row_indices], return_index=True)
        return zip(packs, np.split(row_indices, starts)[1:], strict=True)

    def _distances(
        self,
        pack: int,
        rows: np.ndarray,
        centres: np.ndarray,
        bounds: np.ndarray | float,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield column chunks of the distances minus ``centres``, clipped, with 0 where missing."""
        values = self.own[rows, None]
        statistics = self.statistics[pack].take(self.compared, axis=1)
        has_value = np.isfinite(values)
        has_stat = np.isfinite(statistics)
        values = np.where(has_value, values, 0.0)
        statistics = np.where(has_stat, statistics, 0.0)
        has_value = has_value.astype(float)
        bounds = np.where(has_stat, bounds, 0.0)
        step = _DISTANCES_PER_BATCH // max(values.size, 1) + 1
        width = len(self.compared)
        for start in range(0, len(statistics), step):
            groups = slice(start, start + step)
            diffs = values - statistics[groups]
            np.abs(diffs, out=diffs)
            diffs -= centres[groups]
            np.minimum(diffs, bounds[groups], out=diffs)
            np.maximum(diffs, -bounds[groups], out=diffs)
            diffs *= has_value
            yield slice(start * width, (start + step) * width), diffs.reshape(
                len(rows), -1
            )


@dataclass(frozen=True)
class _CandidateMatrices:
    """Arbitrary candidate features, stored as one matrix of example values per group."""

    groups: Sequence[np.ndarray]

    def moments(self, centres: np.ndarray) -> np.ndarray:
        """Return each group's count, sum and sum of squares of finite values about ``centres``."""
        sums = []
        for values, centre in zip(self.groups, centres, strict=True):
            finite = np.isfinite(values)
            diffs = np.where(finite, values - centre, 0.0)
            sums.append(
                [finite.sum(axis=0), diffs.sum(axis=0), (diffs * diffs).sum(axis=0)]
            )
        return np.array(sums)

    def products(
        self, scalers: Sequence[Scaler], weighted: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's inner products of standardised columns over ``row_indices``.

        The first array holds their products with each column of ``weighted``. The second holds
        each candidate's 2x2 Gram matrix, weighted by the first column of ``weighted``.
        """
        factors = weighted[row_indices]
        cross = []
        gram = []
        for values, scaler in zip(self.groups, scalers, strict=True):
            scaled = scaler.scale(values[row_indices])
            pairs = scaled.reshape(len(scaled), -1, 2)
            cross.append(factors.T @ scaled)
            gram.append(np.einsum("rci,rcj->cij", pairs * factors[:, :1, None], pairs))
        return np.array(cross), np.array(gram)


# Candidates are generated inside each task, so they are never persisted or shuffled. Given a batch
# of rows, a generator yields chunks of examples, each with its ``SharedStatistics`` or with one
# value matrix per candidate group. Every candidate has two adjacent columns.
CandidateFeatures = SharedStatistics | Iterable[np.ndarray]
CandidateGenerator = Callable[
    [pa.RecordBatch], Iterable[tuple[pa.RecordBatch, CandidateFeatures]]
]


def fit_candidate_scalers(
    df: DataFrame,
    offer: CandidateGenerator,
    groups: int,
    names: Sequence[str],
    limit: float = INFINITY,
) -> list[Scaler]:
    """Fit one scaler per candidate group, using two scans to avoid catastrophic cancellation."""
    shape = (groups, 3, len(names))

    def compute_moments(centres: np.ndarray) -> np.ndarray:
        sums = sum_over_batches(
            df, partial(_compute_batch_moments, offer, centres), np.prod(shape)
        )
        return sums.reshape(shape).swapaxes(0, 1)

    counts, totals, _ = compute_moments(np.zeros((groups, len(names))))
    means = totals / np.maximum(counts, 1)
    stddevs = np.sqrt(compute_moments(means)[2] / np.maximum(counts - 1, 1))
    stddevs[stddevs <= _ROUNDING_ERROR * np.abs(means)] = 0
    return [
        Scaler(list(names), *pair, limit) for pair in zip(means, stddevs, strict=True)
    ]


def estimate_gains(
    df: DataFrame,
    offer: CandidateGenerator,
    model: LogisticModel,
    scalers: Sequence[Scaler],
    folds: int,
    penalty: float,
) -> np.ndarray:
    """Estimate each candidate's reduction in cross-validated mean log loss, by group.

    Each fold's loss is approximated as quadratic around ``model``. A candidate is standardised by
    its group's scaler, fitted with one Newton step on the training folds and evaluated on the
    held-out fold. No cross terms between candidates are computed, so the cost is linear in the
    number of candidates.
    """
    num_base = 1 + len(model.weights)
    count = len(scalers[0].names) // 2
    shape = (len(scalers), folds, (num_base + 1) * (num_base + 2 * count) + 4 * count)
    batch_fn = partial(_summarise_batch, offer, model, scalers, shape)
    total, sums = np.split(sum_over_batches(df, batch_fn, 1 + np.prod(shape)), [1])
    num_examples = max(total[0], 1)

    penalties = np.append(1e-14, np.full(num_base + 1, penalty)) * (folds - 1) / folds
    coefficients = np.concatenate([[model.intercept], model.weights, [0, 0]])
    gains = []
    for group in sums.reshape(shape) / num_examples:
        gradients, hessians = _compute_derivatives(group, num_base, count)
        steps = -np.linalg.solve(
            hessians.sum(axis=0) - hessians + np.diag(penalties),
            (gradients.sum(axis=0) - gradients + penalties * coefficients)[..., None],
        )
        loss_changes = steps * (gradients[..., None] + hessians @ steps / 2)
        gains.append(-loss_changes.sum(axis=(0, 2, 3)))
    return np.array(gains)


def _candidates(features: CandidateFeatures) -> SharedStatistics | _CandidateMatrices:
    return (
        features
        if isinstance(features, SharedStatistics)
        else _CandidateMatrices(list(features))
    )


def _compute_batch_moments(
    offer: CandidateGenerator, centres: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return each group's count, sum and sum of squares of finite values about ``centres``."""
    sums = np.zeros((len(centres), 3, centres.shape[1]))
    for _, features in offer(batch):
        sums += _candidates(features).moments(centres)
    return sums.ravel()


def _summarise_batch(
    offer: CandidateGenerator,
    model: LogisticModel,
    scalers: Sequence[Scaler],
    shape: tuple,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Return the example count and the sums for ``_compute_derivatives``, per group and fold."""
    count, sums = 0, np.zeros(shape)
    for examples, features in offer(batch):
        count += len(examples)
        scaled = model.scaler.transform(examples[VALUES])
        probs = sigmoid(model.log_odds(scaled))
        weights = probs * (1 - probs)
        errors = probs - examples[LABEL].to_numpy()
        design_matrix = np.column_stack([np.ones(len(examples)), scaled])
        weighted = np.column_stack([design_matrix * weights[:, None], errors])
        candidates = _candidates(features)
        folds = examples[FOLD].to_numpy()
        for fold in np.unique(folds):
            rows = np.flatnonzero(folds == fold)
            base_sums = weighted[rows].T @ design_matrix[rows]
            cross, gram = candidates.products(scalers, weighted, rows)
            for group in range(len(scalers)):
                sums[group, fold] += np.append(
                    np.hstack([base_sums, cross[group]]), gram[group]
                )
    return np.append(count, sums)


def _compute_derivatives(
    sums: np.ndarray, num_base: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian for each fold and candidate.

    Both cover the base model's ``num_base`` coefficients plus the candidate's two.
    """
    cross = sums[:, : -4 * count].reshape(len(sums), num_base + 1, -1)
    columns = [
        [*range(num_base), num_base + 2 * c, num_base + 2 * c + 1] for c in range(count)
    ]
    cross = cross[:, :, columns].swapaxes(1, 2)
    upper = cross[:, :, :num_base]
    gradients = cross[:, :, num_base]
    gram = sums[:, -4 * count :].reshape(len(sums), count, 2, 2)
    lower = np.concatenate([upper[..., num_base:].swapaxes(2, 3), gram], axis=3)
    return gradients, np.concatenate([upper, lower], axis=2)
