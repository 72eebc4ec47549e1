"""Clusters of highly similar sets, delta-encoded against a shared pivot set."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.llm import ragged

# Number of tokens per batch when multiplying the difference matrices.
_TOKENS_PER_PRODUCT = 2048


def cluster_by_pivots(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Greedily cluster sets around pivots, yielding each pivot's index and its members' indices.

    Members have a Jaccard similarity of at least 0.5 to their pivot. The most central sets are
    chosen as pivots first. All sets must be non-empty.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    bounds = ragged.lengths_to_bounds(sizes)
    tokens = ragged.dense_group_ids(np.concatenate(sets))
    token_counts = np.bincount(tokens)
    centrality = np.add.reduceat(2 * token_counts[tokens] - len(sets), bounds[:-1])
    unassigned = np.ones(len(sets), bool)
    for pivot in np.argsort(-centrality, kind="stable"):
        if unassigned[pivot]:
            in_pivot = np.zeros(len(token_counts), np.int32)
            in_pivot[tokens[bounds[pivot] : bounds[pivot + 1]]] = 1
            overlaps = np.add.reduceat(in_pivot[tokens], bounds[:-1])
            members = np.flatnonzero(
                unassigned & (3 * overlaps >= sizes + sizes[pivot])
            )
            unassigned[members] = False
            yield pivot, members


@dataclass(frozen=True)
class Family:
    """A cluster of sets stored as differences from a pivot.

    Member ``i`` is the symmetric difference of the pivot and ``changes[bounds[i]:bounds[i + 1]]``.
    ``sizes[i]`` also counts tokens that were omitted because they occur in no other set.
    """

    pivot: np.ndarray
    changes: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def around(
        cls, pivot: np.ndarray, members: list[np.ndarray], sizes: np.ndarray
    ) -> "Family":
        """Encode ``members`` as their symmetric differences from ``pivot``."""
        changes = [np.setxor1d(member, pivot, assume_unique=True) for member in members]
        bounds = ragged.lengths_to_bounds([len(change) for change in changes])
        return cls(np.sort(pivot), np.concatenate(changes), bounds, sizes)

    def links(self, other: "Family", percent: int) -> np.ndarray:
        """Return a boolean matrix of matches between these members and those of ``other``.

        A pair matches if its Jaccard similarity, as a percentage, is at least ``percent``.
        """
        thresholds = np.add.outer(percent * self.sizes, percent * other.sizes)
        return (100 + percent) * self.overlaps(other) >= thresholds

    def overlaps(self, other: "Family") -> np.ndarray:
        """Compute pairwise intersection sizes between these members and those of ``other``.

        Only the two pivots are intersected in full, and all other sizes are derived from that. For
        members ``P + a`` and ``Q + b`` with signed differences, the size is ``PQ + aQ + Pb + ab``.
        """
        result = self._gains(other.pivot)[:, None] + other._gains(self.pivot)
        result += _contains(other.pivot, self.pivot).sum()
        common = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(common), _TOKENS_PER_PRODUCT):
            tokens = common[start : start + _TOKENS_PER_PRODUCT]
            result += (self._differences(tokens) @ other._differences(tokens).T).astype(
                np.int64
            )
        return result

    def _signs(self, changes: np.ndarray) -> np.ndarray:
        return np.where(_contains(self.pivot, changes), -1, 1)

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``tokens`` minus the pivot's overlap."""
        deltas = self._signs(self.changes) * _contains(tokens, self.changes)
        return np.diff(ragged.lengths_to_bounds(deltas)[self.bounds])

    def _differences(self, tokens: np.ndarray) -> np.ndarray:
        """Build a matrix of members' signed differences from the pivot over sorted ``tokens``."""
        positions = np.flatnonzero(_contains(tokens, self.changes))
        members = ragged.find_list_indices(self.bounds, positions)
        changes = self.changes[positions]
        matrix = np.zeros((len(self.bounds) - 1, len(tokens)), np.float32)
        matrix[members, np.searchsorted(tokens, changes)] = self._signs(changes)
        return matrix


def min_connected_rows(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the minimum row index in its connected component.

    ``adjacency`` describes a bipartite graph. Columns with no edges are labelled with the row count.
    """
    row_labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        col_labels = np.where(adjacency, row_labels[:, None], len(row_labels)).min(
            axis=0
        )
        new_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, len(row_labels)).min(axis=1)
        )
        if np.array_equal(new_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_labels[new_labels]


def _contains(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )
