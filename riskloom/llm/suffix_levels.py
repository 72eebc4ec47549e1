"""An LSM-style index of suffix arrays, maintained by a task for its partition of the suffixes."""

from dataclasses import dataclass, field

import numpy as np

from riskloom.llm import ragged


@dataclass(frozen=True)
class SuffixArray:
    """Suffix positions in ``text`` and their document ids, sorted by ``depth``-byte prefix."""

    text: np.ndarray
    positions: np.ndarray
    ids: np.ndarray
    depth: int

    def heads(self) -> np.ndarray:
        """Return the first ``depth`` bytes of each suffix."""
        count = max(len(self.text) - self.depth + 1, 0)
        return np.ndarray(count, f"S{self.depth}", self.text, strides=1)[self.positions]

    def take(self, indices: np.ndarray) -> "SuffixArray":
        """Select or reorder suffixes by index."""
        return SuffixArray(
            self.text, self.positions[indices], self.ids[indices], self.depth
        )

    def compact(self) -> "SuffixArray":
        """Return the same suffixes with unreferenced bytes dropped from the text."""
        spans = ragged.merge_spans(self.positions, self.positions + self.depth)
        is_referenced = ragged.span_mask(*spans, len(self.text))
        new_positions = ragged.lengths_to_bounds(is_referenced)[self.positions]
        return SuffixArray(
            self.text[is_referenced], new_positions, self.ids, self.depth
        )

    def merge(self, other: "SuffixArray") -> "SuffixArray":
        """Merge two suffix arrays. A stable sort merges two sorted runs in a single scan."""
        combined = SuffixArray(
            np.concatenate([self.text, other.text]),
            np.concatenate([self.positions, other.positions + len(self.text)]),
            np.concatenate([self.ids, other.ids]),
            self.depth,
        )
        return combined.take(np.argsort(combined.heads(), kind="stable"))


@dataclass
class SuffixLevels:
    """Index of the first occurrence of every ``depth``-byte string in the batches added so far.

    Level ``k``, if present, covers ``2 ** k`` batches. A new batch enters at level 0 and two levels
    of equal size merge into the next, like carries in a binary counter. After ``n`` batches there
    are at most ``log2(n) + 1`` levels to scan, and no suffix has been merged more often than that.
    Duplicates are never stored, so memory scales with the number of distinct strings.
    """

    depth: int
    levels: dict[int, SuffixArray] = field(default_factory=dict)

    def add(
        self, text: np.ndarray, positions: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Index a batch and return a mask of the positions whose string occurs under a smaller id.

        Ids must be non-decreasing, both within and across batches.
        """
        unsorted = SuffixArray(text, positions, ids, self.depth)
        order = np.argsort(unsorted.heads(), kind="stable")
        batch = unsorted.take(order)
        prefixes = batch.heads()
        bounds = ragged.run_bounds(prefixes)
        distinct = batch.take(bounds[:-1])
        prefixes = prefixes[bounds[:-1]]

        first_ids = distinct.ids.copy()
        unmatched = np.arange(len(prefixes))
        for _, level in sorted(self.levels.items(), reverse=True):
            match_idx, level_idx = _intersect_sorted(prefixes[unmatched], level.heads())
            first_ids[unmatched[match_idx]] = level.ids[level_idx]
            unmatched = np.delete(unmatched, match_idx)
        self._carry(distinct.take(unmatched).compact())

        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = batch.ids > np.repeat(first_ids, np.diff(bounds))
        return is_duplicate

    def _carry(self, suffix_array: SuffixArray) -> None:
        level = 0
        while level in self.levels:
            suffix_array = self.levels.pop(level).merge(suffix_array)
            level += 1
        self.levels[level] = suffix_array


def _intersect_sorted(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common strings in each of two sorted, deduplicated arrays."""
    combined = np.concatenate([left, right])
    order = np.argsort(combined, kind="stable")
    candidates = np.flatnonzero((order[:-1] < len(left)) & (order[1:] >= len(left)))
    left_idx = order[candidates]
    right_idx = order[candidates + 1]
    is_match = combined[left_idx] == combined[right_idx]
    return left_idx[is_match], right_idx[is_match] - len(left)
