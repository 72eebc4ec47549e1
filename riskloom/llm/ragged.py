"""NumPy helpers for ragged arrays, stored as flat values plus list offsets (``bounds``)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_list_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each of ``positions``."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices whose total size, excluding the last item, is less than ``target_size``."""
    for start, end in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, end)


def group_minimum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum of each element's group. Group IDs must be dense and zero-based."""
    minimums = np.full(len(values), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, groups, values)
    return minimums[groups]


def dense_group_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as dense, zero-based IDs."""
    return pc.dictionary_encode(values).indices.to_numpy()


def rank_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct uint64 hashes and the zero-based dense rank of each input.

    A value sort is several times faster than an argsort, so the low bits of each hash are replaced
    with its index. The few hashes that differ only in those bits are reordered afterwards.
    """
    index_bits = len(hashes).bit_length()
    tagged = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = tagged.view(np.int64) & (1 << index_bits) - 1
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes.take(order)
    is_new = np.ones(len(order), bool)
    ranks = np.empty(len(order), np.int32)
    is_new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    ranks[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_hashes[is_new], ranks


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` covering the given sorted, disjoint spans."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def to_lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list column from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary column from a byte buffer and the length of each value."""
    offsets = pa.array(lengths_to_bounds(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def flatten(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_bounds(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Return the list offsets into ``flatten(column)``. Null lists are treated as empty."""
    return lengths_to_bounds(pc.list_value_length(column).fill_null(0).to_numpy())
