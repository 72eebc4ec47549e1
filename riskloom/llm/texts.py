"""A batch of texts stored as one byte array, with vectorised word splitting and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Bytes added to each row's text size, so that a batch cannot hold unlimited empty rows.
ROW_OVERHEAD = 64

_HASH_BATCH_SIZE = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute 64-bit rolling hashes over item hashes, in time independent of window length."""
    powers = np.full(len(hashes), GOLDEN_RATIO_64).cumprod()
    inverses = np.full(
        len(hashes), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )


@dataclass(frozen=True)
class Words:
    """Word offsets. Word ``i`` spans bytes ``starts[i]:ends[i]``; ``bounds`` groups by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each followed by a newline that is not part of the text."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        lines = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        lines = lines.combine_chunks()
        bounds = ragged.lengths_to_bounds(pc.binary_length(lines).to_numpy())
        # Pad with eight bytes so that ``octets`` can read from every position.
        data = np.zeros(bounds[-1] + 8, np.uint8)
        if bounds[-1]:
            data[:-8] = np.frombuffer(lines.buffers()[2], np.uint8, bounds[-1])
        return cls(data, bounds)

    @property
    def size(self) -> int:
        """The total number of bytes, including newline separators."""
        return int(self.bounds[-1])

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each text."""
        return self.bounds[:-1]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each text."""
        return self.bounds[1:] - 1

    @property
    def octets(self) -> np.ndarray:
        """A view of the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(self.size, "<u8", self.data, strides=1)

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        data = self.data[: self.size]
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Words(starts, ends, np.searchsorted(starts, self.bounds))

    def hash_slices(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Hash slices, which must be non-empty, to 64 bits. Each seed gives an independent hash."""
        hashes = np.empty(len(starts), np.uint64)
        for chunk in ragged.chunk_by_size(ends - starts + 8, _HASH_BATCH_SIZE):
            hashes[chunk] = _hash_byte_slices(
                self.octets, starts[chunk], ends[chunk], seed
            )
        return hashes

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Extract the bytes of short slices, which may overlap."""
        width = lengths.max(initial=1)
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)[starts]
        return ragged.to_binary(windows[np.arange(width) < lengths[:, None]], lengths)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return each text with the given spans removed. Spans must be sorted and disjoint."""
        keep_mask = ~ragged.span_mask(starts, ends, self.size)
        keep_mask[self.ends] = False
        num_removed = np.diff(
            ragged.lengths_to_bounds(ends - starts)[
                np.searchsorted(starts, self.bounds)
            ]
        )
        return ragged.to_binary(
            self.data[: self.size][keep_mask], self.ends - self.starts - num_removed
        )


def text_chunks(columns: Iterable[pa.Array], chunk_bytes: int) -> Iterator[pa.Array]:
    """Split string columns at row boundaries into chunks of about ``chunk_bytes`` bytes.

    Nulls become empty strings.
    """
    for column in columns:
        column = column.fill_null("")
        sizes = pc.binary_length(column).to_numpy() + ROW_OVERHEAD
        yield from (column[chunk] for chunk in ragged.chunk_by_size(sizes, chunk_bytes))


def spans_by_text(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Group sorted spans into one list per text, relative to that text's start in ``bounds``."""
    offsets = bounds[ragged.find_list_indices(bounds, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    return ragged.to_lists(np.searchsorted(starts, bounds), spans)


def _hash_byte_slices(
    octets: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each slice by summing its 8-byte chunk hashes, each salted by chunk index and length."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_idx = ragged.concat_ranges(0, chunk_counts)
    positions = np.repeat(starts, chunk_counts) + 8 * chunk_idx
    lengths = np.minimum(np.repeat(ends, chunk_counts) - positions, 8)
    salts = mix64(
        np.arange(9 * chunk_counts.max(), dtype=np.uint64) + np.uint64(seed << 40)
    )
    hashes = mix64(
        (octets[positions] & _LOW_BYTE_MASKS[lengths]) + salts[9 * chunk_idx + lengths]
    )
    return np.add.reduceat(hashes, ragged.lengths_to_bounds(chunk_counts)[:-1])
