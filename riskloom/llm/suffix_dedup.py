"""Cross-document deduplication of byte strings using suffix arrays.

The corpus suffixes are partitioned so that equal strings are co-located. A string's partition key
is its seed (minimizer): the substring of half its length with the lowest hash. Adjacent strings
usually share a seed and are shuffled together as one text fragment.

1. Count seeds across the corpus. A fragment with a unique seed cannot be a duplicate and is not
   shuffled.
2. Process each partition's fragments in batches by ascending ``doc_id``. Build a suffix array for
   each batch, merge-scan it against the partition's ``SuffixLevels``, then add it to the levels.
3. Send the matches back to their documents and remove them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm import ragged
from riskloom.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Columns, KeyCounts
from riskloom.llm.documents import SPANS, total_span_length, restore_passthrough_columns
from riskloom.llm.key_exchange import hash_to_bucket
from riskloom.llm.suffix_levels import SuffixLevels
from riskloom.llm.texts import GOLDEN_RATIO_64, Texts, spans_by_text

# A suffix uses about 150 bytes during a merge, so partitions are much smaller than blocks.
_PARTS_PER_BLOCK = 8
# Number of positions to select seeds for at a time, sized to fit the CPU cache.
_STRIDE = 1 << 15
# Number of fragments a block materialises at a time, however repetitive its text is.
_FRAGMENTS_PER_BATCH = 1 << 17
# Number of spans a task buffers before flushing, to avoid many small rows per block.
_SPANS_PER_OUTPUT_BATCH = 1 << 20

_FRAGMENTS_SCHEMA = (
    "part int, doc_id long, block int, places array<int>, strings int, bytes binary"
)
_MATCHES_SCHEMA = "block int, starts array<int>, ends array<int>"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    batch_strings: int = 32_768,
    hot_seed_count: int = 10_000,
) -> DataFrame:
    """Remove every string of ``length`` UTF-8 bytes that also occurs under a smaller ``doc_id``.

    Strings never span documents and are compared byte for byte on the original input. Strings whose
    seed occurs more than ``hot_seed_count`` times are partitioned individually, so that skew cannot
    make a partition too large for one task. Like ``block_bytes`` and ``batch_strings``, this
    setting does not affect the result.

    Returns every input row. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (half-open byte
    positions) and ``kept_bytes``, replacing any input columns with those names. ``text`` holds the
    remaining bytes, excluding any partial characters left by a removal.

    A null text stays null and has no bytes. A null ``doc_id`` sorts last. Rows that share an id,
    such as duplicate rows, are not deduplicated against each other. Texts of any length are
    processed in full, and empty input gives empty output.
    """
    if length < 16:
        raise ValueError("strings must be 16 bytes or longer")
    corpus = BlockedCorpus.of(docs, block_bytes, flag_copies=True)
    search = _DuplicateSearch(length, corpus.blocks, hot_seed_count)

    seed_counts = corpus.count_keys(search.seed_keys)
    fragments = corpus.revisit(seed_counts, search.fragments, _FRAGMENTS_SCHEMA)
    matches = (
        fragments.repartition("part")
        .sortWithinPartitions("part", "doc_id")
        .mapInArrow(partial(_match_partitions, length, batch_strings), _MATCHES_SCHEMA)
    )
    schema = f"text string, n_bytes long, spans {SPANS}, kept binary"
    output_columns = {
        "doc_id": "doc_id",
        "text": "text",
        "n_bytes": "n_bytes",
        "n_removed": total_span_length("spans"),
        "removed_spans": "spans",
        "kept_bytes": "kept",
    }
    return restore_passthrough_columns(
        corpus.annotate(matches, search.cut, schema), docs, output_columns
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three deduplication passes over a block.

    Positions (the ``places`` column) are byte offsets within the block.
    """

    length: int
    blocks: int
    hot_seed_count: int

    def seed_keys(self, block: Block) -> np.ndarray:
        """Return the hash of each fragment's seed."""
        return self._seeded_runs(block.originals())[2]

    def fragments(self, block: Block, seed_counts: pa.Table) -> pa.Table:
        """Return candidate fragments, splitting those with a hot seed into individual strings."""
        texts = block.originals()
        positions, string_counts, keys = self._seeded_runs(texts)
        key_counts = KeyCounts(self.blocks).read(seed_counts, keys)
        is_hot = key_counts > self.hot_seed_count
        fragment_counts = np.where(is_hot, string_counts, key_counts > 1)
        tables = []
        for chunk in [*ragged.chunk_by_size(fragment_counts, _FRAGMENTS_PER_BATCH)] or [
            slice(0, 0)
        ]:
            runs = chunk.start + np.flatnonzero(fragment_counts[chunk])
            normal_runs = runs[~is_hot[runs]]
            hot_runs = runs[is_hot[runs]]
            hot_starts = ragged.concat_ranges(
                positions[hot_runs], string_counts[hot_runs]
            )
            table = self._distinct_fragments(
                block,
                texts,
                places=np.append(positions[normal_runs], hot_starts),
                strings=np.append(string_counts[normal_runs], np.ones_like(hot_starts)),
                keys=np.append(
                    keys[normal_runs],
                    texts.hash_slices(hot_starts, hot_starts + self.length),
                ),
            )
            tables.append(table)
        return pa.concat_tables(tables)

    def cut(self, block: Block, matches: pa.Table) -> Columns:
        """Remove the block's matched spans. In a flagged copy, every string is a duplicate."""
        texts = block.texts()
        sizes = texts.ends - texts.starts
        is_removable_copy = block.is_copy & (sizes >= self.length)
        starts, ends = ragged.merge_spans(
            np.concatenate(
                [ragged.flatten(matches["starts"]), texts.starts[is_removable_copy]]
            ),
            np.concatenate(
                [ragged.flatten(matches["ends"]), texts.ends[is_removable_copy]]
            ),
        )
        aligned_spans = ragged.merge_spans(
            _align_to_char_boundary(texts.data, starts, -1),
            _align_to_char_boundary(texts.data, ends, 1),
        )
        return {
            "text": block.null_where_no_text(texts.without(*aligned_spans)),
            "n_bytes": sizes,
            "spans": spans_by_text(texts.bounds, starts, ends),
            "kept": texts.without(starts, ends),
        }

    def _distinct_fragments(
        self,
        block: Block,
        texts: Texts,
        places: np.ndarray,
        strings: np.ndarray,
        keys: np.ndarray,
    ) -> pa.Table:
        """Return each distinct fragment with its positions under its smallest id in this batch.

        Occurrences under other ids are known duplicates, so their spans are shuffled without bytes.
        """
        ids = block.ids[ragged.find_list_indices(texts.bounds, places)]
        encoded = texts.slices(places, strings + self.length - 1).dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_min_id = ids == ragged.group_minimum(codes, ids)
        dup_starts, dup_ends = ragged.merge_spans(
            places[~is_min_id], (places + strings)[~is_min_id]
        )
        order = np.flatnonzero(is_min_id)[np.argsort(codes[is_min_id])]
        bounds = ragged.run_bounds(codes[order])
        first_idx = order[bounds[:-1]]
        num_partitions = self.blocks * _PARTS_PER_BLOCK
        bounds = np.append(bounds, len(order) + 1 + np.arange(len(dup_starts)))
        columns = {
            "part": np.append(
                hash_to_bucket(keys[first_idx], num_partitions),
                np.full_like(dup_starts, block.number),
            ),
            "doc_id": np.append(ids[first_idx], np.zeros_like(dup_starts)),
            "block": np.full(len(bounds) - 1, block.number),
            "places": ragged.to_lists(bounds, np.append(places[order], dup_starts)),
            "strings": np.append(strings[first_idx], dup_ends - dup_starts),
            "bytes": pa.concat_arrays(
                [encoded.dictionary, pa.nulls(len(dup_starts), pa.binary())]
            ),
        }
        return pa.table(columns)

    def _seeded_runs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, string count and seed hash of each run of strings sharing a seed."""
        seed_length = self.length // 2
        seeds = _find_minimizers(texts.octets, self.length - seed_length + 1)
        tail_starts = np.maximum(texts.starts, texts.ends - self.length + 1)
        seeds[ragged.span_mask(tail_starts, texts.bounds[1:], texts.size)] = -1
        bounds = ragged.run_bounds(seeds)
        seeds = seeds[bounds[:-1]].astype(np.int64)
        is_valid = seeds >= 0
        keys = texts.hash_slices(seeds[is_valid], seeds[is_valid] + seed_length)
        return bounds[:-1][is_valid], np.diff(bounds)[is_valid], keys


def _find_minimizers(octets: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the lowest 8-byte hash in each sliding window of size ``width``."""
    minimizers = np.full(len(octets), -1, np.int32)
    for start in range(0, len(octets) - width + 1, _STRIDE):
        ranks = (
            (octets[start : start + _STRIDE + width - 1] * GOLDEN_RATIO_64) >> 32 << 32
        )
        ranks |= np.arange(start, start + len(ranks), dtype=np.uint64)
        for exponent in range(math.ceil(math.log2(width))):
            step = min(1 << exponent, width - (1 << exponent))
            ranks = np.minimum(ranks[:-step], ranks[step:])
        minimizers[start : start + len(ranks)] = ranks.astype(np.uint32)
    return minimizers


def _align_to_char_boundary(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Move positions by ``step`` until they reach a UTF-8 character boundary."""
    for _ in range(3):
        positions = positions + step * (data[positions] & 0xC0 == 0x80)
    return positions


def _match_partitions(
    length: int, batch_strings: int, fragments: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each partition's batches against its own ``SuffixLevels`` and yield duplicate spans."""
    batches = _batch_fragments(fragments, batch_strings)
    span_buffer, buffer_size = [], 0
    for _, partition in groupby(batches, lambda batch: batch["part"][0].as_py()):
        levels = SuffixLevels(length)
        for batch in partition:
            span_buffer.append(_match_batch(levels, batch))
            buffer_size += span_buffer[-1].shape[1] + 1
            if buffer_size >= _SPANS_PER_OUTPUT_BATCH:
                yield _group_spans_by_block(span_buffer)
                span_buffer, buffer_size = [], 0
    if span_buffer:
        yield _group_spans_by_block(span_buffer)


def _batch_fragments(
    fragments: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragments in batches of about ``size`` strings, each from a single partition."""
    for batch in fragments:
        string_counts = batch["strings"].to_numpy() * np.diff(
            ragged.list_bounds(batch["places"])
        )
        for start, end in pairwise(ragged.run_bounds(batch["part"].to_numpy())):
            yield from (
                batch[start:end][chunk]
                for chunk in ragged.chunk_by_size(string_counts[start:end], size)
            )


def _match_batch(levels: SuffixLevels, batch: pa.RecordBatch) -> np.ndarray:
    """Add a batch to ``levels`` and return its duplicate spans.

    Span starts and ends are each packed as ``block << 32 | position``.
    """
    texts = Texts.of(pa.chunked_array([batch["bytes"]]))
    string_counts = batch["strings"].to_numpy()
    is_duplicate = np.repeat(
        pc.is_null(batch["bytes"]).to_numpy(zero_copy_only=False), string_counts
    )
    positions = ragged.concat_ranges(texts.starts, string_counts)[~is_duplicate]
    ids = np.repeat(batch["doc_id"].to_numpy(), string_counts)[~is_duplicate]
    is_duplicate[~is_duplicate] = levels.add(texts.data, positions, ids)

    rows = ragged.owners(ragged.list_bounds(batch["places"]))
    blocks = batch["block"].to_numpy().astype(np.int64)[rows]
    global_starts = ragged.concat_ranges(
        blocks << 32 | ragged.flatten(batch["places"]), string_counts[rows]
    )
    dup_starts = global_starts[
        is_duplicate[
            ragged.concat_ranges(
                ragged.lengths_to_bounds(string_counts)[rows], string_counts[rows]
            )
        ]
    ]
    return np.stack(ragged.merge_spans(dup_starts, dup_starts + levels.depth))


def _group_spans_by_block(spans: list[np.ndarray]) -> pa.RecordBatch:
    """Merge the spans from multiple batches into one row per block."""
    starts, ends = ragged.merge_spans(*np.hstack(spans))
    bounds = ragged.run_bounds(starts >> 32)
    return pa.record_batch(
        {
            "block": (starts[bounds[:-1]] >> 32).astype(np.int32),
            "starts": ragged.to_lists(bounds, starts.astype(np.int32)),
            "ends": ragged.to_lists(bounds, ends.astype(np.int32)),
        }
    )
