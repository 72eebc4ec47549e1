"""Deduplication of word windows using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period. Anchors are the sequences of
``window - period + 1`` words that start at those residues. Two equal windows therefore contain an
equal anchor at the same offset, regardless of their positions in their documents.

1. Hash and count only the anchors across the corpus: 4 of every 13 positions for a 20-word window.
2. Expand each duplicate anchor to its surrounding windows, and group equal windows in a shuffle.
3. Remove all but the first occurrence of each window from the documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm import ragged
from riskloom.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Columns, KeyCounts
from riskloom.llm.documents import SPANS, total_span_length, restore_passthrough_columns
from riskloom.llm.key_exchange import (
    MESSAGE_SCHEMA,
    Answers,
    KeyExchange,
    MergedKeys,
    union_by_topic,
    filter_by_topic,
)
from riskloom.llm.texts import Words, hash_windows, spans_by_text

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Shorter anchors would produce too many false-positive matches.
_MIN_ANCHOR_LENGTH = 8


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    Words are split on ASCII whitespace and must match exactly. Occurrences are ordered by
    ``doc_id``, then by word position. Duplicates are detected on the original input. Windows are
    compared by two 64-bit hashes, with a collision rate below one in 10^13.

    Returns every input row, with the duplicate words and their trailing whitespace removed from
    ``text``. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word positions),
    replacing any input columns with those names.

    A null text stays null and has no words. A null ``doc_id`` sorts last. Duplicate rows tie in the
    ordering, so each gets the same result. Texts of any length are processed in full, and empty
    input gives empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = BlockedCorpus.of(docs, block_bytes, flag_copies=True)
    period = max(
        p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= _MIN_ANCHOR_LENGTH
    )
    search = _DuplicateSearch(
        window, period, KeyExchange(corpus.blocks, _first_occurrences)
    )

    anchor_counts = corpus.count_keys(search.anchor_keys)
    first_seen = search.exchange.answers(
        corpus.revisit(anchor_counts, search.ask, MESSAGE_SCHEMA)
    )
    messages = union_by_topic(anchor_counts, first_seen)
    deduped_df = corpus.annotate(
        messages, search.cut, f"text string, n_words long, spans {SPANS}"
    )
    output_columns = {
        "doc_id": "doc_id",
        "text": "text",
        "n_words": "n_words",
        "n_removed": total_span_length("spans"),
        "removed_spans": "spans",
    }
    return restore_passthrough_columns(deduped_df, docs, output_columns)


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three deduplication passes over a block. Positions are word indices within the block."""

    window: int
    period: int
    exchange: KeyExchange

    def anchor_keys(self, block: Block) -> np.ndarray:
        """Return the hashes of the block's anchors."""
        texts = block.originals()
        words = texts.words()
        return self._anchors(words, texts.hash_slices(words.starts, words.ends))[1]

    def ask(self, block: Block, anchor_counts: pa.Table) -> pa.Table:
        """Emit each distinct candidate window with its first occurrence in this block."""
        windows = self._extend(block, anchor_counts)[2]
        return self.exchange.send(block.number, windows.keys, windows.values)

    def cut(self, block: Block, messages: pa.Table) -> Columns:
        """Remove the block's duplicate windows. In a flagged copy, every window is a duplicate."""
        positions, occurrences, windows = self._extend(
            block, filter_by_topic(messages, 0)
        )
        first_seen = Answers.of(filter_by_topic(messages, 1), len(occurrences)).values
        duplicate_positions = positions[
            (occurrences != first_seen[:, windows.groups]).any(axis=0)
        ]

        texts = block.texts()
        words = texts.words()
        word_counts = np.diff(words.bounds)
        copy_rows = np.flatnonzero(block.is_copy & (word_counts >= self.window))
        positions = np.append(duplicate_positions, words.bounds[copy_rows])
        lengths = np.append(
            np.full(len(positions) - len(copy_rows), self.window),
            word_counts[copy_rows],
        )
        # Pad each text by one position so that spans of adjacent texts are not merged.
        padded_bounds = words.bounds + np.arange(len(words.bounds))
        padded_positions = positions + ragged.find_list_indices(words.bounds, positions)
        starts, ends = ragged.merge_spans(padded_positions, padded_positions + lengths)
        rows = ragged.find_list_indices(padded_bounds, starts)
        next_word_starts = np.append(words.starts, texts.size)[ends - rows]
        deduped = texts.without(
            words.starts[starts - rows], np.minimum(next_word_starts, texts.ends[rows])
        )
        return {
            "text": block.null_where_no_text(deduped),
            "n_words": word_counts,
            "spans": spans_by_text(padded_bounds, starts, ends),
        }

    def _extend(
        self, block: Block, counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, MergedKeys]:
        """Expand duplicate anchors to candidate windows.

        Returns their positions, their (document id, start) pairs and the distinct windows.
        """
        texts = block.originals()
        counter = KeyCounts(self.exchange.blocks)
        words = texts.words()
        hashes = texts.hash_slices(words.starts, words.ends)
        anchors, anchor_keys = self._anchors(words, hashes)
        anchors = anchors[counter.read(counts, anchor_keys) > 1]

        rows = ragged.find_list_indices(words.bounds, anchors)
        starts, ends = ragged.merge_spans(
            np.maximum(anchors - self.period + 1, words.bounds[rows]),
            np.minimum(anchors, words.bounds[rows + 1] - self.window) + 1,
        )
        positions = ragged.concat_ranges(starts, ends - starts)
        rows = ragged.find_list_indices(words.bounds, positions)
        occurrences = np.stack([block.ids[rows], positions - words.bounds[rows]])
        second_hashes = texts.hash_slices(words.starts, words.ends, seed=1)
        keys = np.stack(
            [hash_windows(h, positions, self.window) for h in (second_hashes, hashes)]
        )
        keys[0] = keys[0] >> 32 << 32
        return positions, occurrences, self.exchange.merge(keys, occurrences)

    def _anchors(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor positions and hashes for all texts with at least ``window`` words."""
        anchor_length = self.window - self.period + 1
        cover = np.array(DIFFERENCE_COVERS[self.period])
        word_counts = np.diff(words.bounds)
        position_counts = np.where(
            word_counts >= self.window, word_counts - anchor_length + 1, 0
        )
        periods, remainders = np.divmod(position_counts, self.period)
        anchors_per_text = periods * len(cover) + np.searchsorted(cover, remainders)
        periods, cover_idx = np.divmod(
            ragged.concat_ranges(0, anchors_per_text), len(cover)
        )
        positions = (
            np.repeat(words.bounds[:-1], anchors_per_text)
            + periods * self.period
            + cover[cover_idx]
        )
        return positions, hash_windows(hashes, positions, anchor_length)


def _first_occurrences(occurrences: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Return the minimum (id, start) pair per group. ``firsts`` holds each group's start index."""
    ids, starts = occurrences
    min_ids = np.minimum.reduceat(ids, firsts)
    is_later_doc = ids > np.repeat(min_ids, np.diff(firsts, append=len(ids)))
    starts = np.where(is_later_doc, np.iinfo(starts.dtype).max, starts)
    return np.stack([min_ids, np.minimum.reduceat(starts, firsts)])
