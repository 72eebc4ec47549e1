"""Speculative application of byte-level BPE merge rules to batches of words.

Internal token ids follow merge order: a byte's id is its value, and the merge of rank ``r``
produces ``256 + r``. A token sequence is a valid BPE encoding if and only if every adjacent pair is
compatible, meaning that encoding the pair's bytes on their own yields the same two tokens
(Berglund and van der Merwe, 2023).
"""

import heapq
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.llm import ragged
from riskloom.llm.texts import Texts

BYTES = 256
_REMEMBERED_WORDS = 1 << 17
_LONGEST_REMEMBERED = 48


class Merges:
    """Merge rules, each a pair of earlier tokens, with lookup tables for speculative encoding."""

    def __init__(self, pairs: Sequence[tuple[int, int]]):
        self.made_from = {pair: token for token, pair in enumerate(pairs, BYTES)}
        self.left, self.right = np.array(
            [(-1, -1)] * BYTES + list(pairs), np.int64
        ).T.copy()
        self.ranks = pd.Index(self.left[BYTES:] << 32 | self.right[BYTES:])
        self.spellings = [bytes([byte]) for byte in range(BYTES)]
        for left, right in pairs:
            self.spellings.append(self.spellings[left] + self.spellings[right])
        self.lengths = np.array([len(token_bytes) for token_bytes in self.spellings])
        self.trie_edges, self.trie_tokens = self._trie()

    def propose(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match, returning per-word offsets and a flat token array."""
        longest_match = words.data[: words.size].astype(np.int64)
        ends = np.repeat(words.ends, np.diff(words.bounds))
        starts = np.arange(words.size)
        cursors, nodes = starts + 1, longest_match + 1
        while len(starts):
            nodes = self.trie_edges.get_indexer(nodes << 8 | words.data[cursors]) + 1
            active = np.flatnonzero((nodes > 0) & (cursors < ends[starts]))
            starts = starts[active]
            cursors = cursors[active] + 1
            nodes = nodes[active]
            tokens = self.trie_tokens[nodes]
            longest_match[starts[tokens >= 0]] = tokens[tokens >= 0]

        is_token_start = np.zeros(words.size, bool)
        positions = words.starts
        while len(positions := positions[positions < ends[positions]]):
            is_token_start[positions] = True
            positions = positions + self.lengths[longest_match[positions]]
        return (
            ragged.lengths_to_bounds(is_token_start)[words.bounds],
            longest_match[is_token_start],
        )

    def compatible(self, left: np.ndarray, right: np.ndarray, limit=None) -> np.ndarray:
        """Check that no merge with a token id below ``limit`` would cross each pair's boundary.

        Merges on both sides of the boundary are undone in reverse rank order. At each step, the two
        boundary tokens must have no merge that takes priority over the one just undone.
        """
        result = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        limit = len(self.left) if limit is None else limit
        while len(pair_indices):
            ranks = self.ranks.get_indexer(left << 32 | right)
            crosses_boundary = (ranks >= 0) & (ranks + BYTES < limit)
            result[pair_indices[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= BYTES)
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            # Merges of equal rank apply left to right, so undo the right one first.
            undo_left = left > right
            limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
        return result

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Run exact BPE on one word in ``O(n log n)``, merging by lowest rank, then leftmost."""
        get_merge, tombstone = self.made_from.get, -1
        tokens = [*word, tombstone]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = [
            (t, i)
            for i, pair in enumerate(zip(word, word[1:]))
            if (t := get_merge(pair))
        ]
        heapq.heapify(heap)
        while heap:
            token, i = heapq.heappop(heap)
            j = next_pos[i]
            if get_merge((tokens[i], tokens[j])) == token:
                tokens[i], tokens[j] = token, tombstone
                next_pos[i] = next_pos[j]
                prev_pos[next_pos[i]] = i
                if merged := get_merge((tokens[prev_pos[i]], token)):
                    heapq.heappush(heap, (merged, prev_pos[i]))
                if merged := get_merge((token, tokens[next_pos[i]])):
                    heapq.heappush(heap, (merged, i))
        return tuple([token for token in tokens if token != tombstone])

    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that BPE can output.

        Returns the (node, byte) edges and each node's token, or -1 if it has none. Node 0 is the
        root, and edge ``e`` leads to node ``e + 1``.
        """
        merged = np.arange(BYTES, len(self.left))
        valid = [
            *[True] * BYTES,
            *self.compatible(self.left[merged], self.right[merged], merged),
        ]
        for (left, right), token in self.made_from.items():
            valid[token] = valid[token] and valid[left] and valid[right]
        edges, terminals = {}, {}
        for token in np.flatnonzero(valid).tolist():
            node = 0
            for byte in self.spellings[token]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminals[node] = token
        return pd.Index(list(edges)), np.array(
            [terminals.get(n, -1) for n in range(len(edges) + 1)]
        )


class WordEncoder:
    """Speculative encoder that falls back to exact BPE, with an LRU cache for short fallback words."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.merge = lru_cache(_REMEMBERED_WORDS)(merges.merge)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat token buffer, plus each word's start offset and token count."""
        bounds, tokens = self.merges.propose(Texts.of(pa.chunked_array([words])))
        word_indices = ragged.owners(bounds)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_compatible = self.merges.compatible(
            tokens[pair_starts], tokens[pair_starts + 1]
        )
        failed = np.flatnonzero(np.bincount(word_indices[pair_starts[~is_compatible]]))

        merged = [
            (
                self.merge(word)
                if len(word) <= _LONGEST_REMEMBERED
                else self.merges.merge(word)
            )
            for word in words.take(failed)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        ]
        starts = bounds[:-1].copy()
        counts = np.diff(bounds)
        counts[failed] = np.fromiter(map(len, merged), np.int64)
        starts[failed] = len(tokens) + ragged.lengths_to_bounds(counts[failed])[:-1]
        return (
            np.append(tokens, np.fromiter(chain.from_iterable(merged), np.int64)),
            starts,
            counts,
        )
