"""Weighted automaton for the subset of an n-gram model reachable from one block of texts.

Each state is a context of up to ``order - 1`` tokens. It has an arc for every token that followed
it in training, and a *failure arc* to the context without its oldest token. The failure arc is
taken for any other token and carries the backoff weight (Allauzen, Mohri and Roark, 2003).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm import ragged
from riskloom.llm.texts import GOLDEN_RATIO_64, mix64

# End-of-text token. In a context, it marks the start of the next text.
END = 0

_ROOT = 0
# Tokens per segment. Traversal is vectorized across segments.
_SEGMENT_LENGTH = 128


@dataclass(frozen=True)
class Grams:
    """A block's distinct n-grams of one order, with ids assigned lazily in ascending hash order.

    ``tokens`` holds the block's tokens with ``END`` prepended, and ``trained`` is the training
    mask. ``ends`` holds the n-gram end positions, and ``hash_at`` the hashes by end position.
    """

    length: int
    tokens: np.ndarray
    trained: np.ndarray
    ends: np.ndarray
    hash_at: np.ndarray
    shorter: "Grams | None" = None

    @property
    def hashes(self) -> np.ndarray:
        """The hash of each n-gram."""
        return self._ranked[0]

    @cached_property
    def counts(self) -> np.ndarray:
        """The count of each n-gram in the block's training texts."""
        return np.bincount(
            self._ranked[1][self.trained[self.ends]], minlength=len(self.hashes)
        )

    @cached_property
    def prefixes(self) -> np.ndarray:
        """The id in ``shorter`` of each n-gram's prefix (all but the last token)."""
        return self._of_each(self._shorter_at, back=1)

    @cached_property
    def suffixes(self) -> np.ndarray:
        """The id in ``shorter`` of each n-gram's suffix (all but the first token)."""
        return self._of_each(self._shorter_at)

    @property
    def last_tokens(self) -> np.ndarray:
        """The last token of each n-gram."""
        return self._of_each(self.tokens)

    @property
    def opens_text(self) -> np.ndarray:
        """Whether each n-gram's context begins with the start-of-text marker."""
        return self._of_each(self.tokens == END, back=self.length - 1) & (
            self.length > 1
        )

    @cached_property
    def _ranked(self) -> tuple[np.ndarray, np.ndarray]:
        if self.shorter:
            return ragged.rank_hashes(self.hash_at[self.ends])
        vocab_hashes = np.zeros(self.tokens.max() + 1, np.uint64)
        vocab_hashes[self.tokens] = self.hash_at
        return vocab_hashes, self.tokens[1:]

    @cached_property
    def _shorter_at(self) -> np.ndarray:
        ngram_ids = np.zeros_like(self.tokens)
        if self.shorter:
            ngram_ids[self.shorter.ends] = self.shorter._ranked[1]
        return ngram_ids

    def _of_each(self, values_by_position: np.ndarray, back: int = 0) -> np.ndarray:
        """Gather the value ``back`` positions before each distinct n-gram's end.

        The value must be the same for all occurrences of an n-gram.
        """
        values = np.empty(len(self.hashes), values_by_position.dtype)
        values[self._ranked[1]] = values_by_position[self.ends - back]
        return values


def build_ngrams(
    vocab_hashes: np.ndarray, tokens: np.ndarray, train_mask: np.ndarray, order: int
) -> list[Grams]:
    """Build the n-grams of each order up to ``order``, without crossing text boundaries.

    ``tokens`` indexes into the sorted ``vocab_hashes``, and ``train_mask`` marks training tokens.
    """
    tokens = np.append(END, tokens).astype(np.int32)
    train_mask = np.append(False, train_mask)
    token_hashes = vocab_hashes.take(tokens)
    ends = np.arange(1, len(tokens))
    ngrams_by_order = [Grams(1, tokens, train_mask, ends, token_hashes)]
    for length in range(2, order + 1):
        ngram_hashes = mix64(
            np.roll(ngrams_by_order[-1].hash_at, 1) * GOLDEN_RATIO_64 + token_hashes
        )
        ngrams_by_order.append(
            Grams(length, tokens, train_mask, ends, ngram_hashes, ngrams_by_order[-1])
        )
        ends = ends[tokens[ends - length + 1] != END]
    return ngrams_by_order


@dataclass(frozen=True)
class NgramCorpusStats:
    """Corpus-wide statistics for a block's n-grams of one order.

    ``weights`` holds their Kneser-Ney counts. For each (n-1)-gram context, ``followers`` and
    ``masses`` hold the number and total weight of all n-grams that extend it.
    """

    weights: np.ndarray
    followers: np.ndarray
    masses: np.ndarray
    discount: float


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton with arcs keyed by ``state * alphabet + token`` and one failure arc per state.

    Weights are in log10 space. The root is the empty context, and its failure arc is a self-loop
    that consumes an unknown token.
    """

    order: int
    alphabet: int
    arc_keys: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def smoothed(
        cls,
        ngrams_by_order: Sequence[Grams],
        corpus_stats: Sequence[NgramCorpusStats],
        vocab_size: int,
    ) -> "BackoffAutomaton":
        """Build the automaton with interpolated Kneser-Ney smoothing.

        The base distribution is uniform over ``vocab_size`` known tokens plus one unknown token.
        """
        alphabet_size = len(ngrams_by_order[0].hashes)
        state_offsets = np.cumsum(
            [_ROOT, 1, *(len(ngrams.hashes) for ngrams in ngrams_by_order)]
        )
        start_state = state_offsets[1] + END if len(ngrams_by_order) > 1 else _ROOT
        probs = np.array([1 / (vocab_size + 1)])
        backoff_states = np.array([_ROOT])
        arcs, failure_arcs = [], []
        for context_len, (ngrams, stats) in enumerate(
            zip(ngrams_by_order, corpus_stats, strict=True)
        ):
            context_totals = np.maximum(stats.masses, 1)
            backoff_weights = np.where(
                stats.masses > 0, stats.discount * stats.followers / context_totals, 1.0
            )
            failure_arcs.append(
                (
                    backoff_states,
                    np.log10(
                        backoff_weights if context_len else backoff_weights * probs
                    ),
                )
            )
            discounted_probs = (
                np.maximum(stats.weights - stats.discount, 0)
                / context_totals[ngrams.prefixes]
            )
            probs = (
                discounted_probs
                + backoff_weights[ngrams.prefixes] * probs[ngrams.suffixes]
            )
            backoff_states = state_offsets[context_len] + ngrams.suffixes

            seen_ids = np.flatnonzero(stats.weights)
            tokens = ngrams.last_tokens[seen_ids]
            keys = (
                state_offsets[context_len] + ngrams.prefixes[seen_ids]
            ) * alphabet_size + tokens
            targets = (
                backoff_states[seen_ids]
                if ngrams is ngrams_by_order[-1]
                else state_offsets[context_len + 1] + seen_ids
            )
            arcs.append(
                (
                    keys,
                    np.where(tokens == END, start_state, targets),
                    np.log10(probs[seen_ids]),
                )
            )
        # Sentinel arc, never taken, so that failed lookups (index -1) have an entry to point at.
        arcs.append(([-1], [_ROOT], [0.0]))
        keys, *columns = map(np.concatenate, (*zip(*arcs), *zip(*failure_arcs)))
        return cls(len(ngrams_by_order), alphabet_size, pd.Index(keys), *columns)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token and return the next states and path weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            arc_ids = self.arc_keys.get_indexer(
                current_states * self.alphabet + tokens[pending]
            )
            found = arc_ids >= 0
            weights[pending] += np.where(
                found, self.arc_weights[arc_ids], self.failure_weights[current_states]
            )
            states[pending] = np.where(
                found, self.arc_targets[arc_ids], self.failure_targets[current_states]
            )
            pending = pending[~found & (current_states != _ROOT)]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a sequence of concatenated texts.

        Tokens are scored in one left-to-right pass, vectorized across segments. A state depends
        only on the last ``order - 1`` tokens, so overlapping the segments by that many tokens
        starts each one in exactly the state where the previous one ends.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _SEGMENT_LENGTH), constant_values=END
        )
        segments = sliding_window_view(padded, overlap + _SEGMENT_LENGTH)[
            ::_SEGMENT_LENGTH
        ]
        states = np.full(len(segments), _ROOT)
        weights = np.empty(segments.shape)
        for position in range(overlap + _SEGMENT_LENGTH):
            states, weights[:, position] = self.step(states, segments[:, position])
        return weights[:, overlap:].ravel()[: len(tokens)]
