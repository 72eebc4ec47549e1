"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Neither produces a token that spans the end of a word and the following space, so texts are split
there and each distinct word in a batch is encoded only once. Each worker also caches the words from
its first batches, which include the most common ones, to avoid re-encoding them.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import ragged
from riskloom.llm.bpe import Vocabulary

# SentencePiece's space marker.
_PIECE_SPACE = "▁"
# A byte that could end a whitespace character is never treated as the end of a word.
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_WORDS_PER_CALL = 256


class Tokens(NamedTuple):
    """Flattened tokens of a sequence of words: token ``ids``, per-word offsets (``bounds``) and
    per-token byte offsets (``edges``)."""

    ids: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts: word indices, per-text offsets and each distinct word's tokens."""

    words: np.ndarray
    bounds: np.ndarray
    a: Tokens
    b: Tokens


@dataclass(frozen=True)
class TokenizerPair:
    """Holds the contents of a ``tokenizer.json`` file and a SentencePiece model file.

    Each worker caches up to ``remembered_bytes`` of words and their token ids. The cache size does
    not affect the results.
    """

    a_json: str
    b_model: bytes
    remembered_bytes: int = 32 << 20

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode each text with a leading space, treating special token strings as plain text.

        A text has no words if it is null or empty, or if either tokenizer's output does not decode
        to exactly the original bytes.
        """
        words, bounds = _pre_tokenize(texts)
        distinct_words = words.dictionary
        word_indices = words.indices.to_numpy()
        _, a_ids, b_ids = self._looked_up(distinct_words).flatten()
        sides = [(a_ids, self._a_bytes), (b_ids, self._b_bytes)]
        is_valid_word = np.logical_and(
            *(_decodes_to_words(*side, distinct_words) for side in sides)
        )

        is_valid_text = (
            np.diff(ragged.lengths_to_bounds(~is_valid_word[word_indices])[bounds]) == 0
        )
        valid_word_indices = word_indices[np.repeat(is_valid_text, np.diff(bounds))]
        tokens = (_build_tokens(*side, is_valid_word) for side in sides)
        return EncodedTexts(
            valid_word_indices,
            ragged.lengths_to_bounds(np.diff(bounds) * is_valid_text),
            *tokens,
        )

    def _looked_up(self, words: pa.BinaryArray) -> pa.StructArray:
        """Look up the ``_entries`` of distinct words, encoding misses and caching them if they fit."""
        cached_entries = self._memory.entries
        cache_indices = pc.index_in(words, cached_entries.field("word"))
        is_miss = cache_indices.is_null()
        new_entries = self._entries(words.filter(is_miss))
        entries = pa.concat_arrays([cached_entries, new_entries])
        if entries.nbytes <= self.remembered_bytes:
            self._memory.entries = entries
        new_indices = pa.array(
            np.arange(len(entries) - len(new_entries), len(entries)), cache_indices.type
        )
        return entries.take(pc.replace_with_mask(cache_indices, is_miss, new_indices))

    def _entries(self, words: pa.BinaryArray) -> pa.StructArray:
        """Return each word with its token ids from A and B."""
        strings = [word.decode(errors="replace") for word in words.to_pylist()]
        columns = words, self._encode_a(strings), self._encode_b(strings)
        return pa.StructArray.from_arrays(columns, ["word", "a_ids", "b_ids"])

    def _encode_a(self, words: list[str]) -> pa.ListArray:
        ids, counts = [], [np.zeros(0, np.int64)]
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._a.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        return ragged.to_lists(
            ragged.lengths_to_bounds(np.concatenate(counts)), np.array(ids, np.int32)
        )

    def _encode_b(self, words: list[str]) -> pa.ListArray:
        # Strip the leading space because SentencePiece adds its own.
        encoded = self._b.encode([word[1:] for word in words], num_threads=1)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ragged.to_lists(ragged.lengths_to_bounds([*map(len, encoded)]), ids)

    @cached_property
    def _memory(self) -> SimpleNamespace:
        return SimpleNamespace(entries=self._entries(pa.array([], pa.binary())))

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.a_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def _a_bytes(self) -> pa.BinaryArray:
        return Vocabulary(json.loads(self.a_json)).spellings

    @cached_property
    def _b_bytes(self) -> pa.BinaryArray:
        token_bytes = []
        for token_id in range(len(self._b)):
            piece = self._b.id_to_piece(token_id).replace(_PIECE_SPACE, " ")
            if re.search(r"\S ", piece):
                raise ValueError(
                    f"the piece {piece!r} spans two words, which is not supported"
                )
            is_byte = self._b.is_byte(token_id)
            token_bytes.append(bytes.fromhex(piece[3:5]) if is_byte else piece.encode())
        return pa.array(token_bytes)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each non-empty text with a space and split it before each space that follows a word.

    Returns the words and per-text offsets. A text's final trailing space stays attached to its
    word, since SentencePiece cannot encode it on its own.
    """
    raw = texts.cast(pa.binary()).fill_null(b"")
    prefixed = pc.if_else(
        pc.equal(raw, b""), raw, pc.binary_join_element_wise(b" ", raw, b"")
    )
    text_offsets = ragged.lengths_to_bounds(pc.binary_length(prefixed).to_numpy())
    data = np.frombuffer(b"".join(prefixed.to_pylist()), np.uint8)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & ~_MAY_END_WHITE_SPACE[data[:-1]]
    is_word_start[text_offsets - 1] = False
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return ragged.to_binary(
        data, np.diff(word_offsets)
    ).dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _decodes_to_words(
    ids: pa.ListArray, token_bytes: pa.BinaryArray, words: pa.BinaryArray
) -> np.ndarray:
    pieces = pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values))
    return pc.equal(pc.binary_join(pieces, b""), words).to_numpy(zero_copy_only=False)


def _build_tokens(
    ids: pa.ListArray, token_bytes: pa.BinaryArray, word_mask: np.ndarray
) -> Tokens:
    """Build ``Tokens`` for the words selected by ``word_mask``. Other words get no tokens."""
    counts = np.diff(ids.offsets)
    token_ids = ids.values.to_numpy()[np.repeat(word_mask, counts)]
    byte_lengths = pc.binary_length(token_bytes).to_numpy()[token_ids]
    return Tokens(
        token_ids,
        ragged.lengths_to_bounds(counts * word_mask),
        ragged.lengths_to_bounds(byte_lengths),
    )
