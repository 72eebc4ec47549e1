"""Byte-level BPE encoding and decoding of text columns, with no shuffle.

Texts are pre-tokenized into words, and each batch's distinct words are encoded by ``WordEncoder``:
greedy longest match proposes tokens, vectorised checks verify every adjacent pair, and only the
words that fail fall back to exact BPE merging.
"""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.functions.columns import ColumnOrName, as_column
from riskloom.llm import ragged
from riskloom.llm.bpe_merges import BYTES, Merges, WordEncoder
from riskloom.llm.texts import text_chunks
from riskloom.session import broadcast_object

DEFAULT_FILE = "byte_bpe_50k.json"

# The pre-tokenization regex used by byte-level tokenizers.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The tokenizers library treats them as punctuation.
_NEWER_UNICODE_CHARS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class BpeTokenizer:
    """Column functions for one vocabulary, which is broadcast once.

    Null and empty texts encode to no tokens, and null ids decode to an empty string. Rows are
    processed independently, so duplicate rows, extra columns and empty DataFrames need no special
    handling. Texts and words are never truncated.
    """

    vocabulary: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "BpeTokenizer":
        """Load a ``tokenizer.json`` file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        with open(path, encoding="utf-8") as file:
            return cls(broadcast_object(spark, Vocabulary(json.load(file))))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids. Special tokens in the text are recognised; none are added."""
        vocabulary = self.vocabulary

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return vocabulary.value.encode(batches)

        return arrow_udf(encode, "array<int>")(as_column(text).cast("string"))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        vocabulary = self.vocabulary

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in ragged.chunk_by_size(
                    np.diff(ragged.list_bounds(batch)), _CHUNK_BYTES // 4
                ):
                    yield vocabulary.value.decode(batch[chunk])

        return arrow_udf(decode, "string")(as_column(ids))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids``, the ``decoded`` text
        and ``ids_sha256``, the digest of the ids as little-endian 32-bit integers."""
        vocabulary = self.vocabulary

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in vocabulary.value.encode(batches):
                flat_ids = ragged.flatten(ids).astype("<u4")
                bounds = pairwise(ragged.list_bounds(ids))
                digests = pa.array(
                    [hashlib.sha256(flat_ids[a:b]).hexdigest() for a, b in bounds]
                )
                fields = [ids, digests, vocabulary.value.decode(ids)]
                yield pa.StructArray.from_arrays(
                    fields, ["token_ids", "ids_sha256", "decoded"]
                )

        schema = "token_ids array<int>, ids_sha256 string, decoded string"
        return arrow_udf(round_trip, schema)(as_column(text).cast("string"))


class Vocabulary:
    """A parsed tokenizer config that encodes and decodes Arrow arrays."""

    def __init__(self, description: dict):
        _validate_byte_level_config(description)
        model = description["model"]
        alphabet = _byte_alphabet()
        tokens, pairs = dict(alphabet), []
        for rule in model["merges"]:
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            if left not in tokens or right not in tokens or left + right in tokens:
                raise ValueError(
                    f"the merge {rule!r} does not make a new token of older ones"
                )
            tokens[left + right] = BYTES + len(pairs)
            pairs.append((tokens[left], tokens[right]))
        self.merges = Merges(pairs)
        self.ids = np.array(
            [model["vocab"][t] for t in sorted(tokens, key=tokens.get)], np.int32
        )
        self.special = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }

        id_to_bytes = {
            i: bytes(alphabet.get(c, 0) for c in t) for t, i in model["vocab"].items()
        }
        id_to_bytes |= {i: content.encode() for content, i in self.special.items()}
        # All unknown ids map to the extra empty entry at the end.
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, one chunk at a time."""
        # Workers are reused, and Python cannot use memory that Arrow retained from earlier tasks.
        pa.default_memory_pool().release_unused()
        encoder = WordEncoder(self.merges)
        special_texts = pa.array(self.special.keys(), pa.string())
        special_ids = np.array(list(self.special.values()), np.int32)
        for texts in text_chunks(batches, _CHUNK_BYTES):
            text_bounds, words = self._split(texts)
            tokens, starts, counts = encoder.encode(words.dictionary)
            special_index = (
                pc.index_in(words.dictionary, special_texts).fill_null(-1).to_numpy()
            )
            starts = np.where(special_index < 0, starts, len(tokens) + special_index)[
                words.indices
            ]
            counts = np.where(special_index < 0, counts, 1)[words.indices]
            ids = np.append(self.ids[tokens], special_ids)[
                ragged.concat_ranges(starts, counts)
            ]
            yield ragged.to_lists(ragged.lengths_to_bounds(counts)[text_bounds], ids)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        token_bytes = self.spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(
            ragged.to_lists(ragged.list_bounds(id_lists), token_bytes), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Return per-text offsets and dictionary-encoded words. Each special token is one word."""
        pre_tokenize = _get_pre_tokenizer(texts)
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        split_special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        words, bounds = [], [0]
        for text in texts.to_pylist():
            for i, segment in enumerate(split_special(text)):
                words += [segment] if i % 2 else pre_tokenize(segment)
            bounds.append(len(words))
        return np.array(bounds), pa.array(words, pa.string()).dictionary_encode()


def _get_pre_tokenizer(texts: pa.Array) -> Callable[[str], list[str]]:
    """Return a function that splits text using ``WORD_PATTERN``.

    If any ``_NEWER_UNICODE_CHARS`` occur, use a slower variant that treats them as punctuation.
    """
    if not pc.any(pc.match_substring_regex(texts, _NEWER_UNICODE_CHARS)).as_py():
        return regex.compile(WORD_PATTERN).findall
    pattern = regex.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--{_NEWER_UNICODE_CHARS}]",
        WORD_PATTERN,
    )
    return regex.compile(pattern, regex.VERSION1).findall


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes: printable Latin-1 maps to itself, other bytes use U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(BYTES)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(BYTES + i): b for i, b in enumerate(unprintable)
    }


def _validate_byte_level_config(description: dict) -> None:
    """Raise ``ValueError`` if the config has unsupported options that would change token ids."""
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(o) for token in description["added_tokens"] for o in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
