"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Each text is split at two unit boundaries, and the middle is moved after the prefix and suffix.
Batches are vectorized with Arrow compute functions: texts are split into lists of units, which are
flattened, indexed, filtered by part, regrouped into lists and joined. No shuffle is needed, and all
random draws are derived from a hash of the document id, so task retries produce the same rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    substring_index,
    when,
)

from riskloom.functions.columns import ColumnOrName, as_column
from riskloom.llm import ragged
from riskloom.llm.documents import pack_passthrough_columns, restore_passthrough_columns
from riskloom.llm.texts import ROW_OVERHEAD

# Indivisible text units, as regexes over UTF-8 bytes. A word includes its leading whitespace.
UNITS = {
    "word": rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": rb"[^\n]*\n|[^\n]+",
    "character": rb"[^\x80-\xBF][\x80-\xBF]*",
}

# Safe as a delimiter because this byte never occurs in valid UTF-8.
_UNIT_END = b"\xff"
_CHUNK_BYTES = 1 << 20
_RESULT_SCHEMA = (
    "text string, form string, n_units long, prefix_chars long, middle_chars long"
)


@dataclass(frozen=True)
class FillInMiddle:
    """A configurable fill-in-the-middle transformation.

    ``percent`` of documents are transformed and the rest stay ``plain``. Of those transformed,
    ``spm_percent`` use the ``spm`` (suffix, prefix, middle) format and the others use ``psm``.
    Each part is preceded by its marker.
    """

    percent: int = 50
    spm_percent: int = 80
    unit: str = "word"
    seed: int = 42
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(
                f"unknown unit {self.unit}; choose from {', '.join(UNITS)}"
            )
        nested = any(inner in outer for inner, outer in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if nested or any(
            a.endswith(b[:size]) for a, b in pairs for size in range(1, len(b))
        ):
            raise ValueError(
                "markers must not overlap, or a text could not be restored"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle markers."""
        return self.prefix_marker, self.suffix_marker, self.middle_marker

    def transform(self, docs: DataFrame) -> DataFrame:
        """Rewrite each row's ``text`` in a sampled format, and add ``form`` and ``n_units``.

        Both split points are sampled uniformly from all unit boundaries, so any part can be empty.
        The added ``prefix_chars`` and ``middle_chars`` count code points and are null for plain
        rows. Added columns replace input columns of the same name.

        Texts that are null, empty or contain a marker stay plain; null stays null and has no units.
        A null ``doc_id`` is hashed as the empty string. Rows with the same id get the same random
        draws, so duplicate rows produce identical output. Texts are never truncated and need about
        ten times their size in memory. Empty input produces empty output. Invalid UTF-8 bytes are
        replaced with U+FFFD.
        """

        def apply_fim(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, draws in batches:
                sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD
                for chunk in ragged.chunk_by_size(sizes, _CHUNK_BYTES):
                    yield self._rearranged(texts[chunk], draws[chunk])

        id_type = docs.select("doc_id").dtypes[0][1]
        fim_col = arrow_udf(apply_fim, _RESULT_SCHEMA)(
            make_valid_utf8("text"), self._draws()
        )
        fim_df = pack_passthrough_columns(
            docs, doc_id=id_type, text="string"
        ).withColumn("made", fim_col)
        results = {
            name: col("made")[name] for name in fim_df.schema["made"].dataType.names
        }
        return restore_passthrough_columns(fim_df, docs, {"doc_id": "doc_id"} | results)

    def restore(
        self, text: ColumnOrName = "text", form: ColumnOrName = "form"
    ) -> Column:
        """Reconstruct the original text from the ``text`` and ``form`` output by ``transform``."""
        text, form = as_column(text), as_column(form)
        prefix, suffix, middle = self.markers

        def between(opening: str, closing: str) -> Column:
            return substring_index(substring_index(text, closing, 1), opening, -1)

        middle_text = substring_index(text, middle, -1)
        from_psm = F.concat(
            between(prefix, suffix), middle_text, between(suffix, middle)
        )
        from_spm = F.concat(
            between(prefix, middle), middle_text, between(suffix, prefix)
        )
        return (
            when(form == "psm", from_psm).when(form == "spm", from_spm).otherwise(text)
        )

    def _draws(self) -> Column:
        """Derive four pseudorandom 32-bit integers from the SHA-256 of ``{seed}:{doc_id}``."""
        seeded_id = concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string"))
        hex_chunks = (substring(sha2(seeded_id, 256), 1 + 8 * i, 8) for i in range(4))
        return array(*(conv(chunk, 16, 10).cast("long") for chunk in hex_chunks))

    def _rearranged(self, texts: pa.Array, draws: pa.ListArray) -> pa.StructArray:
        split_draw_a, split_draw_b, fim_draw, spm_draw = (
            pc.list_element(draws, i) for i in range(4)
        )
        raw = texts.fill_null("").cast(pa.binary())
        delimited = pc.replace_substring_regex(
            raw, UNITS[self.unit], rb"\0" + _UNIT_END
        )
        n_boundaries = pc.add(
            pc.subtract(pc.binary_length(delimited), pc.binary_length(raw)), 1
        )
        splits = _modulo(split_draw_a, n_boundaries), _modulo(
            split_draw_b, n_boundaries
        )
        parts = _split_fim_parts(
            delimited, pc.min_element_wise(*splits), pc.max_element_wise(*splits)
        )
        prefix, middle, suffix = (part.cast(texts.type) for part in parts)

        is_plain = pc.or_(
            pc.equal(raw, b""), pc.greater_equal(_modulo(fim_draw, 100), self.percent)
        )
        for marker in self.markers:
            is_plain = pc.or_(is_plain, pc.match_substring(raw, marker))
        is_spm = pc.less(_modulo(spm_draw, 100), self.spm_percent)

        def concat(*pieces: pa.Array | str) -> pa.Array:
            typed = (
                pa.scalar(p, texts.type) if isinstance(p, str) else p
                for p in (*pieces, "")
            )
            return pc.binary_join_element_wise(*typed)

        marked_prefix = concat(self.prefix_marker, prefix)
        marked_suffix = concat(self.suffix_marker, suffix)
        context = pc.if_else(
            is_spm,
            concat(marked_suffix, marked_prefix),
            concat(marked_prefix, marked_suffix),
        )
        null_length = pa.scalar(None, pa.int64())
        columns = {
            "text": pc.if_else(
                is_plain, texts, concat(context, self.middle_marker, middle)
            ),
            "form": pc.if_else(is_plain, "plain", pc.if_else(is_spm, "spm", "psm")),
            "n_units": pc.subtract(n_boundaries, 1),
            "prefix_chars": pc.if_else(is_plain, null_length, pc.utf8_length(prefix)),
            "middle_chars": pc.if_else(is_plain, null_length, pc.utf8_length(middle)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _split_fim_parts(
    delimited: pa.BinaryArray, *splits: pa.Array
) -> Iterator[pa.Array]:
    """Split texts whose units each end in ``_UNIT_END`` into prefixes, middles and suffixes.

    Long texts are processed in byte chunks. A chunk's last piece is the start of the next chunk's
    first unit, so it has the same unit index and belongs to the same part.
    """
    chunks = []
    for start in range(
        0, pc.max(pc.binary_length(delimited)).as_py() + 1, _CHUNK_BYTES
    ):
        units = pc.split_pattern(
            pc.binary_slice(delimited, start, start + _CHUNK_BYTES), _UNIT_END
        )
        n_pieces = pc.list_value_length(units).cast(pa.int64())
        clamped = (
            pc.max_element_wise(pc.min_element_wise(split, n_pieces), 0)
            for split in splits
        )
        chunks.append(list(_join_units_by_part(units, *clamped)))
        splits = [pc.subtract(split, pc.subtract(n_pieces, 1)) for split in splits]
    return (
        pc.binary_join_element_wise(*part_chunks, b"") for part_chunks in zip(*chunks)
    )


def _join_units_by_part(
    units: pa.ListArray, first_split: pa.Array, second_split: pa.Array
) -> Iterator[pa.Array]:
    """Concatenate each list's units before, between and after its two split points."""
    flat = pc.list_flatten(units)
    parents = pc.list_parent_indices(units)
    flat_indices = pc.cumulative_sum(pa.repeat(1, len(flat)), start=-1)
    unit_indices = pc.subtract(flat_indices, units.offsets.take(parents))
    bounds = (
        pa.repeat(0, len(units)),
        first_split,
        second_split,
        pc.list_value_length(units),
    )
    for start, end in zip(bounds, bounds[1:]):
        at_or_after_start = pc.greater_equal(unit_indices, start.take(parents))
        part_units = flat.filter(
            pc.and_(at_or_after_start, pc.less(unit_indices, end.take(parents)))
        )
        offsets = pa.concat_arrays(
            [pa.array([0]), pc.cumulative_sum(pc.subtract(end, start))]
        )
        yield pc.binary_join(pa.ListArray.from_arrays(offsets, part_units), b"")


def _modulo(dividends: pa.Array, divisors: pa.Array | int) -> pa.Array:
    return pc.subtract(dividends, pc.multiply(pc.divide(dividends, divisors), divisors))
