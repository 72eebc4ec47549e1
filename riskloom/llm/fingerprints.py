"""Homomorphic multiset fingerprints of documents, computed entirely in the JVM.

Each paragraph hashes to a vector of ``LANES`` integers, and a text's fingerprint is the sum of its
paragraph vectors modulo ``2 ** 32``. Fingerprints are therefore order-independent and can be
updated incrementally when a paragraph is inserted or deleted. The values are small and centred on
zero, so the dot product of two fingerprints also estimates how many paragraphs the texts share.
Fingerprints detect accidental changes but are not cryptographically secure.

A paragraph is a non-blank line with surrounding whitespace trimmed. Null, empty and blank texts
have no paragraphs and an all-zero fingerprint. Texts are never truncated. Fingerprints are computed
per row, so duplicate rows produce identical output and empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    split,
    substr,
    substring_index,
    transform,
    try_divide,
    unhex,
    xxhash64,
    zeroifnull,
    zip_with,
)

from riskloom.functions.columns import ColumnOrName, as_column
from riskloom.llm.documents import pack_passthrough_columns, restore_passthrough_columns

LANES = 64
_MODULUS = 1 << 32
_HEX_DIGITS = 8


def fingerprint(text: ColumnOrName) -> Column:
    """Compute a text's fingerprint as an array of signed integers, one per lane."""
    lines = split(coalesce(as_column(text), lit("")), "\n")
    paragraphs = array_remove(
        transform(lines, lambda s: btrim(s, lit(" \t\r\f\v"))), ""
    )

    def add_paragraph(sums: Column, digest: Column) -> Column:
        return transform(sums, lambda total, lane: total + _lane_value(digest, lane))

    return aggregate(
        transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))),
        array_repeat(lit(0).cast("long"), LANES),
        add_paragraph,
        lambda sums: transform(sums, _wrap_to_int32),
    )


def insert(lanes: ColumnOrName, text: ColumnOrName) -> Column:
    """Add the paragraphs of ``text`` to an existing fingerprint."""
    return zip_with(
        as_column(lanes), fingerprint(text), lambda a, b: _wrap_to_int32(a + b)
    )


def subtract_paragraphs(lanes: ColumnOrName, text: ColumnOrName) -> Column:
    """Remove the paragraphs of ``text`` from an existing fingerprint."""
    return zip_with(
        as_column(lanes), fingerprint(text), lambda a, b: _wrap_to_int32(a - b)
    )


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Tanimoto similarity (0 to 1) of paragraph counts from two fingerprints.

    For counts ``a`` and ``b`` this is ``sum(ab) / sum(a^2 + b^2 - ab)``. It equals the Jaccard
    similarity only if no paragraph is repeated. A repeated paragraph is weighted by its squared
    count, so strip horizontal rules and other boilerplate first to avoid inflated scores. The
    estimate is 1 for equal fingerprints, and its standard error is at most about 0.09.
    """
    left, right = as_column(left), as_column(right)

    def sum_terms(term_fn) -> Column:
        terms = zip_with(
            left, right, lambda a, b: term_fn(a.cast("double"), b.cast("double"))
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    intersection = sum_terms(lambda a, b: a * b)
    union = sum_terms(lambda a, b: a * a + b * b - a * b)
    return greatest(coalesce(try_divide(intersection, union), lit(1.0)), lit(0.0))


def to_hex(lanes: ColumnOrName) -> Column:
    """Encode a fingerprint as a lowercase hex string."""
    hex_lanes = transform(
        as_column(lanes),
        lambda lane: lpad(F.hex(pmod(lane, _MODULUS)), _HEX_DIGITS, "0"),
    )
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: ColumnOrName) -> Column:
    """Decode a fingerprint encoded by ``to_hex``."""
    hex_lanes = regexp_extract_all(as_column(hex_string), lit("." * _HEX_DIGITS), 0)
    return transform(
        hex_lanes, lambda lane: _wrap_to_int32(conv(lane, 16, 10).cast("long"))
    )


def group_fingerprints(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate paragraphs into one hex ``fingerprint`` per group, or for the whole table.

    Use this to check that two copies of a corpus match, regardless of ordering or document
    boundaries. Lanes are partially aggregated before the shuffle, so groups can be of any size.
    """
    group_cols = [as_column(key) for key in keys]
    hashed_df = docs.select(*group_cols, fingerprint("text").alias("_lanes"))
    sums = [
        _wrap_to_int32(zeroifnull(F.sum(col("_lanes")[lane]))) for lane in range(LANES)
    ]
    return hashed_df.groupBy(*group_cols).agg(to_hex(array(*sums)).alias("fingerprint"))


def fingerprint_edits(edits: DataFrame) -> DataFrame:
    """Replace the text after the first ``kept_chars`` with ``new_tail`` and update its fingerprint.

    The update is incremental: paragraphs from the edit position onwards are subtracted and the new
    ones inserted. Adds ``edited_text``, the hex ``fingerprint`` and ``edited_fingerprint``, and the
    ``estimate_similarity`` of ``text`` to the edited text (``near_edited``) and to ``other_text``
    (``near_other``). These replace input columns of the same name. Nulls are treated as the empty
    string or 0.
    """
    input_types = {
        "text": "string",
        "kept_chars": "int",
        "new_tail": "string",
        "other_text": "string",
    }
    text = coalesce("text", lit(""))
    head_length = greatest("kept_chars", lit(0))
    df = pack_passthrough_columns(edits, **input_types).withColumns(
        {
            "head": F.left(text, head_length),
            "old_tail": substr(text, head_length + 1),
            "lanes": fingerprint("text"),
            "other_lanes": fingerprint("other_text"),
        }
    )
    partial_line = substring_index("head", "\n", -1)
    base_lanes = subtract_paragraphs("lanes", concat(partial_line, "old_tail"))
    df = df.withColumn(
        "edited_lanes", insert(base_lanes, concat_ws("", partial_line, "new_tail"))
    )
    results = {
        "edited_text": concat_ws("", "head", "new_tail"),
        "fingerprint": to_hex("lanes"),
        "edited_fingerprint": to_hex("edited_lanes"),
        "near_edited": estimate_similarity("lanes", "edited_lanes"),
        "near_other": estimate_similarity("lanes", "other_lanes"),
    }
    return restore_passthrough_columns(
        df, edits, {name: name for name in input_types} | results
    )


def _lane_value(digest: Column, lane: Column) -> Column:
    """Hash a paragraph digest to an odd integer in [-255, 255] for the given lane."""
    return shiftright(xxhash64(lane, digest), 55).bitwiseOR(1)


def _wrap_to_int32(lane: Column) -> Column:
    """Wrap ``lane`` modulo ``2 ** 32`` into the signed 32-bit range."""
    return shiftright(shiftleft(lane, 32), 32)
