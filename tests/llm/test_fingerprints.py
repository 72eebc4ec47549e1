"""Tests for the algebraic properties of multiset fingerprints, using synthetic texts."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import concat_ws, lit
from xxhash import xxh64_intdigest

from riskloom.llm import fingerprints as fp
from riskloom.sources.inputs import local_table
from tests.llm import corpora

EDITS_SCHEMA = "text string, kept_chars int, new_tail string, other_text string"


def lines(start, end):
    return "\n".join(f"paragraph {number}" for number in range(start, end))


def evaluate_on_pairs(spark, pairs, column):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = local_table(spark, rows, "n int, a string, b string")
    return [value for _, value in sorted(pairs_df.select("n", column).collect())]


def brute_force(text):
    """Return the text's fingerprint as a hex string."""
    paragraphs = (line.strip(" \t\r\f\v") for line in (text or "").split("\n"))
    digests = [
        sha256(paragraph.encode()).digest() for paragraph in paragraphs if paragraph
    ]
    lanes = []
    for lane in range(fp.LANES):
        seed = xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        top_nine_bits = [xxh64_intdigest(digest, seed) >> 55 for digest in digests]
        lanes.append(
            sum((bits if bits < 256 else bits - 512) | 1 for bits in top_nine_bits)
        )
    return "".join(f"{total % 2**32:08x}" for total in lanes)


def test_matches_brute_force(spark):
    texts = [text for _, text in corpora.generate_corpus_with_duplicates(1)] + [
        lines(0, 300) + "\n---" * 40
    ]
    actual = evaluate_on_pairs(
        spark, [(text, None) for text in texts], fp.to_hex(fp.fingerprint("a"))
    )
    assert actual == [brute_force(text) for text in texts]


def test_similarity_weights_repeated_paragraphs_by_squared_count(spark):
    def tanimoto(*texts):
        a, b = (Counter(text.split("\n")) for text in texts)
        return sum(a[p] * b[p] for p in a) / sum(
            a[p] ** 2 + b[p] ** 2 - a[p] * b[p] for p in a | b
        )

    repeat_counts = [(20, 20), (5, 5), (20, 5), (20, 0)]
    pairs = [
        (lines(0, 50) + "\n---" * a, lines(50, 100) + "\n---" * b)
        for a, b in repeat_counts
    ]
    similarities = evaluate_on_pairs(
        spark, pairs, fp.estimate_similarity(fp.fingerprint("a"), fp.fingerprint("b"))
    )
    assert similarities == pytest.approx([tanimoto(*pair) for pair in pairs], abs=0.15)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    same = [
        ("a\nb\nb", "b\na\nb"),
        (" a \r\n\n\nb", "b\na\n"),
        (None, ""),
        (None, " \n\t"),
    ]
    different = [("a\nb", "a\nb\nb"), ("a b", "a\nb"), ("a", "A"), ("a\n" * 65_536, "")]
    different += [(lines(0, 20_000), lines(0, 20_000) + "0")]
    is_equal = evaluate_on_pairs(
        spark, same + different, fp.fingerprint("a") == fp.fingerprint("b")
    )
    assert is_equal == [True] * len(same) + [False] * len(different)


def test_stored_fingerprints_support_incremental_inserts_and_deletes(spark):
    stored = fp.from_hex(fp.to_hex(fp.fingerprint("a")))
    combined = fp.fingerprint(concat_ws("\n", "b", "a"))
    is_consistent = (fp.insert(stored, "b") == combined) & (
        fp.subtract_paragraphs(combined, "b") == stored
    )
    assert all(
        evaluate_on_pairs(
            spark,
            [(lines(0, 50), lines(40, 60)), (None, "é"), ("x", None)],
            is_consistent,
        )
    )


def test_lanes_wrap_on_overflow(spark):
    max_fingerprint = fp.from_hex(lit("7fffffff" * fp.LANES))
    round_tripped = fp.subtract_paragraphs(
        fp.from_hex(fp.to_hex(fp.insert(max_fingerprint, "a"))), "a"
    )
    assert evaluate_on_pairs(spark, [("x", None)], fp.to_hex(round_tripped)) == [
        "7fffffff" * fp.LANES
    ]


def test_similarity_approximates_paragraph_jaccard_index(spark):
    pairs = [(lines(0, 100), lines(shift, 100 + shift)) for shift in (0, 10, 50, 100)]
    pairs += [(None, ""), ("a", None)]
    similarities = evaluate_on_pairs(
        spark, pairs, fp.estimate_similarity(fp.fingerprint("a"), fp.fingerprint("b"))
    )
    assert similarities[:4] == pytest.approx([1, 90 / 110, 50 / 150, 0], abs=0.2)
    assert (similarities[0], similarities[4], similarities[5]) == (1, 1, 0) and min(
        similarities
    ) >= 0


def test_group_fingerprints_ignore_document_boundaries(spark):
    rows = [(1, "a\nb"), (1, "c"), (1, None), (2, "c\nb\na"), (None, "a\nb")]
    docs = corpora.create_documents_df(spark, rows)
    groups = dict(fp.group_fingerprints(docs, ["doc_id"]).collect())
    assert groups[1] == groups[2] != groups[None]
    assert (
        fp.group_fingerprints(docs.limit(0)).first().fingerprint == "0" * 8 * fp.LANES
    )


def test_incremental_edit_fingerprint_matches_full_recompute(spark):
    text = "one😀 \n two\n\nthree"
    rows = [
        (text, kept_chars, tail, text)
        for kept_chars in range(19)
        for tail in ("", "\nx", " y\nz", None)
    ]
    rows += [(None, None, None, None), (None, 3, "x", "y"), rows[0]]
    edits_df = corpora.with_conflicting_columns(
        local_table(spark, rows, EDITS_SCHEMA), "lanes", "fingerprint"
    )
    fingerprinted_df = fp.fingerprint_edits(edits_df)
    results = fingerprinted_df.withColumn(
        "fresh", fp.to_hex(fp.fingerprint("edited_text"))
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.edited_text == (row.text or "")[: row.kept_chars] + (
            row.new_tail or ""
        )
        assert row.edited_fingerprint == row.fresh and row.lanes == "lanes"
        assert (row.near_edited == 1) == (row.fingerprint == row.fresh)
        assert (row.near_other == 1) == (row.text == row.other_text)
    corpora.assert_no_python_or_cross_join(fingerprinted_df)
    assert fp.fingerprint_edits(edits_df.limit(0)).collect() == []
