"""Tests for fill-in-the-middle (FIM) against a brute-force reference. Small texts are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from riskloom.llm import fill_in_middle
from riskloom.llm.fill_in_middle import FillInMiddle
from riskloom.llm.queries import infilling_report
from tests.llm import corpora
from tests.support import get_physical_plan, read_rows

UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}


def brute_force(doc_id, text, style=FillInMiddle()):
    """Return the unit count, FIM form, prefix length, middle length and output text."""
    units = re.findall(UNIT_PATTERNS[style.unit], text or "")
    digest = sha256(
        f"{style.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in style.markers)
        or draws[2] % 100 >= style.percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    context = [style.prefix_marker + prefix, style.suffix_marker + suffix]
    form = "spm" if draws[3] % 100 < style.spm_percent else "psm"
    output = (
        "".join(context[:: -1 if form == "spm" else 1]) + style.middle_marker + middle
    )
    return len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize(
    "style",
    [
        FillInMiddle(),
        FillInMiddle(100, 50, "character", seed=7),
        FillInMiddle(90, 0, "line", 1, "<|pre|>", "<|suf|>", "«mid»"),
    ],
)
def test_matches_brute_force_and_round_trips(spark, style):
    rng = random.Random(1)
    edge_cases = ["<P>", "a <S> b", "x<M>", "<P <S <M", "P>S>M>", " ", " \n", "a "]
    edge_cases += ["ÿ\xa0😀 \x85é", "\\0 \0"]
    edge_cases += [
        "".join(rng.choices("<>PSM \n", k=rng.randrange(9))) for _ in range(200)
    ]
    long_texts = [corpora.generate_text(rng, 150_000), "x" * 100_000, " " * 100_000]
    rows = corpora.generate_corpus_with_duplicates(2) + list(
        enumerate(edge_cases * 4 + long_texts * 2, 1000)
    )
    transformed_df = style.transform(
        corpora.create_documents_df(spark, rows)
    ).withColumn("undone", style.restore())
    metadata_cols = ["n_units", "form", "prefix_chars", "middle_chars"]
    actual_df = transformed_df.select("doc_id", *metadata_cols, "text", "undone")
    expected = [
        (doc_id, *brute_force(doc_id, text, style), text) for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@pytest.mark.parametrize("stretch", [1, 2, 7])
def test_handles_chunk_boundaries_inside_units_and_characters(
    monkeypatch, unit, stretch
):
    monkeypatch.setattr(fill_in_middle, "_CHUNK_BYTES", stretch)
    rng = random.Random(stretch)
    style = FillInMiddle(percent=90, unit=unit)
    texts = [
        None,
        *("".join(rng.choices("ab \né😀", k=rng.randrange(30))) for _ in range(300)),
    ]
    digests = (sha256(f"42:{doc_id}".encode()).digest() for doc_id in range(len(texts)))
    draws = [
        [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]
        for digest in digests
    ]
    actual = style._rearranged(pa.array(texts), pa.array(draws)).to_pylist()
    fields = ["n_units", "form", "prefix_chars", "middle_chars", "text"]
    assert actual == [
        dict(zip(fields, brute_force(*row, style))) for row in enumerate(texts)
    ]


def test_preserves_other_columns_and_avoids_shuffle(spark):
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, [(1, "a b")]), "made", "form"
    )
    transformed_df = FillInMiddle(percent=100, spm_percent=0).transform(docs)
    assert transformed_df.select("made", "form").collect() == [("made", "psm")]
    corpora.assert_conflicting_columns_preserved(transformed_df)
    assert "Exchange" not in get_physical_plan(transformed_df)
    assert FillInMiddle().transform(docs.limit(0)).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 'page-1' AS doc_id, string(X'61FF2062') AS text")
    style = FillInMiddle(percent=100)
    assert style.transform(docs).select("n_units", style.restore()).first() == (
        2,
        "a� b",
    )


@pytest.mark.parametrize("marker", ["<S>", "", "S", "##", "M>x"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="must not overlap"):
        FillInMiddle(prefix_marker=marker)


def test_sample_corpus_report_matches_brute_force(spark, medium_dir):
    expected = []
    for row in read_rows(medium_dir, "documents"):
        *metadata, output = brute_force(row["doc_id"], row["text"])
        digests = (
            sha256((text or "").encode()).hexdigest() for text in (output, row["text"])
        )
        expected.append((row["doc_id"], *metadata, *digests))
    report = infilling_report(spark, medium_dir)
    assert sorted(report.collect()) == sorted(expected)
    assert get_physical_plan(report).count("rearrange(") == 1
