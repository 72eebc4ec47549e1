"""Tests for repeated word window removal against a brute-force reference."""

import random
import re
from hashlib import sha256

import pytest

from riskloom.llm.queries import repeated_window_report
from riskloom.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_windows
from tests.llm import corpora
from tests.support import get_physical_plan, read_rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    """Yield the ID, word count, removed word count and remaining words for each row."""
    ranked_docs = [
        (float("inf") if i is None else i, split_words(text)) for i, text in rows
    ]
    first_seen = {}
    for rank, words in ranked_docs:
        for start in range(len(words) - window + 1):
            key = tuple(words[start : start + window])
            first_seen[key] = min(first_seen.get(key, (rank, start)), (rank, start))
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs, strict=True):
        removed = set()
        for start in range(len(words) - window + 1):
            if first_seen[tuple(words[start : start + window])] < (rank, start):
                removed.update(range(start, start + window))
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def outcome(df):
    return corpora.sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in df.collect()
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 11, 20, 30])
def test_matches_brute_force(spark, at_scale, window):
    rows = corpora.generate_corpus_with_duplicates(window)
    deduped_df = remove_repeated_windows(
        corpora.create_documents_df(spark, rows), window, block_bytes=4000
    )
    assert outcome(deduped_df) == corpora.sort_rows(brute_force(rows, window))


def test_detects_duplicate_window_at_every_offset_pair(spark):
    rows = []
    for pair in range(13 * 13):
        passage = [f"p{pair}.{i}" for i in range(20)]
        for doc_id, offset in enumerate(divmod(pair, 13), 2 * pair):
            rows.append((doc_id, " ".join([f"d{doc_id}"] * offset + passage)))
    deduped_df = remove_repeated_windows(corpora.create_documents_df(spark, rows))
    assert {(row.doc_id % 2, row.n_removed) for row in deduped_df.collect()} == {
        (0, 0),
        (1, 20),
    }


def test_preserves_whitespace_and_nulls(spark):
    rows = [(1, "a b c"), (2, " x\ty  a b\nc  z\n"), (3, None), (4, "q a b c\n")]
    deduped_df = remove_repeated_windows(
        corpora.create_documents_df(spark, rows), window=3
    ).orderBy("doc_id")
    assert [
        (row.text, list(map(tuple, row.removed_spans))) for row in deduped_df.collect()
    ] == [
        ("a b c", []),
        (" x\ty  z\n", [(2, 5)]),
        (None, []),
        ("q ", [(1, 4)]),
    ]


def test_handles_very_long_text(spark):
    long_text = corpora.generate_text(random.Random(1), 200_000)
    rows = [(1, long_text), (2, "new " + long_text[-2000:]), (3, "x" * 300_000)]
    deduped_df = remove_repeated_windows(
        corpora.create_documents_df(spark, rows), block_bytes=100_000
    )
    assert outcome(deduped_df) == corpora.sort_rows(brute_force(rows, 20))


def test_empty_table(spark):
    assert (
        remove_repeated_windows(corpora.create_documents_df(spark, [])).collect() == []
    )


def test_extra_columns_are_preserved_or_overwritten(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, [(1, "a b")]), "N_Words"
    )
    deduped_df = remove_repeated_windows(docs_df)
    corpora.assert_conflicting_columns_preserved(deduped_df)
    assert deduped_df.select("n_words").first().n_words == 2


def test_sample_corpus_report_matches_brute_force_with_single_scan(
    spark, at_scale, medium_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    expected = [
        (*counts, sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, kept_words in brute_force(rows, 20)
    ]
    report_df = repeated_window_report(spark, medium_dir)
    assert corpora.sort_rows(report_df.collect()) == corpora.sort_rows(expected)
    assert (
        get_physical_plan(report_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
