"""Tests for repeated byte string removal against a brute-force reference."""

import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.blocks import Block, KeyCounts
from riskloom.llm.key_exchange import KeyExchange
from riskloom.llm.queries import repeated_bytes_report
from riskloom.llm.suffix_dedup import _DuplicateSearch, remove_repeated_bytes
from riskloom.llm.suffix_levels import SuffixLevels
from tests.llm import corpora
from tests.support import read_rows


def brute_force(rows, min_length):
    """Yield the ID, byte count, removed byte count, span count and remaining bytes for each row."""
    ranked_docs = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    first_seen = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - min_length + 1):
            first_seen.setdefault(data[start : start + min_length], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs, strict=True):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if first_seen[data[start : start + min_length]] < rank:
                removed_mask[start : start + min_length] = True
        span_count = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(data), int(removed_mask.sum()), span_count, kept_bytes


def outcome(df):
    return corpora.sort_rows(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            bytes(row.kept_bytes),
        )
        for row in df.collect()
    )


def test_levels_merge_like_binary_counter_and_store_no_duplicates():
    levels = SuffixLevels(depth=4)
    rng = np.random.default_rng(1)
    seen = set()
    for batch in range(1, 12):
        text = rng.integers(0, 4, 40, np.uint8)
        substrings = [text[i : i + 4].tobytes() for i in range(37)]
        is_duplicate = levels.add(text, np.arange(37), np.full(37, batch))
        assert is_duplicate.tolist() == [substring in seen for substring in substrings]
        seen.update(substrings)
        assert sum(2**level for level in levels.levels) == batch
        assert sum(len(level.positions) for level in levels.levels.values()) == len(
            seen
        )
        for level in levels.levels.values():
            assert (level.heads()[:-1] < level.heads()[1:]).all()


@pytest.mark.parametrize(
    "length, batch_strings, hot_seed_count",
    [(50, 2048, 10_000), (50, 3, 4), (17, 5, 10_000)],
)
def test_matches_brute_force(spark, at_scale, length, batch_strings, hot_seed_count):
    rows = corpora.generate_corpus_with_duplicates(batch_strings)
    docs_df = corpora.create_documents_df(spark, rows)
    deduped_df = remove_repeated_bytes(
        docs_df, length, 8000, batch_strings, hot_seed_count
    )
    assert outcome(deduped_df) == corpora.sort_rows(brute_force(rows, length))


def test_keeps_matches_below_min_length_and_repeats_within_document(spark):
    shared_text = "".join(random.Random(2).choices("abcdefghij", k=50))
    rows = [
        (1, f"<{shared_text}>{shared_text}"),
        (2, f"[{shared_text}]"),
        (3, f"({shared_text[:49]})"),
    ]
    deduped_df = remove_repeated_bytes(
        corpora.create_documents_df(spark, rows)
    ).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == [rows[0][1], "[]", rows[2][1]]


def test_text_drops_partial_utf8_characters(spark):
    rows = [(1, "é" + "x" * 50 + "è"), (2, "aĩ" + "x" * 50 + "êb"), (3, None)]
    actual = (
        remove_repeated_bytes(corpora.create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert (actual[1].text, bytes(actual[1].kept_bytes)) == ("ab", b"a\xc4\xaab")
    assert (actual[2].text, bytes(actual[2].kept_bytes)) == (None, b"")


def test_handles_very_long_text(spark):
    long_text = corpora.generate_text(random.Random(1), 40_000)
    rows = [
        (1, long_text),
        (2, "new " + long_text[1000:]),
        (3, "x" * 100_000),
        (4, "y" + "x" * 60),
    ]
    deduped_df = remove_repeated_bytes(
        corpora.create_documents_df(spark, rows), block_bytes=100_000
    )
    assert outcome(deduped_df) == corpora.sort_rows(brute_force(rows, 50))


def test_peak_memory_is_bounded_for_long_periodic_text():
    columns = {
        "block": [0],
        "doc_id": [1],
        "row_hash": [1],
        "is_copy": [False],
        "text": ["a" * 10**6],
    }
    block = Block.of(pa.table(columns))
    search = _DuplicateSearch(50, 1, 10_000)
    exchange = KeyExchange(1)
    seed_counts = exchange._answer(
        exchange.send(0, *KeyCounts(1).tally(search.seed_keys(block)))
    )
    tracemalloc.start()
    fragments = search.fragments(block, seed_counts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(fragments) < 10 and peak_bytes < 100 * 10**6


def test_empty_table(spark):
    assert remove_repeated_bytes(corpora.create_documents_df(spark, [])).collect() == []


def test_extra_columns_are_preserved_or_overwritten(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, [(1, "a b")]), "n_bytes"
    )
    deduped_df = remove_repeated_bytes(docs_df)
    corpora.assert_conflicting_columns_preserved(deduped_df)
    assert deduped_df.first().n_bytes == 3


def test_sample_corpus_report_matches_brute_force(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    expected = [
        (*counts, sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in brute_force(rows, 50)
    ]
    report_df = repeated_bytes_report(spark, medium_dir)
    assert corpora.sort_rows(report_df.collect()) == corpora.sort_rows(expected)
