"""Tests for column pass-through and key counting across corpus blocks."""

import random

import numpy as np

from riskloom.llm.blocks import BlockedCorpus, KeyCounts
from riskloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from riskloom.llm.substring_dedup import remove_repeated_windows
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.texts import mix64
from tests.llm import corpora, test_substring_dedup, test_suffix_dedup
from tests.support import session_settings


def test_preserves_columns_of_any_type_and_duplicate_names(spark):
    docs = spark.range(3).selectExpr(
        "timestamp_seconds(id) AS x",
        "map('k', array(id, NULL)) AS x",
        "string(id) AS text",
        "named_struct('a', decimal(id), 'b', unhex('00')) AS c1",
        "NULL AS nothing",
        "int(id) AS doc_id",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        deduplicated = remove_repeated_windows(docs).orderBy("doc_id")
        assert deduplicated.columns[:6] == docs.columns
        assert [row[:6] for row in deduplicated.collect()] == [
            tuple(row) for row in docs.collect()
        ]


def test_duplicate_texts_are_balanced_across_blocks_and_fully_counted(spark):
    docs = spark.range(9000).selectExpr(
        "id doc_id", "if(id % 3 = 0, 'copy', string(id)) text"
    )
    corpus = BlockedCorpus.of(docs, block_bytes=30_000, flag_copies=True)
    counter = KeyCounts(corpus.blocks)

    def make_block_keys(block):
        return mix64(np.where(block.is_copy, 0, block.ids).astype(np.uint64))

    def summarise_block(block, messages):
        counts = counter.read(messages, make_block_keys(block))
        return {
            "rows": [len(counts)],
            "hot": [sum(counts == 3000)],
            "one": [sum(counts == 1)],
        }

    block_stats = corpus.revisit(
        corpus.count_keys(make_block_keys),
        summarise_block,
        "rows long, hot long, one long",
    )
    row_counts, hot_key_counts, unique_counts = np.array(block_stats.collect()).T
    assert (hot_key_counts.sum(), unique_counts.sum()) == (
        3000,
        6000,
    ) and row_counts.max() < 1.3 * row_counts.mean()


def test_identical_rows_are_balanced_across_blocks(spark):
    docs = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id) doc_id", "'same' text"
    )
    corpus = BlockedCorpus.of(docs, block_bytes=30_000, flag_copies=True)

    def summarise_block(block):
        return {"rows": [len(block.rows)], "copies": [block.is_copy.sum()]}

    row_counts, duplicate_counts = np.array(
        corpus.scan(summarise_block, "rows long, copies long").collect()
    ).T
    assert (row_counts.sum(), duplicate_counts.sum()) == (
        9000,
        8999,
    ) and row_counts.max() < 1.3 * row_counts.mean()


def make_skewed_rows():
    """Build heavily duplicated rows: a repetitive text under two IDs, and rows with null IDs."""
    first, second = (corpora.generate_text(random.Random(seed), 40) for seed in (1, 2))
    hot_rows = [
        (1, f"{first} {first}"),
        (3, f"{first} {first}"),
        (None, second),
        (None, None),
    ]
    return [(2, f"new {second}"), (4, "alone"), *hot_rows * 80]


def test_substring_dedup_matches_brute_force_on_skewed_data(spark):
    rows = make_skewed_rows()
    docs = corpora.create_documents_df(spark, rows)
    for operator, test_module, min_length in [
        (remove_repeated_windows, test_substring_dedup, 20),
        (remove_repeated_bytes, test_suffix_dedup, 50),
    ]:
        expected = corpora.sort_rows(test_module.brute_force(rows, min_length))
        assert test_module.outcome(operator(docs, block_bytes=4000)) == expected


def test_skewed_duplicates_are_fully_matched_and_deduplicated(spark):
    docs = corpora.create_documents_df(spark, make_skewed_rows())
    matches = jaccard_join(docs, block_bytes=4000).drop("n_shingles").collect()
    hot_row_matches = [(1, 1, 159), (3, 1, 159), (None, 2, 80), (None, None, 0)]
    expected = [(2, 2, 80), (4, 4, 0), *hot_row_matches * 80]
    assert corpora.sort_rows(matches) == corpora.sort_rows(expected)
    deduplicated = (
        drop_near_duplicates(docs, block_bytes=4000).select("doc_id").collect()
    )
    assert corpora.sort_rows(deduplicated) == [(1,), (2,), (4,), (None,)]
