"""Tests for benchmark decontamination against a brute-force reference, using synthetic items."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

import pytest

from riskloom.llm.decontamination import BenchmarkIndex
from riskloom.llm.queries import contamination_report
from riskloom.operators.joins import Lookup
from riskloom.sources.inputs import local_table
from tests.llm import corpora
from tests.llm.test_jaccard_join import ASCII_LOWERCASE_TABLE
from tests.support import read_rows


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def brute_force(rows, items, window=10):
    """Yield each row's ID, word count, matched word count and sorted matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def build_benchmark_index(spark, items, **options):
    return BenchmarkIndex.of(
        local_table(spark, items, "item_id long, text string"), **options
    )


@pytest.mark.parametrize(
    "settings, per_scan", [("spark", 9000), ("at_scale", 9000), ("spark", 40)]
)
def test_matches_brute_force(spark, request, settings, per_scan):
    request.getfixturevalue(settings)
    rows = corpora.generate_corpus_with_duplicates(1)
    long_text = corpora.generate_text(random.Random(2), 50_000)
    rows += [
        (600, long_text),
        (601, "ÉTÉ_chaud😀"),
        (602, "été chaud😀"),
        (603, "W1\0w2"),
    ]
    excerpts = [
        text[5:150].replace(" ", ", ").replace("w", "W")
        for _, text in rows[:12]
        if text
    ]
    items = [
        *enumerate(excerpts, 5),
        (2, excerpts[0]),
        (2, excerpts[0]),
        (None, "a a a"),
        (30, None),
    ]
    items += [
        (31, "?!"),
        (32, "Été"),
        (33, "été CHAUD😀"),
        (34, long_text[-200:]),
        (35, "w1 w2"),
    ]
    index = build_benchmark_index(spark, items, windows_per_scan=per_scan)
    assert (len(index.hash_sets) > 1) == (per_scan == 40)
    actual = index.annotate(corpora.create_documents_df(spark, rows))
    actual = actual.select("doc_id", "n_words", "n_hit", "items").collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(brute_force(rows, items))


def test_only_hits_are_shuffled_for_two_million_benchmark_windows(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(medium_dir, "benchmark")
    ]
    text_expr = (
        "array_join(transform(sequence(0, 108), n -> concat(id, 'x', n)), ' ') AS text"
    )
    padding_df = spark.range(10_000, 30_000).selectExpr(
        "string(id) AS item_id", text_expr
    )
    items.append(padding_df.first())
    rows.append((-1, items[-1].text[:150]))
    index = BenchmarkIndex.of(
        padding_df.union(spark.read.parquet(f"{medium_dir}/benchmark.parquet"))
    )
    assert index.windows.table.count() > 2_000_000 and not index.windows.fits_broadcast

    hit_counts, original_attach = [], Lookup.attach

    def spy_attach(lookup, ngrams_df, *args):
        hit_counts.append(ngrams_df.count())
        return original_attach(lookup, ngrams_df, *args)

    with patch.object(Lookup, "attach", spy_attach):
        actual = index.annotate(corpora.create_documents_df(spark, rows))
    actual = actual.select("doc_id", "n_words", "n_hit", "items").collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(brute_force(rows, items))
    assert 0 < sum(hit_counts) <= sum(row.n_hit for row in actual)


def test_short_items_of_all_lengths_share_one_probe(spark):
    words = "a b c d e f g h i j k".split()
    items = [(n, " ".join(words[:n])) for n in range(2, 12)] + [
        (20, "j k x"),
        (21, "a b x"),
    ]
    rows = [(n, " ".join(["x", *words[:n]])) for n in range(12)] + [
        (20, "a b c x a b x j k")
    ]
    index = build_benchmark_index(spark, items)
    actual = index.annotate(corpora.create_documents_df(spark, rows))
    actual = actual.select("doc_id", "n_words", "n_hit", "items").collect()
    assert index.widths == [2, 10]
    assert corpora.sort_rows(actual) == corpora.sort_rows(brute_force(rows, items))


def test_removes_spans_or_documents_and_preserves_other_columns(spark):
    index = build_benchmark_index(spark, [(1, "one two three four")], window=3)
    rows = [
        (1, "(Say) One, two THREE; four! Go: two three four"),
        (2, "one two"),
        (3, None),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, rows), "n_hit"
    )
    cleaned_df = index.remove_spans(docs).orderBy("doc_id")
    assert [row.text for row in cleaned_df.collect()] == ["(Say) Go: ", "one two", None]
    filtered_df = index.remove_documents(docs)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]
    annotated_df = index.annotate(docs).filter("doc_id = 1")
    assert annotated_df.select("n_hit", "hit_spans").first() == (7, [(1, 5), (6, 9)])
    for result_df in (cleaned_df, filtered_df, annotated_df):
        corpora.assert_conflicting_columns_preserved(result_df)


def test_empty_tables(spark):
    assert (
        build_benchmark_index(spark, [(1, "a")])
        .annotate(corpora.create_documents_df(spark, []))
        .collect()
        == []
    )
    assert (
        build_benchmark_index(spark, [])
        .annotate(corpora.create_documents_df(spark, [(1, "a")]))
        .first()
        .n_hit
        == 0
    )


def test_sample_corpus_report_matches_brute_force_without_python_udfs(
    spark, medium_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(medium_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force(rows, items)
    ]
    report = contamination_report(spark, medium_dir)
    assert corpora.sort_rows(report.collect()) == corpora.sort_rows(expected)
    corpora.assert_no_python_or_cross_join(report)
