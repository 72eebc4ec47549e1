"""Tests for token alignment against a full-text reference. The small texts are synthetic."""

import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import key_exchange, token_alignment
from riskloom.llm.queries import alignment_report
from riskloom.llm.token_alignment import TokenAligner, coalesce_intervals
from tests.llm import corpora
from tests.support import assert_loads_without_the_package, read_rows

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
METRIC_COLUMNS = [
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]


@cache
def tokenizers():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    a_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )


@cache
def aligned(text):
    """Return both tokenizations' IDs and groups, and the links between tokens that share a byte."""
    a_tokenizer, b_tokenizer = tokenizers()
    if not text:
        return [], [], [], [], []
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_bytes = [
        bytes(
            code if code < 256 else NON_PRINTABLE_BYTES[code - 256]
            for code in map(ord, a_tokenizer.id_to_token(i))
        )
        for i in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], [], [], []
    tokenizations = a_bytes, b_bytes
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in tokenizations]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [
        [0, *accumulate(int(end in shared_boundaries) for end in ends[:-1])]
        for ends in end_offsets
    ]
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in tokenizations
    )
    return a_ids, b_ids, *groups, sorted(set(zip(*byte_to_token)))


def get_aligned_token_ids(text):
    a_ids, b_ids, _, _, links = aligned(text)
    return [(a_ids[i], b_ids[j]) for i, j in links]


def pair_counts(rows):
    return Counter(
        pair for _, text in rows for pair in set(get_aligned_token_ids(text))
    )


def brute_force(rows):
    counts, max_counts = pair_counts(rows), Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, text in rows:
        a_ids, b_ids, a_groups, b_groups, _ = aligned(text)
        groups = defaultdict(lambda: ([], []))
        for side, tokens in enumerate([zip(a_ids, a_groups), zip(b_ids, b_groups)]):
            for token, group in tokens:
                groups[group][side].append(str(token))
        serialized = ";".join(
            "|".join(map(",".join, sides)) for sides in groups.values()
        )
        links = get_aligned_token_ids(text)
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        metrics = (
            len(a_ids),
            len(b_ids),
            len(groups),
            len(links),
            n_best,
            sum(map(counts.get, links)),
        )
        yield doc_id, *metrics, serialized and sha256(serialized.encode()).hexdigest()


def make_edge_case_rows():
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\x0b\x1c\x85\xa0 　",
        *"aàé.'1😀语\0",
        "'s",
        "the",
        "ing",
        "。",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(1500)
    ]
    texts += [
        " ",
        "  ",
        "a ",
        "a  ",
        " a",
        "lost▁in B",
        "▁",
        "<|endoftext|> <s></s> <unk> <0x41>",
    ]
    texts += [
        corpora.generate_text(rng, 20_000),
        "ab" * 20_000,
        " " * 3000 + "x",
        "� ﻿",
    ]
    return corpora.generate_corpus_with_duplicates(1) + list(enumerate(texts, 1000))


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner.load(spark)


def test_coalesces_overlapping_but_not_adjacent_intervals():
    starts, ends = np.array(
        [[5, 6], [0, 3], [3, 5], [0, 1], [1, 4], [4, 5], [5, 6], [9, 12]]
    ).T
    assert coalesce_intervals(starts, ends).tolist() == [1, 0, 0, 0, 0, 0, 1, 2]


def test_alignments_match_full_text_reference(spark, aligner):
    rows = make_edge_case_rows()
    actual = aligner.align(corpora.create_documents_df(spark, rows)).collect()
    assert corpora.sort_rows(row[:2] for row in actual) == corpora.sort_rows(rows)
    for row in actual:
        assert (*row[2:6], list(zip(row.link_a, row.link_b))) == aligned(
            row.text
        ), repr(row.text)


def test_counts_pairs_once_per_document(spark, aligner):
    rows = make_edge_case_rows()
    actual = aligner.pair_counts(corpora.create_documents_df(spark, rows)).collect()
    assert {(a_id, b_id): count for a_id, b_id, count in actual} == pair_counts(rows)


def test_link_weights_are_aggregated_across_blocks(
    spark, at_scale, aligner, monkeypatch
):
    monkeypatch.setattr(key_exchange, "FAN_OUT", 5)
    rows = make_edge_case_rows()
    weighted_df = aligner.weigh_links(
        corpora.create_documents_df(spark, rows), block_bytes=20_000
    )
    actual = weighted_df.select("doc_id", *METRIC_COLUMNS).collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(brute_force(rows))


@pytest.mark.parametrize("words", [1, 3, 1000])
def test_group_digests_are_independent_of_chunk_size(aligner, monkeypatch, words):
    monkeypatch.setattr(token_alignment, "_WORDS_WRITTEN_AT_ONCE", words)
    texts = [
        None,
        "a b c",
        "",
        "lost▁in B",
        corpora.generate_text(random.Random(2), 40),
        "one",
        None,
    ]
    expected = [row[-1] for row in brute_force(list(enumerate(texts)))]
    assert aligner._align(pa.array(texts)).group_digests() == expected


@pytest.mark.parametrize("room", [0, 40_000, 1 << 25])
def test_word_cache_preserves_tokens_and_respects_size_limit(aligner, room):
    tokenizer_pair = replace(aligner.tokenizers.value, remembered_bytes=room)
    texts = [text for _, text in make_edge_case_rows()[-1512:]]
    for start in [0, 0, *range(100, len(texts), 100)]:
        batch = texts[start : start + 150]
        actual = (
            token_alignment._Alignment.of(tokenizer_pair.encode(pa.array(batch)))
            .by_text()
            .to_pylist()
        )
        assert [(row["a_ids"], row["b_ids"]) for row in actual] == [
            aligned(t)[:2] for t in batch
        ]
    cache_entries = tokenizer_pair._memory.entries
    assert 0 < cache_entries.nbytes <= room if room else len(cache_entries) == 0


def test_handles_tokenless_rows_extra_columns_and_empty_tables(spark, aligner):
    docs_df = corpora.create_documents_df(spark, [(1, None), (None, ""), (3, "a▁b")])
    docs_df = corpora.with_conflicting_columns(docs_df, "found", "n_a", "rows")
    weighted_df = aligner.weigh_links(docs_df)
    assert (
        weighted_df.select(*METRIC_COLUMNS, "rows").collect()
        == [(0, 0, 0, 0, 0, 0, "", "rows")] * 3
    )
    corpora.assert_conflicting_columns_preserved(weighted_df)
    corpora.assert_conflicting_columns_preserved(aligner.align(docs_df))
    for operator in (aligner.align, aligner.pair_counts, aligner.weigh_links):
        assert operator(corpora.create_documents_df(spark, [])).collect() == []


def test_broadcast_tokenizers_load_without_package(aligner):
    assert_loads_without_the_package(aligner.tokenizers)


def test_sample_corpus_report_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert sorted(alignment_report(spark, small_dir).collect()) == sorted(
        brute_force(rows)
    )
