"""Tests comparing speculative BPE with naive merging and ``tokenizers``, using synthetic texts."""

import os
import random
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm.bpe import DEFAULT_FILE, BpeTokenizer
from riskloom.llm.bpe_merges import Merges, WordEncoder
from riskloom.llm.queries import token_report, tokenized
from riskloom.sources.inputs import local_table
from tests.llm import corpora
from tests.support import assert_loads_without_the_package, get_physical_plan, read_rows

TEXT_FRAGMENTS = [*"aab  \n\t'1.é\0\x1c\x85\xa0\u3000语😀", "'s", "'LL", " the", "ing"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BpeTokenizer.load(spark)


def encode_with_library(reference_tokenizer, texts):
    encoded = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def apply_merges_naively(merge_pairs, word):
    tokens = list(word)
    for token_id, pair in enumerate(merge_pairs, 256):
        pos = 0
        while pos < len(tokens):
            if tuple(tokens[pos : pos + 2]) == pair:
                tokens[pos : pos + 2] = [token_id]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_speculative_encoding_matches_naive_merging_for_random_vocabularies(seed):
    rng = random.Random(seed)
    vocabulary = {97: "a", 98: "b", 10: "\n"}
    merge_pairs = []
    while len(merge_pairs) < 25:
        left, right = rng.choices(list(vocabulary)[: rng.randrange(2, 30)], k=2)
        if (
            merged_token := vocabulary[left] + vocabulary[right]
        ) not in vocabulary.values():
            vocabulary[256 + len(merge_pairs)] = merged_token
            merge_pairs.append((left, right))
    words = [
        "".join(rng.choices("aaabb\n", k=rng.randrange(1, 14))) for _ in range(300)
    ]
    words = sorted({*words, *vocabulary.values()})
    encoder = WordEncoder(Merges(merge_pairs))
    tokens, starts, counts = encoder.encode(pa.array(words))
    for word, start, count in zip(words, starts, counts, strict=True):
        assert tokens[start : start + count].tolist() == apply_merges_naively(
            merge_pairs, word.encode()
        )
    assert 0 < encoder.merge.cache_info().misses < len(words)


def test_falls_back_to_merging_only_when_speculation_fails():
    encoder = WordEncoder(Merges([(98, 99), (97, 98)]))
    encoder.encode(pa.array(["ab", "abd", "bcab", "abc"]))
    assert encoder.merge.cache_info().misses == 1


def test_character_classes_match_library(tokenizer, library):
    code_points = [
        c for c in range(sys.maxunicode) if c < 0xD800 or 0xE000 <= c < 0x40000
    ]
    # The contraction is a separate pre-token only after a letter, digit or whitespace.
    texts = [
        "".join(f"{chr(c)}'s" for c in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    encoded = tokenizer.vocabulary.value.encode([pa.array(texts)])
    assert pa.chunked_array(encoded).to_pylist() == encode_with_library(library, texts)


def test_edge_case_texts_match_library_and_round_trip(spark, tokenizer, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(2000)
    ]
    texts += [
        None,
        "",
        "",
        "a" * 100_001,
        " " * 5000 + "x",
        corpora.generate_text(rng, 300_000),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, list(enumerate(texts)))
    )
    encoded = docs.withColumn("ids", tokenizer.encode("text"))
    result = encoded.select(
        "doc_id", "ids", tokenizer.decode("ids").alias("decoded")
    ).toArrow()
    result = result.sort_by("doc_id")
    assert result["ids"].to_pylist() == encode_with_library(library, texts)
    assert result["decoded"].to_pylist() == [text or "" for text in texts]


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 60_000], k=12) for _ in range(300)
    ]
    rows = enumerate([*id_sequences, None, [], [-1, None, 64]])
    decoded = local_table(spark, rows, "n int, ids array<int>").select(
        "n", tokenizer.decode("ids")
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "", "a"]
    assert [text for _, text in sorted(decoded.collect())] == expected


def test_handles_empty_table_and_all_null_texts(spark):
    assert tokenized(corpora.create_documents_df(spark, [])).collect() == []
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, [(None, None)] * 2), "coded"
    )
    assert [row.token_ids for row in tokenized(docs).collect()] == [[], []]


def test_executors_do_not_need_package_installed(tokenizer):
    assert_loads_without_the_package(tokenizer.vocabulary)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_report_on_sample_corpus_encodes_once_without_shuffle(
    spark, library, medium_dir
):
    rows = read_rows(medium_dir, "documents")
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row, ids in zip(
            rows,
            encode_with_library(library, [row["text"] for row in rows]),
            strict=True,
        )
    ]
    report = token_report(spark, medium_dir)
    assert corpora.sort_rows(report.collect()) == corpora.sort_rows(expected)
    plan = get_physical_plan(report)
    assert plan.count("round_trip(") == 1 and "Exchange" not in plan
