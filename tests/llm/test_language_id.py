"""Tests for language identification on held-out rows. The small tables use synthetic languages."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import language_id
from riskloom.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from riskloom.llm.language_id import LanguageModel
from riskloom.llm.queries import language_report
from riskloom.sources.inputs import local_table
from tests.llm import corpora
from tests.support import get_physical_plan, read_rows, collect_by_key

SYLLABLES = {
    "aa": ["ka", "lo", "mi", " "],
    "bb": ["ak", "ol", "im", " "],
    "cc": ["语", "言", "文"],
}


def generate_language_text(rng, lang, n_syllables=60):
    return "".join(rng.choices(SYLLABLES[lang], k=n_syllables))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (generate_language_text(rng, lang), lang)
        for lang in ["aa"] * 900 + ["bb"] * 100 + ["cc"] * 8
    ]
    rows += [rows[0]] * 500 + [
        (None, "aa"),
        ("", "zz"),
        (generate_language_text(rng, "bb"), None),
    ]
    return local_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, max_examples=240)


def count_hashed_ngrams(text):
    """Count hashed character n-grams of length one to three."""
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        hash_value = 1
        for character in padded[start : start + 3]:
            hash_value = (
                (hash_value ^ hash_value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
            )
            counts[hash_value >> 14] += 1
    return counts


def test_chunking_counts_each_ngram_exactly_once(monkeypatch):
    monkeypatch.setattr(language_id, "_PIECE", 7)
    texts = ["", *("Ab語😀 aab"[: size % 9] * (1 + size // 9) for size in range(40))]
    offsets, features, counts = language_id._count_ngrams(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert dict(zip(features[start:end], counts[start:end])) == count_hashed_ngrams(
            text
        )


def test_scoring_large_text_has_bounded_memory_overhead(model):
    text = pa.array([generate_language_text(random.Random(1), "bb", 15_000) * 1000])
    tracemalloc.start()
    (predictions,) = model._identify(iter([text]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        predictions[0]["lang"].as_py() == "bb"
        and 25e6 < text.nbytes
        and peak < 4 * text.nbytes
    )


def test_scores_match_reference_tf_idf(spark, labelled, model):
    texts = [row.text for row in labelled.collect() if row.text and row.lang]
    doc_freq = Counter(
        feature for text in texts for feature in count_hashed_ngrams(text)
    )
    mixed_text = "kalo akol 语 KAMI imim"
    vector = {
        feature: (1 + math.log(count))
        * (1 + math.log((1 + len(texts)) / (1 + doc_freq[feature])))
        for feature, count in count_hashed_ngrams(mixed_text).items()
    }
    logits = sum(
        vector.get(f, 0) * weights for f, weights in zip(model.features, model.weights)
    )
    exp_logits = np.exp(logits / math.hypot(*vector.values()) / model.temperature)
    prediction = model.predict(
        corpora.create_documents_df(spark, [(1, mixed_text)])
    ).first()
    assert prediction.lang_pred == model.languages[exp_logits.argmax()]
    assert prediction.score == pytest.approx(
        exp_logits.max() / exp_logits.sum(), rel=1e-4
    )


def test_ftrl_matches_published_update_rule():
    learner = Ftrl(epochs=1)
    rng = np.random.default_rng(4)
    examples = [
        Example(rng.permutation(6)[:3], rng.random(3), n % 2) for n in range(30)
    ]
    linear_acc, sq_grad_acc = Counter(), Counter()

    def get_weight(key):
        thresholded = math.copysign(
            max(abs(linear_acc[key]) - learner.l1, 0), linear_acc[key]
        )
        return -thresholded / (
            (learner.smoothing + math.sqrt(sq_grad_acc[key])) / learner.rate
            + learner.l2
        )

    for i in np.random.default_rng(0).permutation(30):
        pairs, label = list(zip(*examples[i][:2])), examples[i].label
        exp_logits = [
            math.exp(sum(x * get_weight((f, class_id)) for f, x in pairs))
            for class_id in (0, 1)
        ]
        for key, x in [((f, class_id), x) for f, x in pairs for class_id in (0, 1)]:
            gradient = x * (exp_logits[key[1]] / sum(exp_logits) - (key[1] == label))
            norm_delta = math.sqrt(sq_grad_acc[key] + gradient**2) - math.sqrt(
                sq_grad_acc[key]
            )
            linear_acc[key] += gradient - norm_delta / learner.rate * get_weight(key)
            sq_grad_acc[key] += gradient**2
    expected = [
        [get_weight((feature, class_id)) for class_id in (0, 1)] for feature in range(6)
    ]
    np.testing.assert_allclose(learner.fit(examples, 6, 2), expected, atol=1e-5)


def test_ties_are_broken_by_language_sort_order(spark, model):
    zero_weight_model = replace(model, weights=model.weights * 0)
    prediction = zero_weight_model.predict(
        corpora.create_documents_df(spark, [(1, "akol")])
    ).first()
    assert prediction[2:] == ("aa", pytest.approx(1 / 3))


def test_duplicate_texts_do_not_dominate_language_sample(spark):
    rng = random.Random(5)
    rows = [
        (generate_language_text(rng, lang), lang) for lang in ["aa"] * 300 + ["bb"] * 30
    ]
    duplicates_df = spark.range(500_000).selectExpr(f"'{rows[-1][0]}'", "'bb'")
    fitted_model = LanguageModel.fit(
        local_table(spark, rows, "text string, lang string").union(duplicates_df)
    )
    unseen_df = corpora.create_documents_df(
        spark, [(doc_id, generate_language_text(rng, "bb")) for doc_id in range(20)]
    )
    assert fitted_model.keep(unseen_df, ["bb"], above=0.9).count() == 20


def test_max_languages_is_configurable(spark):
    unique_char_expr = "decode(unhex(hex(id + 20000)), 'UTF-16BE')"
    train_df = spark.range(260).selectExpr(
        f"repeat({unique_char_expr}, 9) AS text", "string(id) AS lang"
    )
    with pytest.raises(ValueError, match="max_languages = 256"):
        LanguageModel.fit(train_df)
    fitted_model = LanguageModel.fit(
        train_df, max_examples=10, max_sample_bytes=10, max_languages=260
    )
    assert fitted_model.predict(train_df).filter("lang_pred = lang").count() == 260


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(1)
    examples = [
        Example(np.array([label, 2 + noise]), np.array([1.0, 0.05]), label)
        for label, noise in zip(
            rng.integers(0, 2, 300), rng.integers(0, 50, 300), strict=True
        )
    ]
    weights = Ftrl(l1=0.2).fit(examples, 52, 2)
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (rng.random((5000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_classifies_unseen_texts_in_common_and_rare_languages(spark, model):
    rng = random.Random(2)
    labels = list(SYLLABLES) * 20
    rows = [
        (doc_id, generate_language_text(rng, lang))
        for doc_id, lang in enumerate(labels)
    ]
    predictions = (
        model.predict(corpora.create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == labels
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_model_does_not_depend_on_partitioning(labelled, model):
    refitted = LanguageModel.fit(labelled.repartition(5), max_examples=240)
    assert (
        np.array_equal(refitted.weights, model.weights)
        and refitted.temperature == model.temperature
    )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    long_text = (
        generate_language_text(rng, "cc", 2)
        + "." * 1_000_000
        + generate_language_text(rng, "bb", 100_000)
    )
    texts = [None, "", "12 + 3 = ?", "ελληνικά", long_text, long_text]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, list(enumerate(texts))), "score"
    )
    predictions_df = model.predict(docs).orderBy("doc_id")
    predictions = predictions_df.select("lang_pred", "score").collect()
    assert (
        predictions[:3] == [("und", 0.0)] * 3 and predictions[3].lang_pred in SYLLABLES
    )
    assert predictions[4] == predictions[5] and predictions[4].lang_pred == "bb"
    filtered_df = model.keep(docs)
    assert {(row.doc_id, row.score) for row in filtered_df.collect()} == {
        (4, "score"),
        (5, "score"),
    }
    assert get_physical_plan(filtered_df).count("identify(") == 1
    assert model.keep(docs, ["aa"]).count() == 0
    corpora.assert_conflicting_columns_preserved(predictions_df)


def test_empty_tables(spark, labelled, model):
    assert model.predict(corpora.create_documents_df(spark, [])).collect() == []
    untrained = LanguageModel.fit(labelled.limit(0))
    assert untrained.predict(corpora.create_documents_df(spark, [(1, "kalo")])).first()[
        2:
    ] == ("und", 0.0)


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    rows = read_rows(medium_dir, "documents")
    report = collect_by_key(language_report(spark, medium_dir), "doc_id")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0]
    assert {i for i, row in report.items() if row["held_out"]} == {
        r["doc_id"] for r in held_out
    }
    assert (
        np.mean([report[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out])
        > 0.95
    )

    for row in held_out:
        row["lang"] = "xx"
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    assert collect_by_key(language_report(spark, str(tmp_path)), "doc_id") == report
