"""End-to-end tests for the corpus pipeline, using synthetic documents."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from tests.llm import corpora
from tests.llm.test_language_id import generate_language_text

EXTRA_COLUMNS = [*corpora.CONFLICTING_COLUMNS, "score", "n_removed", "row"]
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
    + [("n_chars", pa.int64()), *((name, pa.string()) for name in EXTRA_COLUMNS)]
)


def run_pipeline_on_docs(spark, data_dir, docs, benchmark_text):
    """Run the pipeline and return its result rows and each stage's output table."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": text and len(text) or None,
        }
        | {name: name for name in EXTRA_COLUMNS}
        for doc_id, text, lang in docs
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    items = pa.table({"item_id": [1, None], "text": [benchmark_text, None]})
    pq.write_table(items, data_dir / "benchmark.parquet")
    result = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out")).collect()
    return result, [
        pq.read_table(data_dir / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("pipeline")


@pytest.fixture(scope="module")
def planted(spark, planted_dir):
    rng = random.Random(1)
    docs = [
        (n, generate_language_text(rng, lang, 800), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    benchmark_text = generate_language_text(rng, "aa", 100)
    docs += [(100, None, "aa"), (101, "", None), (102, "12345 ?!", "aa")]
    docs += [(200, docs[0][1], "aa"), (201, docs[1][1] + " akol", "bb"), docs[2]]
    docs += [
        (300, f"{generate_language_text(rng, 'aa', 400)}<{docs[4][1][:300]}>", None)
    ]
    docs += [
        (301, docs[6][1][:300], "aa"),
        (400, f"{generate_language_text(rng, 'aa', 400)} {benchmark_text}", "aa"),
    ]
    docs += [
        (None, generate_language_text(rng, "bb", 400), None),
        (500, generate_language_text(rng, "aa", 200_000), "aa"),
    ]
    return docs, *run_pipeline_on_docs(spark, planted_dir, docs, benchmark_text)


def test_each_stage_drops_only_expected_documents(planted):
    docs, _, stages = planted
    ids_by_stage = [
        {doc[0] for doc in docs},
        *(set(stage["doc_id"].to_pylist()) for stage in stages),
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{100, 101, 102}, {200, 201}, {301}, {400}, set()]
    assert stages[1]["doc_id"].to_pylist().count(2) == 1


def test_removes_only_duplicate_passage_and_preserves_columns(planted):
    docs, _, stages = planted
    expected = {doc_id: text for doc_id, text, _ in docs}
    expected[300] = expected[300].partition("<")[0] + "<>"
    assert all(stage.schema.equals(SCHEMA) for stage in stages[:-1])
    for row in stages[3].to_pylist():
        assert (row["text"], row["n_chars"]) == (
            expected[row["doc_id"]],
            len(row["text"]),
        )
        assert all(row[name] == name for name in EXTRA_COLUMNS)


def test_tokens_decode_to_cleaned_texts(planted):
    _, result, stages = planted
    expected = {
        r["doc_id"]: sha256(r["text"].encode()).hexdigest()
        for r in stages[3].to_pylist()
    }
    assert {row.doc_id: row.decoded_sha256 for row in result} == expected


def test_empty_corpus(spark, tmp_path):
    assert run_pipeline_on_docs(spark, tmp_path, [], "an item")[0] == []


def test_resumes_from_failed_stage(spark, planted, planted_dir, tmp_path, monkeypatch):
    started_stages = []

    def wrap_stage(name, stage):
        def run_stage(*args):
            started_stages.append(name)
            df = stage(*args)
            return (
                df.filter(raise_error("stopped").isNull())
                if len(started_stages) == 3
                else df
            )

        return name, run_stage

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(planted_dir), str(tmp_path))
    resumed_rows = corpus_pipeline.run(spark, str(planted_dir), str(tmp_path)).collect()
    assert started_stages == stage_names[:3] + stage_names[2:]
    assert corpora.sort_rows(resumed_rows) == corpora.sort_rows(planted[1])


def test_completed_stages_are_recomputed_when_input_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", lambda _, docs, __: docs)])
    for docs in ([(1, "a", None)], [(1, "a", None), (2, "b", None)]):
        assert len(run_pipeline_on_docs(spark, tmp_path, docs, "an item")[0]) == len(
            docs
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(spark, small_dir, name, stage):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (None, " "), (5, "some words")]
    actual = stage(spark, corpora.create_documents_df(spark, rows), small_dir).collect()
    assert sorted((row.doc_id for row in actual), key=str) == [1, 2, 3, 4, 5, None]
