"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from riskloom.llm.decontamination import BenchmarkIndex
from riskloom.llm.documents import (
    read_corpus_table,
    read_or_materialize,
    pack_passthrough_columns,
    restore_passthrough_columns,
)
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.language_id import LanguageModel
from riskloom.llm.queries import tokenized
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.session import resolve_output_folder
from riskloom.sources.folders import compute_fingerprint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are in one of the corpus languages with probability above 0.5.

    The model is trained on the labelled rows of ``documents`` in ``sf_dir``. Texts that are null or
    contain no letters are dropped. Rows are not dropped for being duplicates or for having a null
    ``lang`` or ``doc_id``.
    """
    return LanguageModel.fit(read_corpus_table(spark, sf_dir, "documents")).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each near-duplicate cluster.

    Identical rows are deduplicated. Null and empty texts belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in a document with a lower id.

    Documents reduced to whitespace are dropped. Those with nothing removed, including null and
    empty texts, pass through unchanged. Rows that share an id are not deduplicated against each
    other. ``n_chars``, if present, is recomputed for modified documents.
    """
    length_types = {"n_chars": "long"} if "n_chars" in docs.columns else {}
    deduped_df = remove_repeated_bytes(
        pack_passthrough_columns(docs, doc_id="long", text="string", **length_types)
    )
    is_unchanged = col("n_removed") == 0
    length_exprs = {
        name: when(is_unchanged, col(name)).otherwise(length("text"))
        for name in length_types
    }
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return restore_passthrough_columns(
        filtered_df, docs, {"doc_id": "doc_id", "text": "text"} | length_exprs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a ``benchmark`` item, or a whole shorter item.

    Each row is evaluated on its text only. Null and empty texts are kept.
    """
    return BenchmarkIndex.of(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).remove_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids and digests of the ids and the decoded text.

    Null and empty texts have no tokens. ``doc_id`` is the only input column retained.
    """
    return tokenized(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage's output as Parquet.

    Outputs are written to ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Rerunning with the same ``output_dir`` resumes after the last
    completed stage, unless the input files have changed.
    """
    checkpoint_dir = resolve_output_folder(spark, output_dir)
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    fingerprint = compute_fingerprint(spark, input_paths, [name for name, _ in STAGES])[
        :16
    ]
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_or_materialize(
            spark,
            f"{checkpoint_dir}/{name}",
            fingerprint,
            partial(stage, spark, docs, sf_dir),
        )
    return docs
