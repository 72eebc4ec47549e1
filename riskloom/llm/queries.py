"""Queries that run the operators on a data directory's tables, reporting long texts as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from riskloom.llm.bpe import BpeTokenizer
from riskloom.llm.chat_formatting import format_chats
from riskloom.llm.decontamination import BenchmarkIndex
from riskloom.llm.documents import read_corpus_table
from riskloom.llm.fill_in_middle import FillInMiddle
from riskloom.llm.jaccard_join import jaccard_join
from riskloom.llm.language_id import LanguageModel
from riskloom.llm.lm_scoring import score_documents
from riskloom.llm.sharding import ShardTable, shard_names
from riskloom.llm.substring_dedup import remove_repeated_windows
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.token_alignment import TokenAligner
from riskloom.session import resolve_output_folder


def repeated_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and report each document's removed word count and output hash."""
    deduped_df = remove_repeated_windows(_read_texts(spark, data_dir))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of 5-word shingles.

    ``count_links`` adds each document's match count, which takes time quadratic in cluster size.
    """
    return jaccard_join(_read_texts(spark, data_dir), count_links=count_links)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with 10-word benchmark windows and the items matched."""
    index = BenchmarkIndex.of(read_corpus_table(spark, data_dir, "benchmark"))
    return index.annotate(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        _sha256(array_join("items", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document's BPE ``token_ids``, with hashes of the IDs and the decoded text."""
    round_trip = BpeTokenizer.load(docs.sparkSession, tokenizer_file).round_trip("text")
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        _array_size("coded.token_ids").alias("n_tokens"),
        "coded.ids_sha256",
        _sha256("coded.decoded").alias("decoded_sha256"),
        "coded.token_ids",
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with hashes of the IDs and the decoded text."""
    return tokenized(_read_texts(spark, data_dir), tokenizer_file).drop("token_ids")


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the maximal logged conversations as training texts with loss masks."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` rows.

    One fifth of the rows are held out based on the ID's checksum, as are all rows with a null ID.
    """
    fold = zeroifnull(crc32(col("doc_id").cast("string")) % 5)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold == 0
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents sharded by ID, then read them back with a ``shard`` column."""
    docs = read_corpus_table(spark, data_dir, "documents")
    table = ShardTable.fill(shard_names(shards))
    return table.write(docs, f"{resolve_output_folder(spark, output_dir)}/shards")


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte windows and report each document's removed byte count and output hash."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fluency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained without the ``held_out`` rows.

    One seventh of the rows are held out based on the ID's checksum, as are all rows with a null ID.
    """
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 7 == 2, lit(True))
    docs = _read_texts(spark, data_dir).withColumn("held_out", held_out)
    return score_documents(docs, training=~col("held_out"))


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's infilling split, with hashes of the transformed and restored text."""
    infilling = FillInMiddle()
    return infilling.transform(_read_texts(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256("text").alias("output_sha256"),
        _sha256(infilling.restore()).alias("restored_sha256"),
    )


def alignment_report(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Report each document's token alignment between two tokenizers, with link frequencies."""
    aligned_df = TokenAligner.load(spark, a_file, b_file).weigh_links(
        _read_texts(spark, data_dir)
    )
    count_columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return aligned_df.select("doc_id", *count_columns, "groups_sha256")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array: str) -> Column:
    return size(array).cast("long")


def _sha256(text: Column | str) -> Column:
    return sha2(coalesce(text, lit("")), 256)
