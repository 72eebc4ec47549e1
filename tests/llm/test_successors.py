"""Tests for pairing each document with its successor. The small tables are synthetic."""

import pytest
from pyspark.sql.functions import count, spark_partition_id
from xxhash import xxh64_digest

from riskloom.llm.successors import with_next_text
from tests.llm import corpora


def brute_force(rows):
    def sort_key(row):
        tiebreaker = int.from_bytes(xxh64_digest(row[1].encode(), 42), signed=True)
        return row[0] is None, row[0] or 0, tiebreaker

    sorted_rows = sorted(((doc_id, text or "") for doc_id, text in rows), key=sort_key)
    return [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        corpora.generate_corpus_with_duplicates(1),
        [(max(i, 0), f"text {i}") for i in range(-2, 20_000)],
    ],
    ids=["empty", "alone", "many ties", "a tie that the sample misses"],
)
def test_matches_brute_force(spark, rows):
    actual = with_next_text(
        corpora.create_documents_df(spark, rows).repartition(4)
    ).collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(brute_force(rows))


def test_skewed_id_is_spread_across_partitions(spark, at_scale):
    docs_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, NULL, id) doc_id", "string(id) text"
    )
    by_partition = with_next_text(docs_df).groupBy(spark_partition_id())
    partition_sizes = dict(by_partition.agg(count("next_text")).collect())
    assert (
        sum(partition_sizes.values()) == 20_000 and max(partition_sizes.values()) < 8000
    )
