"""Tests for the shard lookup table and shard assignment."""

from collections import Counter
from hashlib import sha256
from itertools import cycle

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from riskloom.llm.queries import sharded_documents
from riskloom.llm.sharding import MAX_SLOTS, ShardTable, shard_names
from tests.llm import corpora
from tests.support import get_physical_plan, read_rows


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    table = ShardTable.fill(shard_names(64))
    assert set(Counter(table.owners).values()) == {1024, 1025}
    assert ShardTable.fill(reversed(shard_names(64))) == table


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(ShardTable.fill({"a": 1, "b": 3, "c": 6}, slots=1009).owners)
    assert [slot_counts[shard] for shard in "abc"] == pytest.approx(
        [101, 303, 605], abs=1
    )


def test_adding_shard_causes_near_minimal_reassignment():
    before, after = (ShardTable.fill(shard_names(count)) for count in (64, 65))
    assert 1 / 66 < before.moved_share(after) < 1.5 / 65


@pytest.mark.parametrize(
    "shards, slots",
    [([], 7), (["a"], 9), ("abc", 2), ({"a": 0}, 7), (["a"], MAX_SLOTS + 30)],
)
def test_rejects_invalid_shard_configuration(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_assigns_rows_to_slot_owner_without_shuffle(spark, at_scale):
    table = ShardTable.fill(shard_names(5), slots=101)
    rows = [*corpora.generate_corpus_with_duplicates(1), (900, "x" * 500_000)]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, rows), "slot", "row"
    )
    sharded_df = table.place(docs)
    hashed_rows = sharded_df.withColumn(
        "hash", expr("xxhash64(coalesce(string(doc_id), ''))")
    ).collect()
    assert all(row.shard == table.owners[row.hash % 101] for row in hashed_rows)
    assert corpora.sort_rows(row[:2] for row in hashed_rows) == corpora.sort_rows(rows)
    corpora.assert_conflicting_columns_preserved(sharded_df, but=("shard",))
    assert "Exchange hash" not in get_physical_plan(sharded_df)


def test_shard_assignment_matches_brute_force(spark):
    shards, owners = shard_names(5), [None] * 101
    for shard, _ in zip(cycle(shards), range(101)):
        digest = sha256(shard.encode()).hexdigest()
        slot = int(digest[:16], 16) % 101
        step = int(digest[16:32], 16) % 100 + 1
        while owners[slot]:
            slot = (slot + step) % 101
        owners[slot] = shard

    def get_expected_shard(key):
        hash_value = xxh64_intdigest(b"" if key is None else str(key).encode(), 42)
        return owners[(hash_value if hash_value < 2**63 else hash_value - 2**64) % 101]

    rows = corpora.generate_corpus_with_duplicates(2)
    actual = (
        ShardTable.fill(shards, slots=101)
        .place(corpora.create_documents_df(spark, rows))
        .collect()
    )
    expected = ((doc_id, text, get_expected_shard(doc_id)) for doc_id, text in rows)
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)


def test_write_handles_empty_table_and_rejects_existing_path(spark, tmp_path):
    table = ShardTable.fill(["a"], slots=7)
    path = str(tmp_path / "shards")
    assert table.write(corpora.create_documents_df(spark, []), path).collect() == []
    with pytest.raises(AnalysisException, match="exists"):
        table.write(corpora.create_documents_df(spark, []), path)


def test_sample_corpus_round_trips_through_shards(spark, medium_dir, tmp_path):
    sharded = sharded_documents(spark, medium_dir, str(tmp_path), shards=4).toArrow()
    rows = sorted(read_rows(medium_dir, "documents"), key=lambda row: row["doc_id"])
    assert sharded.sort_by("doc_id").drop_columns("shard").to_pylist() == rows
    sizes = Counter(sharded["shard"].to_pylist())
    assert [sizes[shard] for shard in shard_names(4)] == pytest.approx(
        [len(rows) / 4] * 4, rel=0.2
    )
