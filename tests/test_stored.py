"""Tests for KeyedTable and EventLog, including repeated and interrupted writes."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from riskloom.sources.inputs import local_table
from riskloom.sources.stored import EventLog, KeyedTable
from tests.support import count_scanned_rows

SCHEMA = "key int, value string, version int"
EVENTS_SCHEMA = "id int, at timestamp_ntz"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], max_change_sets=2
    )


def rows(spark, *values):
    return local_table(spark, values, SCHEMA).coalesce(1)


def collect_key_values(df):
    return sorted((row.key, row.value) for row in df.collect())


def test_new_table_is_empty(table):
    assert not table.exists()
    assert table.last_tag() is None
    assert collect_key_values(table.read()) == []


def test_upserts_replace_by_key_and_are_compacted(spark, table):
    table.replace(rows(spark, (1, "a", 0), (1, "a", 0), (2, "b", 0), (2, "b", 0)))
    initial_snapshot = table.read()
    table.upsert(rows(spark, (2, "c", 1), (3, "d", 1)))
    table.upsert(rows(spark, (3, "e", 2)), tag="second-change")
    assert collect_key_values(table.read()) == [(1, "a"), (1, "a"), (2, "c"), (3, "e")]
    assert (table.last_tag(), table.superseded()) == ("second-change", [])

    table.upsert(rows(spark, (1, "f", 3)))
    assert collect_key_values(table.read()) == [(1, "f"), (2, "c"), (3, "e")]
    assert len(table.superseded()) == 3
    assert collect_key_values(initial_snapshot) == [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
    ]


def test_compaction_preserves_rows_and_tag(spark, table):
    table.replace(rows(spark, (1, "a", 0), (2, "b", 0)))
    table.upsert(rows(spark, (2, "c", 1)), tag="latest")
    table.compact()
    assert collect_key_values(table.read()) == [(1, "a"), (2, "c")]
    assert (table.last_tag(), len(table.superseded())) == ("latest", 2)


def test_newer_filters_out_stale_updates(spark, table):
    table.replace(rows(spark, (1, "a", 5), (2, "b", 5), (3, "c", 5), (4, "d", None)))
    updates = rows(
        spark,
        (1, "older", 4),
        (2, "same", 5),
        (3, "x", 6),
        (3, "y", 7),
        (4, "z", 0),
        (5, "new", 0),
    )
    assert collect_key_values(table.newer(updates, ["version"])) == [
        (3, "y"),
        (4, "z"),
        (5, "new"),
    ]


def test_uncommitted_writes_are_not_visible(spark, table, tmp_path):
    table.replace(rows(spark, (1, "a", 0)))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(rows(spark, (1, "b", 1)).filter(raise_error("stopped").isNull()))
    table.upsert(rows(spark, (1, "c", 2)), tag="uncommitted")
    next(tmp_path.glob("*uncommitted/_SUCCESS")).unlink()
    assert collect_key_values(table.read()) == [(1, "a")]

    table.upsert(rows(spark, (2, "d", 3)))
    assert collect_key_values(table.read()) == [(1, "a"), (2, "d")]


def test_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    state_df = spark.range(4_000_000).selectExpr("id AS key", "0 AS value")
    large_table = KeyedTable(
        spark, str(tmp_path), state_df.schema, ["key"], bucketed=True
    )
    large_table.replace(state_df)
    large_table.upsert(state_df.filter("key < 5000").withColumn("value", lit(1)))
    keys = range(7, 4_000_000, 4000)
    actual = large_table.near(
        local_table(spark, [(None,), *((key,) for key in keys)], "key long")
    )
    assert collect_key_values(actual) == [(key, int(key < 5000)) for key in keys]
    assert count_scanned_rows(actual) < 0.08 * 4_000_000
    assert large_table.lookup(state_df.filter("key % 1000 = 0")).count() == 4000


def test_event_log_deduplicates_across_appends(spark, tmp_path):
    log = EventLog(
        spark, str(tmp_path / "log"), StructType.fromDDL(EVENTS_SCHEMA), "id", "at"
    )
    events = [
        (event_id, datetime(2025, 3, 1 + event_id // 2, 23, 59))
        for event_id in range(6)
    ]
    assert log.read().isEmpty()
    for batch in ([], events[:3], events[:3], events[4:], events):
        log.append(local_table(spark, batch, EVENTS_SCHEMA))
    assert sorted(map(tuple, log.read().collect())) == events
