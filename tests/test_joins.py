"""Tests for join operators: parity with Spark joins, hot key salting and broadcast size limits."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from riskloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_history_to_accounts,
    has_hot_value,
    join_group_stats,
    salted_join,
)
from riskloom.plans.history import history_rows, tallied_history
from tests.support import assert_same_rows, get_physical_plan, session_settings

# Use many shuffle partitions and disable AQE skew handling so Spark does not rebalance them.
NO_AQE_SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture
def unaided(spark, at_scale):
    with session_settings(spark, NO_AQE_SKEW_JOIN_CONF):
        yield


def count_rows_per_partition(df):
    return dict(df.groupBy(spark_partition_id()).count().collect())


def get_max_partition_fraction(df):
    row_counts = count_rows_per_partition(df).values()
    return max(row_counts) / sum(row_counts)


def create_skewed_df(spark, num_rows, hot_every, value_col):
    """Create ``num_rows`` rows where one in ``hot_every`` has key 0 and other keys are unique."""
    ids_df = spark.range(0, num_rows, 1, 8)
    return ids_df.selectExpr(
        f"if(id % {hot_every} = 0, 0, id) AS key", f"id AS {value_col}"
    )


@pytest.fixture
def rows(spark):
    """Return skewed rows: 1/3 are identical, 1/6 share another key and 1/6 have a null key."""
    key_expr = "CASE WHEN id % 6 < 2 THEN -1 WHEN id % 6 = 2 THEN -2 WHEN id % 6 > 3 THEN id % 500 END"
    ids_df = spark.range(0, 30000, 1, 24)
    return ids_df.selectExpr(f"{key_expr} AS key", "if(id % 6 < 2, 0, id) AS payload")


@pytest.fixture
def partners(spark):
    ids_with_duplicates = (
        spark.range(-2, 700)
        .union(spark.range(-1, 30))
        .filter("id NOT BETWEEN 100 AND 150")
    )
    return ids_with_duplicates.selectExpr("nullif(id, 7) AS key", "id * 2 AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(at_scale, rows, partners, how):
    assert_same_rows(
        salted_join(rows, partners, ["key"], how).toArrow(),
        rows.join(partners, "key", how).toArrow(),
    )


def test_salted_join_distributes_hot_and_null_keys(spark, at_scale, rows, partners):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        joined_df = salted_join(rows, partners.distinct(), ["key"], "left")
        row_counts = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(row_counts) < 0.12 * sum(row_counts)


def test_hot_key_sampling_is_deterministic(unaided, rows, partners):
    first, second = (
        count_rows_per_partition(salted_join(rows, partners, ["key"], "left"))
        for _ in range(2)
    )
    assert first == second


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_handles_hot_keys_on_either_or_both_sides(spark, unaided, how):
    """Key 1 is hot on both sides, 2 and 3 on one side, and 4, 5 and null are hot but unmatched."""

    def create_join_input(hot_keys, rare_key, value_col):
        key_expr = f"if(id % 5 < 4, get(array({hot_keys}), int(id % 5)), if(id = 4, {rare_key}, 9 + id * {rare_key}))"
        return spark.range(0, 2500, 1, 6).selectExpr(
            f"{key_expr} AS key", "'x' AS part", f"id {value_col}"
        )

    left = create_join_input("1, 2, 4, NULL", 3, "payload")
    right = create_join_input("1, 3, 5, NULL", 2, "detail")
    joined_df = salted_join(left, right, ["key", "part"], how, many_partners=True)
    assert "_cell" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df.toArrow(), left.join(right, ["key", "part"], how).toArrow()
    )


@pytest.mark.parametrize(
    "reports_every, listings_every, size",
    [(60000, 2, 60000), (2, 60000, 60000), (3, 3, 4500), (250, 250, 250000)],
    ids=["often listed", "often reported", "both", "only the pairs stand out"],
)
def test_account_join_distributes_hot_loan_across_partitions(
    spark, unaided, reports_every, listings_every, size
):
    history = create_skewed_df(spark, size, reports_every, "report")
    accounts = create_skewed_df(spark, size, listings_every, "owner")
    salted_df = join_history_to_accounts(history, accounts, "key")
    unsalted_df = history.join(accounts, "key", "right")
    assert (
        get_max_partition_fraction(unsalted_df) > 1 / 3
        and get_max_partition_fraction(salted_df) < 0.15
    )
    checksum_aggs = count("*"), F.sum(F.hash("key", "report", "owner"))
    assert (
        salted_df.agg(*checksum_aggs).first() == unsalted_df.agg(*checksum_aggs).first()
    )


@pytest.mark.parametrize("padded", [False, True])
@pytest.mark.parametrize("build", [tallied_history, history_rows])
def test_history_partitions_are_balanced_for_skewed_loans(
    spark, unaided, build, padded
):
    loans = create_skewed_df(spark, 60000, 2, "sk_id_curr").toDF(
        "sk_id_bureau", "sk_id_curr"
    )
    balances = spark.range(50).selectExpr(
        "id sk_id_bureau", "0 months_balance", "'1' status"
    )
    row_counts = count_rows_per_partition(
        build(loans, balances, padded=padded)
    ).values()
    assert sum(row_counts) == (60000 if padded else 30025)
    assert max(row_counts) < 0.15 * sum(row_counts)


def test_hot_value_is_detected_in_any_column(spark):
    df = create_skewed_df(spark, 30000, 10, "other")
    assert has_hot_value(df, ["other", "key"])
    assert not has_hot_value(df, ["other"]) and not has_hot_value(df.limit(0), ["key"])


def test_join_without_hot_keys_does_not_replicate_rows(spark, unaided):
    small_df, large_df = (spark.range(size).toDF("key") for size in (300, 30000))
    assert "Generate" not in get_physical_plan(
        salted_join(large_df, small_df, ["key"], many_partners=True)
    )


def test_salted_join_rejects_full_outer_join(rows, partners):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, partners, ["key"], "full")


def test_lookup_size_is_measured_in_bytes(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert Lookup.of(
            spark.range(10).withColumn("text", lit("short"))
        ).fits_broadcast
        assert not Lookup.of(
            spark.range(10).withColumn("text", lit("x" * 1000))
        ).fits_broadcast
        assert not Lookup.of(spark.range(1000)).fits_broadcast
        assert Lookup.of(spark.range(0)).fits_broadcast


@pytest.mark.parametrize("limit, shuffled", [("1000000", False), ("10", True)])
def test_group_stats_are_broadcast_only_within_size_limit(
    spark, at_scale, rows, limit, shuffled
):
    stats = rows.groupBy("key").count()
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = join_group_stats(rows.select("payload", "key"), stats, ["key"])
    assert ("Exchange hashpartitioning" in get_physical_plan(joined_df)) == shuffled
    expected_df = rows.join(stats, "key", "left").select("payload", "key", "count")
    assert_same_rows(joined_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("key", ["loan.id", "_rows", "_cells", "_is_partner", "count"])
def test_salted_join_supports_any_join_key_name(spark, unaided, key):
    history = create_skewed_df(spark, 6000, 2, "report").toDF(key, "report.no")
    accounts = spark.range(50).selectExpr("id", "id * 2").toDF(key, "owner.id")
    salted_df = join_history_to_accounts(history, accounts, key)
    assert "Generate" in get_physical_plan(salted_df) and has_hot_value(history, [key])
    assert_same_rows(
        salted_df.toArrow(), history.join(accounts, key, "right").toArrow()
    )


def test_salted_join_preserves_columns_that_collide_with_salt_names(spark, unaided):
    history = create_skewed_df(spark, 6000, 2, "_cell").selectExpr(
        "*", "7 _LINES", "8 _row_copies"
    )
    accounts = spark.range(50).selectExpr(
        "id key", "id _columns", "5 _partner_copies", "6 __cell"
    )
    salted_df = join_history_to_accounts(history, accounts, "key")
    unsalted_df = history.join(accounts, "key", "right")
    assert (
        "Generate" in get_physical_plan(salted_df)
        and salted_df.columns == unsalted_df.columns
    )
    assert_same_rows(salted_df.toArrow(), unsalted_df.toArrow())


def test_join_group_stats_supports_dotted_column_names(spark):
    df = spark.range(4).selectExpr("id % 2 AS `branch.code`", "id AS `loan.size`")
    stats = df.groupBy("`branch.code`").agg(F.max("`loan.size`").alias("loan.max"))
    joined_df = join_group_stats(df, stats, ["branch.code"])
    assert joined_df.columns == ["branch.code", "loan.size", "loan.max"]
    assert sorted(joined_df.collect()) == [(0, 0, 2), (0, 2, 2), (1, 1, 3), (1, 3, 3)]
