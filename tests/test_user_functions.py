"""Tests for scalar and grouped user-defined functions (UDFs)."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from riskloom.operators.statistics import compute_entity_stats
from riskloom.operators.user_functions import (
    DUPLICATE_COUNT,
    GroupSplit,
    apply_per_group,
    map_values,
)
from riskloom.plans.borrowers import user_group_function
from riskloom.plans.history import UNKNOWN_FLAG
from riskloom.plans.history_features import multi_period_lookback_stats
from riskloom.sources.inputs import local_table
from tests.support import assert_same_rows, session_settings


def test_scalar_udf_receives_nulls_and_full_precision_integers(spark):
    large_int = 2**60 + 1
    df = local_table(spark, zip([large_int, None, 3, large_int]), "x bigint")
    actual = df.select(map_values("x", repr, "string"))
    assert [text for (text,) in actual.collect()] == [
        str(large_int),
        "None",
        "3",
        str(large_int),
    ]


def test_scalar_udf_nan_result_becomes_null(spark):
    halved_col = map_values("id", lambda x: x / 2 if x else float("nan"), "double")
    assert [value for (value,) in spark.range(2).select(halved_col).collect()] == [
        None,
        0.5,
    ]


def test_grouped_udf_matches_builtin_statistics(spark, at_scale):
    df = spark.range(50000).selectExpr(
        "nullif(id % 2 * (id % 41), 3) AS key", "id % 7 AS x"
    )

    def summarize_group(group, scale):
        pdf = pd.DataFrame(group)
        assert len(pdf) <= 7
        return {
            "x_sum": (pdf.x * pdf[DUPLICATE_COUNT]).sum() * scale,
            "x_max": pdf.x.max(),
        }

    builtin_stats = compute_entity_stats(df, "key", {"x": ["sum", "max"]})
    expected = builtin_stats.withColumn("x_sum", col("x_sum") * 3)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = apply_per_group(
            df, ["key"], summarize_group, "x_sum bigint, x_max bigint", {"scale": 3}
        )
        assert_same_rows(actual.toArrow(), expected.toArrow())


def test_parameters_are_passed_to_history_udf(spark, awkward_dir):
    features = user_group_function(
        spark, awkward_dir, parameters={"period": 3, "decay": 1.0}
    )
    actual = features.select(
        "sk_id_curr", "row_count", col("decayed_level").alias("level_mean")
    )
    expected = multi_period_lookback_stats(spark, awkward_dir, [3]).select(
        *actual.columns
    )
    assert_same_rows(
        *(df.where("row_count > 0").toArrow() for df in (actual, expected))
    )


def test_grouped_udf_preserves_dtype_and_precision_of_nullable_integers(spark):
    large_int = 2**53 + 1
    rows = [
        (1, large_int, True),
        (2, None, None),
        (3, large_int, False),
        (3, None, None),
    ]
    df = local_table(spark, rows, "key int, x bigint, flag boolean").coalesce(1)

    def describe_group(group):
        x, flag = group["x"], group["flag"]
        return {
            "seen": f"{x.dtype} {flag.dtype} {np.ma.isMA(x)} {sorted(x.tolist(), key=str)}"
        }

    assert dict(
        apply_per_group(df, ["key"], describe_group, "seen string").collect()
    ) == {
        1: "int64 bool False [9007199254740993]",
        2: "int64 bool True [None]",
        3: "int64 bool True [9007199254740993, None]",
    }


def test_group_split_limits_udf_input_size_for_skewed_key(spark):
    df = spark.range(30000).selectExpr(
        "int(id > 0) AS key", "id", "id div 100 AS piece"
    )

    def sum_and_count(group):
        return {"total": group["id"].sum(), "seen": len(group["id"])}

    split = GroupSplit(["piece"], ["sum(total) AS total", "max(seen) AS seen"])
    actual = apply_per_group(
        df, ["key"], sum_and_count, "total bigint, seen int", split=split
    )
    assert sorted(actual.collect()) == [(0, 0, 1), (1, 449985000, 100)]


def test_history_udf_receives_requested_columns(spark, awkward_dir):
    def aggregate_unknowns(history):
        weights = history[DUPLICATE_COUNT] * np.ma.filled(
            history["months_balance"] >= -12, False
        )
        total = weights @ history[UNKNOWN_FLAG]
        row_count = weights.sum()
        return {
            "unknown_sum": total,
            "unknown_mean": total / row_count if row_count else None,
        }

    schema = "unknown_sum bigint, unknown_mean double"
    inputs = ["months_balance", UNKNOWN_FLAG]
    actual = user_group_function(
        spark, awkward_dir, aggregate_unknowns, schema, inputs=inputs, padded=True
    )
    expected = multi_period_lookback_stats(spark, awkward_dir, [12]).select(
        *actual.columns
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())
