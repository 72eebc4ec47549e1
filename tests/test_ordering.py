"""Test that sliced operators match a single window over each full group."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, row_number

from riskloom.operators.lookback import lookback_trend
from riskloom.operators.ordering import (
    SLICE,
    recency_index,
    running_totals,
    sort_history,
    unbounded_frame,
    cumulative_frame,
    with_slices,
)
from riskloom.sources.inputs import local_table
from tests.support import assert_same_rows, collect_by_key

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def history(spark):
    """Return a skewed DataFrame in which key 5 holds over half of the rows."""
    return spark.range(0, 3000, 1, 6).selectExpr(
        "if(id % 2 = 0, 5, id % 11) AS key",
        "nullif(int(-pmod(hash(id), 20)), -19) AS month",
        "id",
        "pmod(hash(id, 1), 4) AS level",
    )


def test_running_totals(history):
    window = Window.partitionBy("key").orderBy("id")
    expected = history.select(
        "*",
        F.sum("level").over(cumulative_frame(window)).alias("level_so_far"),
        F.sum("level").over(unbounded_frame(window)).alias("level_total"),
        F.max("month").over(cumulative_frame(window)).alias("month_so_far"),
    )
    actual = running_totals(history, ["key"], ["id"], ["level"], maxima=["month"])
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_recency_index_numbers_duplicate_rows_consecutively(history):
    df = history.drop("id")
    window = Window.partitionBy("key").orderBy(desc_nulls_last("month"), "level")
    expected = df.withColumn(
        "recency_index", row_number().over(window).cast("long") - 1
    )
    assert_same_rows(
        recency_index(df, "key", "month", ["level"]).toArrow(), expected.toArrow()
    )


def test_duplicate_rows_are_split_across_slices(spark):
    df = spark.range(0, 6000, 1, 20).select((col("id") * 0).alias("key"))
    sizes = [
        size for _, size in with_slices(df, ["key"]).groupBy(SLICE).count().collect()
    ]
    assert sum(sizes) == 6000
    assert max(sizes) <= 1800


def test_sort_history_puts_null_months_last(history):
    actual = sort_history(history, "key", "month", ["id"]).collect()
    assert actual == sorted(
        actual, key=lambda r: (r.key, r.month is None, -(r.month or 0), r.id)
    )
    assert len(actual) == 3000


@pytest.mark.parametrize("value", ["level", "level / 7 + 100"])
def test_trend_matches_least_squares_slope(history, value):
    df = history.withColumn("value", expr(value))
    actual = collect_by_key(
        lookback_trend(df, "key", "month", "value", [3, 12], ["id"]), "key"
    )
    ordered = df.toPandas().sort_values(["month", "id"], ascending=[False, True])
    for period in (3, 12):
        for key, values in ordered[ordered.month >= -period].groupby("key").value:
            slope = np.polyfit(np.arange(len(values)), values, 1)[0]
            assert actual[key][f"{period}_period_trend_value"] == pytest.approx(
                slope, abs=1e-12
            )


def test_trend_handles_short_series_and_missing_values(spark):
    rows = [
        ("single", 0, 4.0),
        ("stale", -9, 1.0),
        ("gap", 0, 1.0),
        ("gap", -1, float("nan")),
        ("old gap", 0, 1.0),
        ("old gap", -1, 3.0),
        ("old gap", -9, None),
        (None, 0, 1.0),
    ]
    df = local_table(spark, rows, "key string, month int, value double")
    trends = dict(lookback_trend(df, "key", "month", "value", [6], []).collect())
    assert trends == {"single": 0, "stale": None, "gap": None, "old gap": 2}
