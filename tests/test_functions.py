"""Tests for column functions on edge cases that Spark's built-in operators mishandle or reject."""

from math import copysign, inf, nan

import pytest
from pyspark.errors import PySparkException

from riskloom.functions import rowwise, scalar
from riskloom.functions.status import STATUS_CODES, decode_status, status_severity
from riskloom.sources.inputs import local_table
from tests.support import session_settings


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def evaluate(spark, column, schema, rows):
    return [row[0] for row in local_table(spark, rows, schema).select(column).collect()]


def test_ratio_handles_zero_null_and_non_finite_inputs(spark):
    cases = {
        (6, 4): 1.5,
        (6, 0): inf,
        (-6, 0): -inf,
        (7, -0.0): inf,
        (0, 0): None,
        (None, 0): None,
        (1, None): None,
        (nan, 2): None,
        (inf, inf): None,
    }
    ratios = evaluate(spark, scalar.ratio("a", "b"), "a double, b double", cases)
    assert ratios == list(cases.values())


def test_ratio_normalizes_negative_zero(spark):
    (zero,) = evaluate(spark, scalar.ratio("a", "b"), "a int, b int", [(0, -5)])
    assert copysign(1, zero) == 1


def test_integer_arithmetic_does_not_overflow(spark):
    rows = [(-(2**31), 2**31 - 1)]
    schema = "a int, b int"
    assert evaluate(spark, scalar.smoothed_ratio("a", "b"), schema, rows) == [-1]
    assert evaluate(spark, scalar.difference("a", "b"), schema, rows) == [1 - 2**32]
    assert evaluate(spark, scalar.abs_difference("a", "b"), schema, rows) == [2**32 - 1]


def test_flags_are_never_null(spark):
    rows = [(-3,), (-2,), (None,), (nan,)]
    assert evaluate(spark, scalar.threshold_flag("a", below=-2), "a double", rows) == [
        1,
        0,
        0,
        0,
    ]
    assert evaluate(spark, scalar.equals_flag("a", -2), "a double", rows) == [
        0,
        1,
        0,
        0,
    ]


def test_weighted_sum_is_null_if_any_term_is_null(spark):
    total = scalar.weighted_sum({"a": 2, "b.c": 3})
    assert evaluate(spark, total, "a int, `b.c` double", [(1, 2), (1, None)]) == [
        8,
        None,
    ]


@pytest.mark.parametrize(
    "statistic, expected",
    [
        (rowwise.row_min, [1, 1, 2, 5, None]),
        (rowwise.row_max, [9, 8, 4, 5, None]),
        (rowwise.row_sum, [16, 12, 6, 5, 0]),
        (rowwise.row_mean, [4, 4, 3, 5, None]),
        (rowwise.row_median, [3, 3, 3, 5, None]),
    ],
)
def test_row_statistics_skip_missing_values(spark, statistic, expected):
    rows = [
        (9, 1, 4, 2),
        (8, None, 1, 3),
        (nan, 4, 2, None),
        (None, None, nan, 5),
        (None,) * 4,
    ]
    schema = "a double, b double, c double, d double"
    assert evaluate(spark, statistic(list("abcd")), schema, rows) == expected


def test_statuses_decode_to_levels_and_severities(spark):
    rows = list(zip([*STATUS_CODES, None]))
    assert evaluate(spark, decode_status("s"), "s string", rows) == [
        0,
        0,
        0,
        1,
        2,
        3,
        4,
        5,
        None,
    ]
    assert evaluate(spark, status_severity("s"), "s string", rows) == [*range(8), None]


@pytest.mark.parametrize("status", ["Z", "1.5", "", "x"])
@pytest.mark.parametrize("decode", [decode_status, status_severity])
def test_unknown_status_raises(spark, decode, status):
    with pytest.raises(PySparkException, match=f"invalid status '{status}'"):
        evaluate(spark, decode("s"), "s string", [(status,)])
