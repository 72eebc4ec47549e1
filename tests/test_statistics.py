"""Tests for grouped statistics, cohort aggregations and period fractions against exact results."""

from fractions import Fraction
from math import inf, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskloom.functions.series import Series
from riskloom.operators.association import area_under_curve, pairwise_correlations
from riskloom.operators.clipping import clipped_means
from riskloom.operators.cohorts import (
    CohortAggregation,
    add_cohort_features,
    group_aggregate,
)
from riskloom.operators.lookback import ALL_HISTORY, lookback_stats, period_fractions
from riskloom.operators.statistics import STATISTICS, compute_entity_stats
from riskloom.operators.tables import drop_columns, fill_missing
from riskloom.sources.inputs import local_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_by_key,
    session_settings,
)

# Each test case maps a level to its number of occurrences.
FREQUENCY_TABLES = {
    "symmetric": {0: 7 * 10**11 + 1, 2: 12345, 4: 7 * 10**11 + 1},
    "normal tails": {3: 10**12 + 7, 4: 4 * (10**12 + 7), 5: 10**12 + 7},
    "nearly constant": {5: 10**13, 4: 1},
    "small": {0: 2, 1: 1, 3: 1},
}


def compute_exact_moments(counts):
    n = sum(counts.values())
    mean = Fraction(sum(level * count for level, count in counts.items()), n)
    m2, m3, m4 = (
        sum((x - mean) ** k * w for x, w in counts.items()) / n for k in (2, 3, 4)
    )
    return [sqrt(m2 * n / (n - 1)), float(m3) / float(m2) ** 1.5, float(m4 / m2**2 - 3)]


def test_weighted_moments_are_exact_for_trillions_of_rows(spark):
    rows = [
        (key, *entry)
        for key, counts in FREQUENCY_TABLES.items()
        for entry in counts.items()
    ]
    counts_df = local_table(spark, rows, "key string, level int, copies bigint")
    moments = compute_entity_stats(
        counts_df, "key", {"level": ["std", "skew", "kurt"]}, weight="copies"
    )
    for key, *actual in moments.collect():
        assert actual == pytest.approx(
            compute_exact_moments(FREQUENCY_TABLES[key]), rel=1e-12, abs=0
        ), key


def test_weighted_lookback_stats_match_unweighted(spark, at_scale):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 200) AS key",
        "int(-pmod(hash(id), 16)) AS month",
        "if(id % 97 = 1, NULL, pmod(hash(id, 1), 5)) AS level",
    )
    args = ("key", "month", [2, 12], {"level": STATISTICS})
    weighted_df = lookback_stats(df.groupBy(*df.columns).count(), *args, weight="count")
    assert_same_rows(weighted_df.toArrow(), lookback_stats(df, *args).toArrow())


def test_quantiles_of_a_group_that_spans_partitions(spark, at_scale):
    values = np.random.default_rng(1).lognormal(size=2002).round(2)
    df = local_table(spark, [(1, value) for value in values], "key int, x double")
    actual = compute_entity_stats(
        df, "key", {"x": ["median", "iqr"]}, prefix="p_"
    ).first()
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    assert (actual.p_x_median, actual.p_x_iqr) == pytest.approx((median, q3 - q1))


def test_infinite_values_do_not_produce_nan(spark):
    values = [(1, inf), (1, -inf), (2, inf), (2, inf), (2, 1)]
    df = local_table(spark, values, "key int, x double")
    actual = collect_by_key(
        compute_entity_stats(df, "key", {"x": ["mean", "std", "median"]}), "key"
    )
    assert list(actual[1].values()) == [1, None, None, None]
    assert list(actual[2].values()) == [2, inf, None, inf]


def test_constant_series_uses_fallback_skewness_and_kurtosis(spark):
    constant = Series(lit(0.1))
    moments = spark.range(3).agg(constant.skew(), constant.kurt(), constant.skew(None))
    assert tuple(moments.first()) == (0, -3, None)


def test_cohort_aggregations_support_shared_keys_and_any_statistic(spark):
    rows = [("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 9.0), ("b", 2, None), (None, 2, 5.0)]
    df = local_table(spark, rows, "k string, n int, x double")
    aggregations = [
        CohortAggregation(["k"], [("x", "median"), ("x", "sum"), ("n", "max")]),
        CohortAggregation(["k"], [("x", "count")], label="again"),
        CohortAggregation(["n", "k"], [("n", "mean")]),
    ]
    features = [row[2:] for row in add_cohort_features(df, aggregations).collect()]
    assert sorted(features, key=str) == [
        (1, 2, 12, 2, 3, 1),
        (2, 2, 12, 2, 3, 1),
        (5, None, None, None, None, None),
        (9, 2, 12, 2, 3, 2),
        (None, None, 0, 2, 0, 2),
    ]
    cohorts = sorted(map(tuple, group_aggregate(df, aggregations[0]).collect()))
    assert cohorts == [("a", 3, 2, 12, 2), ("b", 1, None, 0, 2)]


@pytest.mark.parametrize(
    "mistake, message",
    [
        (
            lambda df: CohortAggregation(["id"], [("id", "mode")]),
            "unknown statistic mode",
        ),
        (lambda df: CohortAggregation([], [("id", "max")]), "at least one key"),
        (
            lambda df: add_cohort_features(
                df, [CohortAggregation(["id"], [("age", "max")])]
            ),
            "no column age",
        ),
        (
            lambda df: add_cohort_features(
                df, [CohortAggregation(["id"], [("id", "max")])] * 2
            ),
            "repeated",
        ),
        (
            lambda df: compute_entity_stats(df, "id", {"id": ["range"]}),
            "unknown statistic range",
        ),
        (
            lambda df: compute_entity_stats(
                df, "id", {"last_6_a": ["sum"]}, weight="id"
            ),
            "integer",
        ),
        (lambda df: drop_columns(df, ["label"]), "no column label"),
        (lambda df: period_fractions(df, [(6, 12)]), "no twin .* last_12_b"),
        (lambda df: period_fractions(df, [(1, 2)]), "no features"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(spark, mistake, message):
    df = spark.range(1).selectExpr(
        "id", "1d AS last_6_a", "1d AS last_12_a", "1d AS last_12_b"
    )
    with pytest.raises(ValueError, match=message):
        mistake(df)


def test_correlation_handles_large_offsets_and_missing_values(spark):
    rng = np.random.default_rng(2)
    a = 1e9 + rng.normal(size=400)
    b = np.where(rng.random(400) < 0.3, np.nan, a - 1e9 + rng.normal(size=400))
    c = np.where(np.isnan(b), rng.normal(size=400), 0.1)
    df = local_table(spark, zip(a, b, c), "a double, b double, c double").repartition(5)
    actual = {
        row[:2]: row[2:] for row in pairwise_correlations(df, ["c", "b", "a"]).collect()
    }
    valid_mask = ~np.isnan(b)
    expected = np.corrcoef(a[valid_mask] - 1e9, b[valid_mask])[0, 1]
    assert actual["a", "b"] == pytest.approx((valid_mask.sum(), expected), abs=1e-7)
    assert actual["b", "c"] == (valid_mask.sum(), None)


def test_correlation_tracks_min_max_only_while_column_appears_constant(
    spark, monkeypatch
):
    df = spark.range(0, 5000, 1, 1).selectExpr("id AS a", "if(id < 4999, 1, 2) AS b")
    summaries, map_in_arrow = [], type(df).mapInArrow

    def spy_map_in_arrow(*args):
        summaries.append(map_in_arrow(*args))
        return summaries[-1]

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    pairwise_correlations(df, ["a", "b"])
    (moments,) = summaries[0].collect()
    assert moments.rows == 5000
    assert moments.min_a < moments.max_a < 1000
    assert (moments.min_b, moments.max_b) == (1, 2)


@pytest.mark.parametrize("tasks", [1, 3])
def test_correlation_detects_late_and_partial_variation(spark, tasks):
    columns = {
        "varied": "sin(id % 1000)",
        "last_row": "if(id = 2999, 1, 0)",
        "steps": "floor(id / 1000)",
        "creeping": "id * 1e-12",
        "flat": "1 + id * 1e-13",
        "early": "if(id < 1000, cos(id), NULL)",
        "rare": "if(id % 700 = 699, id, double('inf'))",
        "absent": "if(id % 2 = 0, double('nan'), NULL)",
    }
    df = spark.range(0, 3000, 1, tasks).selectExpr(
        *(f"double({sql}) AS {name}" for name, sql in columns.items())
    )
    pdf = df.toArrow().to_pandas()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "400"}
    ):
        actual = pairwise_correlations(df, list(columns), 1e-9).collect()
    assert len(actual) == 21
    for a, b, count, correlation in actual:
        pairs = pdf[[a, b]][np.isfinite(pdf[[a, b]]).all(axis=1)]
        both_vary = (pairs.max() - pairs.min() > 1e-9).all()
        expected = (
            pytest.approx(pairs[a].corr(pairs[b]), abs=1e-9) if both_vary else None
        )
        assert (count, correlation) == (len(pairs), expected), (a, b)
    assert pairwise_correlations(df.limit(0), list(columns)).collect() == []


def test_auc_gives_ties_half_weight(spark, at_scale):
    rng = np.random.default_rng(3)
    scores = rng.integers(40, size=500).astype(float)
    labels = rng.integers(2, size=500)
    rows = [("mixed", *row) for row in zip(scores, labels)] + [
        ("pure", 1.0, 1),
        ("pure", None, 0),
    ]
    df = local_table(spark, rows, "key string, score double, label int")
    actual = collect_by_key(area_under_curve(df, ["key"], "score", "label"), "key")
    pairwise_signs = np.sign(scores[labels == 1, None] - scores[labels == 0])
    assert actual["mixed"]["auc"] == pytest.approx((pairwise_signs.mean() + 1) / 2)
    assert list(actual["pure"].values()) == ["pure", 1, 1, None]


@pytest.mark.parametrize("max_passes, kept", [(0, 43), (2, 41), (30, 40)])
def test_clipping_removes_outliers_iteratively(spark, max_passes, kept):
    rows_with_outliers = [("layered", value) for value in [*range(40), 1e4, 1e9, 1e15]]
    boundary_rows = [("edge", value) for value in [4, *[5] * 17, 6]]
    df = local_table(
        spark,
        [*rows_with_outliers, *boundary_rows, ("single", 3)],
        "key string, x double",
    )
    actual = collect_by_key(clipped_means(df, ["key"], "x", 3, max_passes), "key")
    assert {key: row["kept_count"] for key, row in actual.items()} == {
        "layered": kept,
        "edge": 19,
        "single": 1,
    }
    remaining = [value for _, value in rows_with_outliers[:kept]]
    assert actual["layered"]["clipped_mean"] == pytest.approx(np.mean(remaining))


def test_exact_zero_skewness_of_unweighted_rows_gives_infinite_fraction(spark):
    rows = [(1, 0, 0), (1, -1, 0), (1, -2, 1), (1, -9, 1)]
    df = local_table(spark, rows, "key int, month int, x int").coalesce(1)
    features = lookback_stats(df, "key", "month", [3, 12], {"x": ["skew"]}, exact=True)
    fractions = period_fractions(features, [(3, 12)])
    assert features.select("last_12_x_skew", *fractions).first() == (0, inf)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("values", [[0, 1, 365000], [50000, 50001, 50002]])
def test_exact_moments_reject_values_that_would_overflow(spark, ansi, values):
    df = local_table(
        spark, [(1, value, 1) for value in values], "key int, x int, n int"
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="could overflow|ARITHMETIC_OVERFLOW"):
            compute_entity_stats(df, "key", {"x": ["kurt"]}, weight="n").collect()


def test_all_history_and_finite_periods_share_one_aggregation(spark):
    rows = [(1, 0, 1), (1, -7, 2), (1, None, 4), (2, -50, 8)]
    df = local_table(spark, rows, "key int, month int, x int")
    features = lookback_stats(df, "key", "month", [6, ALL_HISTORY], {"x": ["sum"]})
    assert get_physical_plan(features).count("Exchange") == 1
    assert features.columns == ["key", "last_6_x_sum", "all_installment_x_sum"]
    assert sorted(features.collect()) == [(1, 1, 7), (2, 0, 8)]


def test_fill_missing_handles_numeric_string_and_boolean_columns(spark):
    rows = [(None, None, None, None), (1, float("nan"), "a", True)]
    df = local_table(spark, rows, "a int, b double, c string, d boolean")
    assert fill_missing(df, 0).collect() == [(0, 0.0, "0", False), (1, 0.0, "a", True)]
