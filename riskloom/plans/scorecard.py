"""An additive, points-based credit scorecard that a loan officer can apply by hand."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    expr,
    get,
    isnotnull,
    lit,
    ln,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.columns import INFINITY, as_double, is_finite, sum_where
from riskloom.models.logistic import FOLD, LABEL, LogisticModel, Trial, fit_models
from riskloom.models.scaling import VALUES, Scaler
from riskloom.operators.joins import Lookup, assemble_features
from riskloom.operators.ordering import running_totals
from riskloom.operators.tables import POSITION, column_name_at_position
from riskloom.plans.applications import read_applications, row_features
from riskloom.plans.history_features import read_level_means
from riskloom.session import checkpoint, resolve_output_folder
from riskloom.sources.inputs import local_table
from riskloom.sources.schemas import APPLICANT, NUMERIC_COLUMNS, TARGET, TEXT_COLUMNS
from riskloom.sources.stored import overwrite_table

_RATIOS = ("payment_rate", "credit_to_income_ratio")
NUMERIC_FEATURES = (*NUMERIC_COLUMNS, *_RATIOS, "last_12_level_mean")
CATEGORICAL_FEATURES = tuple(name for name in TEXT_COLUMNS if name != "officer_note")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Score at 1:1 odds of default, and points deducted each time those odds double (PDO).
EVEN_ODDS_POINTS, DOUBLING_POINTS = 500, 20


def credit_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = 10,
    prior_rows: float = 20.0,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit and write a scorecard, then return each applicant's score and lowest-scoring feature.

    Numeric features are split into ``bins`` equal-frequency bins on the training data. Each
    category gets its own bin, and null and infinite values share one. A bin's weight of evidence
    (WoE) is the log odds of its default rate minus the overall log odds, with the rate smoothed
    towards the overall rate by a pseudo-count of ``prior_rows``. A logistic regression is fitted on
    the WoE values. Bins not seen in training score 0 points.

    The scorecard has one row per bin, with its category in ``text`` or its bounds in ``above`` and
    ``up_to``, plus a row with a null feature name for the base points. All scores are null unless
    the training data contains both classes.
    """
    level_means = read_level_means(spark, data_dir).withColumnRenamed(
        "level_mean", NUMERIC_FEATURES[-1]
    )
    df = read_applications(spark, data_dir).withColumns(row_features(*_RATIOS))
    df = assemble_features(df, [level_means], APPLICANT)
    df = checkpoint(df.select(APPLICANT, TARGET, *FEATURES))
    overall_rate = df.agg(avg(TARGET)).first()[0]
    if overall_rate in (None, 0, 1):
        return df.selectExpr(
            APPLICANT, "double(NULL) AS points", "string(NULL) AS main_reason"
        )

    train = _cells(df.filter(isnotnull(TARGET)))
    rate = (F.sum(TARGET) + prior_rows * overall_rate) / (count("*") + prior_rows)
    woe = (ln(rate / (1 - rate)) - math.log(overall_rate / (1 - overall_rate))).alias(
        "evidence"
    )
    by_bin = _with_bin_bounds(train, bins).groupBy(POSITION, "text", "above", "up_to")
    woe_df = checkpoint(by_bin.agg(woe))
    model = _fit(_with_bin_value(train, woe_df, "evidence"), penalty)
    scorecard = overwrite_table(
        _build_scorecard(woe_df, model),
        f"{resolve_output_folder(spark, output_dir)}/scorecard",
    )
    return apply_scorecard(df, scorecard)


def apply_scorecard(applicants: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Score ``FEATURES`` with a stored scorecard, returning ``points`` and ``main_reason``."""
    base_points = scorecard.filter("feature_name IS NULL").first().points
    position = (array_position(lit(list(FEATURES)), col("feature_name")) - 1).cast(
        "int"
    )
    scored = _with_bin_value(
        _cells(applicants), scorecard.withColumn(POSITION, position), "points"
    )
    points = col("each")
    return (
        scored.groupBy(APPLICANT)
        .agg(_collect_feature_array("points").alias("each"))
        .withColumn(
            POSITION, (array_position(points, array_min(points)) - 1).cast("int")
        )
        .select(
            APPLICANT,
            aggregate(points, lit(base_points), lambda acc, x: acc + x).alias("points"),
            column_name_at_position(FEATURES).alias("main_reason"),
        )
    )


def _cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per applicant and feature, with a finite ``number``, ``text`` or neither."""
    numeric_cols = [
        when(is_finite(as_double(name)), as_double(name)) for name in NUMERIC_FEATURES
    ]
    categorical_cols = [*[lit(None)] * len(NUMERIC_FEATURES), *CATEGORICAL_FEATURES]
    exploded = posexplode_outer(
        arrays_zip(array(*numeric_cols), array(*categorical_cols))
    )
    long_df = df.select(*df.drop(*FEATURES).columns, exploded.alias(POSITION, "cell"))
    return long_df.withColumns({"number": col("cell.0"), "text": col("cell.1")}).drop(
        "cell"
    )


def _with_bin_bounds(long_df: DataFrame, num_bins: int) -> DataFrame:
    """Add each numeric value's bin bounds, using exact per-feature quantiles as bin edges."""
    value_counts = (
        long_df.filter("number IS NOT NULL").groupBy(POSITION, "number").count()
    )
    cumulative_counts = running_totals(value_counts, [POSITION], ["number"], ["count"])
    quantiles = (
        expr(
            f"min(number) FILTER (WHERE {num_bins} * count_so_far >= {i} * count_total)"
        )
        for i in range(1, num_bins)
    )
    bin_edges = array(lit(-INFINITY), *quantiles, lit(INFINITY)).alias("limits")
    with_edges = Lookup.of(cumulative_counts.groupBy(POSITION).agg(bin_edges)).attach(
        long_df, [POSITION]
    )
    return with_edges.withColumns(
        {
            "above": array_max(F.filter("limits", lambda edge: edge < col("number"))),
            "up_to": array_min(F.filter("limits", lambda edge: edge >= col("number"))),
        }
    )


def _with_bin_value(
    long_df: DataFrame, bins_df: DataFrame, value_col: str
) -> DataFrame:
    """Add ``value_col`` from each row's matching bin, defaulting to 0 if no bin matches."""
    bin_list = collect_list(struct("above", "up_to", value_col)).alias("listed")
    join_key = struct(POSITION, "text").alias("kind")
    joined = Lookup.of(bins_df.groupBy(join_key).agg(bin_list)).attach(
        long_df.select("*", join_key), ["kind"]
    )
    numeric_value = col("number")

    def matches_bin(bounds: Column) -> Column:
        in_range = (bounds.above < numeric_value) & (numeric_value <= bounds.up_to)
        return when(numeric_value.isNull(), bounds.above.isNull()).otherwise(in_range)

    return joined.withColumn(
        value_col, zeroifnull(get(F.filter("listed", matches_bin), 0)[value_col])
    )


def _collect_feature_array(value_col: str) -> Column:
    """Aggregate an applicant's ``value_col`` values into an array in ``FEATURES`` order."""
    return array(
        *(sum_where(col(POSITION) == i, value_col) for i in range(len(FEATURES)))
    )


def _fit(long_df: DataFrame, penalty: float) -> LogisticModel:
    examples = long_df.groupBy(APPLICANT, col(TARGET).alias(LABEL)).agg(
        _collect_feature_array("evidence").alias(VALUES), lit(0).alias(FOLD)
    )
    identity_scaler = Scaler(FEATURES, [0.0] * len(FEATURES), [1.0] * len(FEATURES))
    return fit_models(
        checkpoint(examples), identity_scaler, [Trial(FEATURES, penalty)]
    )[0]


def _build_scorecard(woe_df: DataFrame, model: LogisticModel) -> DataFrame:
    scaling_factor = -DOUBLING_POINTS / math.log(2)
    points = get(lit((scaling_factor * model.weights).tolist()), POSITION) * col(
        "evidence"
    )
    feature_name = column_name_at_position(FEATURES).alias("feature_name")
    base_points_rows = [(EVEN_ODDS_POINTS + scaling_factor * model.intercept,)]
    return woe_df.select(
        feature_name, "text", "above", "up_to", points.alias("points")
    ).unionByName(
        local_table(woe_df.sparkSession, base_points_rows, "points double"),
        allowMissingColumns=True,
    )
