"""Early warning model for serious delinquency, backtested on months with known outcomes."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log1p,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.status import CLOSED
from riskloom.models.logistic import FOLD, LABEL, Trial, fit_models, predict_probability
from riskloom.models.scaling import Scaler, feature_array
from riskloom.operators.association import area_under_curve
from riskloom.plans.history import LEVEL, history_rows, history_session, recent_balances
from riskloom.plans.history_features import LONG_PERIOD
from riskloom.session import checkpoint, resolve_output_folder
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, MONTH, STATUS
from riskloom.sources.stored import KeyedTable

AS_OF = "as_of_month"
OUTCOME = "outcome"
PROBABILITY = "late_probability"

_PENALTY = 1e-4
_RECENT_PERIOD = 2

_log = logging.getLogger(__name__)


def delinquency_early_warning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_months: Sequence[int] = (-24, -18, -12, -6, 0),
    horizon: int = 6,
    serious_level: int = 2,
) -> DataFrame:
    """Predict each borrower's probability of serious delinquency within the horizon.

    Returns one row per borrower and as-of month with a report in the twelve-month lookback.
    ``outcome`` is 1 if a report in the next ``horizon`` months reaches ``serious_level``. It is
    null if there are no reports in the horizon, or if the horizon extends past month 0.

    To prevent data leakage, each as-of month has its own logistic model, trained only on earlier
    snapshots whose outcome was known by then. All models are fitted in shared scans. The
    ``back_test`` results for past months are logged and written to ``output_dir``.
    """
    if horizon < 1 or not as_of_months:
        raise ValueError(
            "an early warning needs an as-of month and a horizon of a month or more"
        )
    months = sorted(set(as_of_months))
    train_months = {month - lag * horizon for month in months for lag in (1, 2)}
    snapshots = _build_snapshots(
        spark, data_dir, sorted({*months, *train_months}), horizon, serious_level
    )
    feature_cols = snapshots.drop(APPLICANT, AS_OF, OUTCOME).columns
    features_df = checkpoint(
        snapshots.select(APPLICANT, AS_OF, OUTCOME, feature_array(feature_cols))
    )

    train_df = features_df.filter(isnotnull(OUTCOME)).withColumnsRenamed(
        {OUTCOME: LABEL, AS_OF: FOLD}
    )
    # Fitting a scaler would leak data from later months. The features already have similar scales.
    identity_scaler = Scaler(
        feature_cols, [0.0] * len(feature_cols), [1.0] * len(feature_cols)
    )
    trials = [
        Trial(feature_cols, _PENALTY, last_fold=month - horizon) for month in months
    ]
    models = fit_models(train_df, identity_scaler, trials)

    model_index = array_position(lit(months), col(AS_OF)).cast("int") - 1
    scores = features_df.filter(col(AS_OF).isin(months)).select(
        APPLICANT,
        AS_OF,
        OUTCOME,
        predict_probability(models, model_index).alias(PROBABILITY),
    )
    _report_back_test(
        back_test(scores),
        f"{resolve_output_folder(spark, output_dir)}/early_warning_back_test",
    )
    return scores


def back_test(scores: DataFrame) -> DataFrame:
    """Return the known outcome count, delinquent count and exact ``auc`` per as-of month."""
    labeled_df = scores.filter(isnotnull(OUTCOME))
    return area_under_curve(
        labeled_df, [AS_OF], PROBABILITY, OUTCOME
    ).withColumnsRenamed({"value_count": "outcomes", "positive_count": "late_outcomes"})


def _report_back_test(results: DataFrame, path: str) -> None:
    table = KeyedTable(results.sparkSession, path, results.schema, [AS_OF])
    table.replace(results)
    for month, outcome_count, late_count, auc in sorted(table.read().collect()):
        _log.info(
            "as of month %d: AUC %s, with %d of %d late",
            month,
            auc,
            late_count,
            outcome_count,
        )


def _build_snapshots(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[int],
    horizon: int,
    serious_level: int,
) -> DataFrame:
    """Build each borrower's point-in-time features and later outcome for each of ``months``."""
    spark = history_session(spark, data_dir)
    raw_balances = read_table(spark, data_dir, "bureau_balance")
    balances = recent_balances(raw_balances, LONG_PERIOD - min(months))
    level, age = col(LEVEL), col("age")
    monthly_stats = (
        history_rows(read_table(spark, data_dir, "bureau"), balances)
        .groupBy(APPLICANT, MONTH)
        .agg(
            count("*").alias("reports"),
            count_if(col(STATUS) != CLOSED).alias("open"),
            count_if(level > 0).alias("late"),
            count_if(level >= serious_level).alias("serious"),
            F.sum(level).alias("levels"),
            F.max(level).alias("worst"),
        )
    )
    max_future_level = F.max(when(age < 0, col("worst")))
    outcome = when(col(AS_OF) + horizon <= 0, max_future_level >= serious_level).cast(
        "int"
    )
    features = [column.alias(name) for name, column in _feature_aggregates(age).items()]
    # Repartition before the explode to shuffle a borrower's few rows once, not once per snapshot.
    return (
        monthly_stats.repartition(APPLICANT)
        .withColumn(AS_OF, explode(lit(list(months))))
        .withColumn("age", col(AS_OF).cast("long") - col(MONTH))
        .filter(age.between(-horizon, LONG_PERIOD))
        .groupBy(APPLICANT, AS_OF)
        .agg(F.max(age).alias("age"), outcome.alias(OUTCOME), *features)
        .filter(age >= 0)
        .drop("age")
    )


def _feature_aggregates(age: Column) -> dict[str, Column]:
    """Build aggregates over the full lookback, its recent months and its latest reported month."""
    features = {"months_silent": F.min(when(age >= 0, age)) / LONG_PERIOD}
    for prefix, period in (("long", LONG_PERIOD), ("recent", _RECENT_PERIOD)):
        in_period = age.between(0, period)
        report_count = F.sum(when(in_period, col("reports")))
        features[f"{prefix}_worst"] = zeroifnull(F.max(when(in_period, col("worst"))))
        for name in ("open", "late", "serious", "levels"):
            total = zeroifnull(F.sum(when(in_period, col(name))))
            features[f"{prefix}_{name}_log"] = log1p(total)
            features[f"{prefix}_{name}_mean"] = zeroifnull(
                try_divide(total, report_count)
            )
    for name in ("open", "late", "serious", "worst"):
        features[f"latest_{name}_log"] = log1p(min_by(name, when(age >= 0, age)))
    return features
