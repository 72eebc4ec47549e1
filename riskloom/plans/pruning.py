"""Feature selection that drops sparse, constant and highly correlated features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from riskloom.functions.columns import is_finite, quoted
from riskloom.operators.association import pairwise_correlations
from riskloom.operators.tables import POSITION, to_long
from riskloom.plans.applications import TYPE
from riskloom.plans.training_table import feature_families, training_table
from riskloom.session import checkpoint, resolve_output_folder
from riskloom.sources.inputs import local_table
from riskloom.sources.schemas import APPLICANT, TARGET
from riskloom.sources.stored import overwrite_table

# A feature is treated as constant if its range is within this floating-point tolerance.
CONSTANT_SPAN = 1e-9

_VERDICT_SCHEMA = (
    "feature_name string, feature_position int, finite_count bigint,"
    " verdict string, covered_by string, correlation double"
)


def redundant_feature_pruning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_values: int = 30,
    max_correlation: float = 0.95,
) -> DataFrame:
    """Write the pruned application and history features, and report why each was kept or dropped."""
    features = checkpoint(training_table(spark, data_dir))
    verdicts = classify_features(
        features, list(feature_families(features)), min_values, max_correlation
    )
    selected_cols = (
        quoted(name) for name, _, _, verdict, *_ in verdicts if verdict == "kept"
    )
    pruned_df = features.selectExpr(
        APPLICANT, f"int({TARGET} IS NOT NULL) AS {TYPE}", *selected_cols
    )
    overwrite_table(
        pruned_df, f"{resolve_output_folder(spark, output_dir)}/pruned_features"
    )
    return local_table(spark, verdicts, _VERDICT_SCHEMA)


def classify_features(
    df: DataFrame, feature_names: Sequence[str], min_values: int, max_correlation: float
) -> list[tuple]:
    """Classify features in order by their finite values, returning one ``_VERDICT_SCHEMA`` row each.

    The first matching rule applies: ``sparse`` with fewer than ``min_values`` values, ``constant``
    with a range within ``CONSTANT_SPAN``, ``redundant`` if the absolute correlation with an earlier
    kept feature exceeds ``max_correlation`` over at least ``min_values`` rows, otherwise ``kept``.
    Spark scans the data twice and collects only one row per feature or highly correlated pair.
    """
    finite_by_feature = (
        to_long(df, [], feature_names).filter(is_finite("value")).groupBy(POSITION)
    )
    feature_stats = finite_by_feature.agg(
        struct(count("*"), F.max("value") - F.min("value"))
    )
    stats_by_position = dict(feature_stats.collect())
    correlated_pairs = pairwise_correlations(df, feature_names, CONSTANT_SPAN).filter(
        (col("pair_count") >= min_values) & (F.abs("correlation") > max_correlation)
    )
    correlations = {
        frozenset((a, b)): value for a, b, _, value in correlated_pairs.collect()
    }

    verdicts, selected_features = [], []
    for position, name in enumerate(feature_names):
        finite_count, value_range = stats_by_position.get(position, (0, 0.0))
        pairs = ((other, frozenset((other, name))) for other in selected_features)
        correlated = [
            (other, correlations[pair]) for other, pair in pairs if pair in correlations
        ]
        if finite_count < min_values:
            verdict = ("sparse", None, None)
        elif value_range <= CONSTANT_SPAN:
            verdict = ("constant", None, None)
        elif correlated:
            verdict = ("redundant", *correlated[0])
        else:
            verdict = ("kept", None, None)
            selected_features.append(name)
        verdicts.append((name, position + 1, finite_count, *verdict))
    return verdicts
