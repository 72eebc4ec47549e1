"""Combine the application and history features into the model training table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import quoted
from riskloom.plans.applications import (
    RECIPES,
    ROW_FEATURES,
    TYPE,
    engineer_applications,
    read_applications,
)
from riskloom.plans.history import history_session
from riskloom.plans.history_features import add_history_features
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, NUMERIC_COLUMNS, TARGET, TEXT_COLUMNS


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's label (null for test rows) and both jobs' 196 numeric columns."""
    spark = history_session(spark, data_dir)
    applications = read_applications(spark, data_dir).drop(TYPE)
    # Join the history first so that rows are shuffled while they are still narrow.
    with_history = add_history_features(
        applications,
        read_table(spark, data_dir, "bureau"),
        read_table(spark, data_dir, "bureau_balance"),
    )
    history_columns = with_history.columns[len(applications.columns) :]
    features = engineer_applications(with_history)
    application_columns = [
        name
        for name in features.columns
        if name not in (*history_columns, *TEXT_COLUMNS)
    ]
    return features.selectExpr(*map(quoted, [*application_columns, *history_columns]))


def feature_families(df: DataFrame) -> dict[str, str]:
    """Map each ``training_table`` feature to its family: ``row``, ``cohort`` or ``history``."""
    cohort_prefixes = tuple(name for recipe in RECIPES for name in recipe.features())

    def get_family(name: str) -> str:
        if name in NUMERIC_COLUMNS or name in ROW_FEATURES:
            return "row"
        return "cohort" if name.startswith(cohort_prefixes) else "history"

    return {
        name: get_family(name) for name in df.columns if name not in (APPLICANT, TARGET)
    }
