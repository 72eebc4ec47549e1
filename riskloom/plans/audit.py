"""Audit how features change when the update feeds are upserted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.changes import count_changes
from riskloom.plans.applications import engineer_applications, read_applications
from riskloom.plans.history_features import add_history_features
from riskloom.plans.updates import application_updates_upsert, balance_updates_upsert
from riskloom.session import resolve_output_folder, run_concurrently
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT


def feature_rebuild_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Rebuild all 174 features after upserting the update feeds, and count changes per feature.

    Cohort statistics are also rebuilt, so features can change for applicants with no update. The
    merged tables are written to ``output_dir``. Upserts never delete applicants, so each feature's
    five counts (see ``count_changes``) sum to the number of applicants after the upsert.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    new_balances = balance_updates_upsert(spark, data_dir, output_folder)
    # Reuse the upsert's session for the feature builds; it is already sized for the report count.
    spark = new_balances.sparkSession
    old_applications = read_applications(spark, data_dir)
    loans, old_balances = (
        read_table(spark, data_dir, name) for name in ("bureau", "bureau_balance")
    )
    new_applications, old_features = run_concurrently(
        spark,
        partial(application_updates_upsert, spark, data_dir, output_folder),
        partial(engineer_applications, old_applications),
    )

    def count_feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
        feature_columns = before.drop(*old_applications.columns).columns
        return count_changes(before, after, APPLICANT, feature_columns, tolerance)

    application_changes = count_feature_changes(
        old_features, engineer_applications(new_applications)
    )
    history_changes = count_feature_changes(
        add_history_features(old_applications.select(APPLICANT), loans, old_balances),
        add_history_features(new_applications.select(APPLICANT), loans, new_balances),
    )
    report = application_changes.union(history_changes).drop("removed")
    return report.withColumnRenamed("column_name", "feature_name")
