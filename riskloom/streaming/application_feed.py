"""Streaming jobs for new and resubmitted applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cohorts import (
    MEMBER_COUNT,
    CohortAggregation,
    add_cohort_deviations,
    group_aggregate,
)
from riskloom.operators.joins import Lookup
from riskloom.operators.tables import sentinel_to_null
from riskloom.plans.applications import (
    EDUCATION,
    OCCUPATION,
    OCCUPATION_RECIPE,
    NULL_SENTINELS,
    row_features,
)
from riskloom.plans.updates import CohortStore
from riskloom.session import resolve_output_folder
from riskloom.sources.inputs import local_table, read_table
from riskloom.sources.schemas import APPLICANT, NUMERIC_COLUMNS
from riskloom.sources.stored import EventLog, KeyedTable
from riskloom.streaming.feeds import AVAILABLE_NOW, Pace

LIVE_RECIPE = CohortAggregation(
    [EDUCATION, OCCUPATION],
    [("amt_credit", "mean"), ("amt_annuity", "max"), ("ext_source_2", "mean")],
    label="",
)


def stream_application_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute row features and deviations from occupation means for each incoming application.

    The occupation means come from the training applications and are persisted on the first run.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/application_features"
    train = read_table(spark, data_dir, "application_train")
    train_means = group_aggregate(train, OCCUPATION_RECIPE).drop(MEMBER_COUNT)
    means_table = KeyedTable(
        spark, f"{job_dir}/occupation_means", train_means.schema, [OCCUPATION]
    )
    if not means_table.exists():
        means_table.replace(train_means)
    means_lookup = Lookup.of(means_table.read())

    def build_features(applications: DataFrame) -> DataFrame:
        with_means = means_lookup.attach(
            applications.withColumns(row_features()), [OCCUPATION]
        )
        return add_cohort_deviations(with_means, [OCCUPATION_RECIPE]).drop(
            OCCUPATION, *NUMERIC_COLUMNS
        )

    stream = sentinel_to_null(
        pace.read(spark, data_dir, "application_updates"), NULL_SENTINELS
    )
    stream = stream.select(
        "update_id", APPLICANT, "submitted_at", OCCUPATION, *NUMERIC_COLUMNS
    )
    schema = build_features(local_table(spark, [], stream.schema)).schema
    feature_log = EventLog(
        spark, f"{job_dir}/features", schema, "update_id", "submitted_at"
    )
    pace.run(
        stream,
        job_dir,
        lambda batch, _: feature_log.append(build_features(batch.distinct())),
    )
    return feature_log.read().drop("submitted_at")


def stream_cohort_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain cohort statistics over the latest submission of each incoming applicant."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_cohorts"
    stream = pace.read(spark, data_dir, "application_updates")
    store = CohortStore.open(job_dir, LIVE_RECIPE, stream)
    pace.run(
        stream.select(*store.members.schema.names),
        job_dir,
        lambda batch, _: store.merge(batch),
    )
    return store.statistics()
