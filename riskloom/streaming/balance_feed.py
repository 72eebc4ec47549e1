"""Streaming job that updates look-back features as monthly balances arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct

from riskloom.operators.lookback import lookback_measures
from riskloom.operators.statistics import summarise_weighted
from riskloom.plans.history import ROWS, balances_by_period, tallied_history
from riskloom.plans.history_features import HISTORY_SPECS, PERIODS
from riskloom.session import checkpoint, resolve_output_folder
from riskloom.sources.folders import compute_fingerprint
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, LOAN, MONTH
from riskloom.sources.stored import KeyedTable
from riskloom.streaming.feeds import AVAILABLE_NOW, Pace

_FREQUENCY_KEYS = (MONTH, *HISTORY_SPECS)


def stream_lookback_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the 16 look-back statistics for every borrower with a report in the long period.

    Each stored row also holds the borrower's report counts per period and level. These few counts
    are updated incrementally, so earlier reports are never reread. A micro-batch reads only the
    stored pages that contain its loans and borrowers.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/lookback_features"
    owners_table = _load_loan_owners(spark, data_dir, f"{job_dir}/owners")
    stream = balances_by_period(pace.read(spark, data_dir, "bureau_balance"), PERIODS)
    schema = _summarise_counts(tallied_history(owners_table.read([]), stream)).schema
    features_table = KeyedTable(
        spark, f"{job_dir}/features", schema, [APPLICANT], bucketed=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Incrementing counts is not idempotent, so skip a batch committed just before a restart.
        tag = f"batch{batch_id}"
        if features_table.last_tag() == tag:
            return
        counts = _merge_counts(tallied_history(owners_table.near(batch), batch))
        if features_table.exists():
            counts = checkpoint(counts)
            stored_counts = features_table.lookup(counts).select(
                APPLICANT, inline("tallies")
            )
            counts = _merge_counts(counts.unionByName(stored_counts))
        features_table.upsert(_summarise_counts(counts), tag)

    pace.run(stream, job_dir, process_batch)
    return features_table.read().drop("tallies")


def _load_loan_owners(spark: SparkSession, data_dir: str, path: str) -> KeyedTable:
    """Return the bucketed loan-to-applicant table, rebuilt only when the bureau files change."""
    loans = read_table(spark, data_dir, "bureau").select(LOAN, APPLICANT)
    owners_table = KeyedTable(
        spark, path, loans.schema, [LOAN], repeats_keys=True, bucketed=True
    )
    fingerprint = compute_fingerprint(spark, [f"{data_dir}/bureau.parquet"])
    if owners_table.last_tag() != fingerprint:
        owners_table.replace(loans, fingerprint)
    return owners_table


def _summarise_counts(counts: DataFrame) -> DataFrame:
    measures = lookback_measures(MONTH, PERIODS, HISTORY_SPECS)
    counts_array = collect_list(struct(*_FREQUENCY_KEYS, ROWS)).alias("tallies")
    return summarise_weighted(counts, [APPLICANT], measures, ROWS, also=[counts_array])


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(APPLICANT, *_FREQUENCY_KEYS).agg(F.sum(ROWS).alias(ROWS))
