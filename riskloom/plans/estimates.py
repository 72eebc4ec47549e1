"""Approximate aggregations for monitoring tables where exact order statistics are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sequence,
    when,
)

from riskloom.functions.columns import all_not_null
from riskloom.operators.joins import salted_join
from riskloom.operators.tables import POSITION, column_name_at_position, to_long
from riskloom.plans.applications import EDUCATION, GENDER, read_clean_applications
from riskloom.plans.history import LEVEL, read_history_rows
from riskloom.plans.history_features import LONG_PERIOD
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, LOAN, MONTH

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14


def approx_cohort_quartiles(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (GENDER, EDUCATION),
    columns: Sequence[str] = ("amt_income_total", "amt_annuity", "ext_source_2"),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate cohort quartiles with mergeable sketches, accurate to ``rank_error`` in rank."""
    long_df = to_long(read_clean_applications(spark, data_dir), keys, columns)
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], int(1 / rank_error))
    return (
        long_df.filter(all_not_null([*keys, "value"]))
        .groupBy(*keys, POSITION)
        .agg(
            column_name_at_position(columns).alias("column_name"),
            count("*").alias("value_count"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(["p25", "p50", "p75"])
            ),
        )
        .drop(POSITION)
    )


def approx_lookback_borrowers(
    spark: SparkSession, data_dir: str, period: int = LONG_PERIOD
) -> DataFrame:
    """Estimate distinct borrower counts, total and delinquent, in each reported month's lookback.

    HyperLogLog sketches are built once per month, then merged over each lookback window.
    """
    history = read_history_rows(spark, data_dir)
    late_borrower = when(col(LEVEL) > 0, col(APPLICANT))
    monthly_sketches = history.groupBy(MONTH).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(APPLICANT, _SKETCH_BITS).alias("borrowers"),
        hll_sketch_agg(late_borrower, _SKETCH_BITS).alias("late_borrowers"),
    )
    return (
        monthly_sketches.withColumn(
            "as_of_month", explode(sequence(MONTH, col(MONTH) + period))
        )
        .groupBy("as_of_month")
        .agg(
            F.max(MONTH).alias("newest_month"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("borrowers")).alias("borrowers"),
            hll_sketch_estimate(hll_union_agg("late_borrowers")).alias(
                "late_borrowers"
            ),
        )
        .filter("newest_month = as_of_month")
        .drop("newest_month")
    )


def approx_heavy_applicants(
    spark: SparkSession, data_dir: str, min_share: float = 0.0004
) -> DataFrame:
    """Find heavy hitters: pooled or misassigned applicants with over ``min_share`` of history rows.

    Reads only ID columns and pre-aggregates reports per loan before the join. This costs no more
    than sketching the joined history, so the counts are exact despite the function name.
    """
    report_counts = read_table(spark, data_dir, "bureau_balance").groupBy(LOAN).count()
    rows_per_applicant = (
        salted_join(read_table(spark, data_dir, "bureau"), report_counts, [LOAN])
        .groupBy(APPLICANT)
        .agg(F.sum("count").alias("estimated_rows"))
    )
    total_rows = rows_per_applicant.agg(F.sum("estimated_rows")).scalar()
    return rows_per_applicant.filter(col("estimated_rows") > total_rows * min_share)
