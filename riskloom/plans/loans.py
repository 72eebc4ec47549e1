"""Loan-level status transitions, independent of the borrower.

A loan's monthly status is the most severe one reported, so duplicate reports have no effect.
"""

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    max_by,
    sequence,
)

from riskloom.functions.columns import sum_where
from riskloom.functions.series import Series
from riskloom.functions.status import (
    CLOSED,
    STATUS_CODES,
    decode_status,
    severity_to_status,
    status_severity,
)
from riskloom.operators.calendars import find_spells, transition_counts
from riskloom.operators.user_functions import map_values
from riskloom.plans.history import read_balances
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import LOAN, MONTH, STATUS

STATUS_BANDS = {
    None: "missing",
    "X": "unknown",
    "C": "closed",
    "0": "current",
    "1": "late",
    "2": "late",
    "3": "severe",
    "4": "severe",
    "5": "severe",
}


def status_band(status: str | None) -> str:
    """Map a status code to a readable label. Serves as an example scalar UDF."""
    return STATUS_BANDS.get(status, "invalid")


def user_value_function(
    spark: SparkSession,
    data_dir: str,
    func: Callable[[str | None], Any] = status_band,
    return_type: str = "string",
) -> DataFrame:
    """Add a ``status_band`` column by applying ``func`` to each balance report's status."""
    balances = read_table(spark, data_dir, "bureau_balance")
    return balances.withColumn("status_band", map_values(STATUS, func, return_type))


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's spells of consecutive delinquent months.

    A spell is marked ``ended`` if the next month was reported, ``gap`` if only later months were,
    and ``ongoing`` otherwise.
    """
    on_time_severity = STATUS_CODES.index("0")
    level = greatest(status_severity(STATUS) - on_time_severity, lit(0))
    num_levels = len(STATUS_CODES) - on_time_severity
    spells = find_spells(read_balances(spark, data_dir), LOAN, MONTH, level, num_levels)
    return spells.withColumnRenamed("peak_rank", "peak_level")


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and roll rates between consecutive months."""
    balances = read_balances(spark, data_dir)
    transitions = transition_counts(
        balances, LOAN, MONTH, status_severity(STATUS), len(STATUS_CODES)
    )
    origin_total = F.sum("transitions").over(Window.partitionBy("origin"))
    return transitions.select(
        severity_to_status("origin").alias("from_status"),
        severity_to_status("destination").alias("to_status"),
        "transitions",
        (col("transitions") / origin_total).alias("roll_rate"),
    )


def worst_level_probability(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (6, 12)
) -> DataFrame:
    """Estimate each loan's probability of being at the worst level at each horizon.

    Horizons are in months after the loan's latest report. The observed roll rates define a Markov
    chain in which the closed status and the worst level are absorbing states.
    """
    matrix = _transition_matrix(status_roll_rates(spark, data_dir))
    severity = status_severity(STATUS)
    sort_key = col(MONTH).cast("long") * len(STATUS_CODES) + severity
    latest_df = (
        read_balances(spark, data_dir)
        .groupBy(LOAN)
        .agg(max_by(severity, sort_key).alias("now"))
    )
    probabilities = {
        months: np.linalg.matrix_power(matrix, months)[:, -1].tolist()
        for months in horizons
    }
    return latest_df.select(
        LOAN,
        severity_to_status("now").alias("latest_status"),
        *(
            get(lit(probabilities[m]), "now").alias(f"probability_{m}")
            for m in horizons
        ),
    )


def vintage_delinquency_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ever-delinquent share of observed loans by vintage year and months on book."""
    start_month = F.min(MONTH)
    first_late_month = Series(MONTH, decode_status(STATUS) > 0).min()
    loan_counts = (
        read_balances(spark, data_dir)
        .groupBy(LOAN)
        .agg(
            floor(start_month / 12).cast("int").alias("vintage"),
            (F.max(MONTH) - start_month).alias("last_seen"),
            (first_late_month - start_month).alias("first_late"),
        )
        .groupBy("vintage", "last_seen", "first_late")
        .count()
    )
    ever_late = col("first_late") <= col("months_on_book")
    return (
        loan_counts.withColumn("months_on_book", explode(sequence(lit(0), "last_seen")))
        .groupBy("vintage", "months_on_book")
        .agg(
            F.sum("count").alias("loans"),
            sum_where(ever_late, "count").alias("late_loans"),
        )
        .withColumn("late_share", col("late_loans") / col("loans"))
    )


def _transition_matrix(roll_rates: DataFrame) -> np.ndarray:
    """Build the transition matrix over ``STATUS_CODES``, collecting at most one row per pair."""
    matrix = np.zeros((len(STATUS_CODES), len(STATUS_CODES)))
    for row in roll_rates.collect():
        if row.from_status not in (CLOSED, STATUS_CODES[-1]):
            origin, destination = map(
                STATUS_CODES.index, (row.from_status, row.to_status)
            )
            matrix[origin, destination] = row.roll_rate
    is_absorbing = ~matrix.any(axis=1)
    return matrix + np.diag(is_absorbing)
