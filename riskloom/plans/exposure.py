"""Groups of borrowers connected by joint loans, and their indirect exposure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from riskloom.functions.columns import sum_where
from riskloom.functions.status import LEVELS, decode_status
from riskloom.operators.components import connected_components
from riskloom.operators.joins import salted_join
from riskloom.plans.history import recent_balances
from riskloom.plans.history_features import LONG_PERIOD
from riskloom.session import checkpoint
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, LOAN, STATUS

GROUP = "group_id"


def connected_borrower_groups(
    spark: SparkSession, data_dir: str, period: int = LONG_PERIOD
) -> DataFrame:
    """Return each borrower's connected component in the joint-loan graph, and its exposure.

    The group ID is the minimum applicant ID. Each loan is counted once, using its maximum listed
    debt. ``indirect_worst_level`` is the highest level in the period among the group's loans that
    the borrower does not own, or null if those loans have no reports.

    To avoid a self-join of members, loans are counted by worst level. A borrower is exposed to a
    level if the group's count at that level exceeds their own.
    """
    exposures = checkpoint(_read_loan_exposures(spark, data_dir, period))
    components = connected_components(exposures.select(APPLICANT, "first_owner")).toDF(
        APPLICANT, GROUP
    )

    # Attribute each loan to its first owner to avoid double counting in group totals.
    is_first_owner = col(APPLICANT) == col("first_owner")
    borrowers = exposures.groupBy(APPLICANT).agg(
        count_if(is_first_owner).alias("loans"),
        sum_where(is_first_owner, "debt").alias("debt"),
        _count_loans_by_level(is_first_owner).alias("brought"),
        _count_loans_by_level(lit(True)).alias("own"),
    )
    members = borrowers.join(components, APPLICANT, "left")
    members = checkpoint(members.withColumn(GROUP, coalesce(GROUP, APPLICANT)))
    groups = members.groupBy(GROUP).agg(
        count("*").alias("group_members"),
        F.sum("loans").alias("group_loans"),
        F.sum("debt").alias("group_debt"),
        array(*(F.sum(col("brought")[level]) for level in LEVELS)).alias("in_group"),
    )
    indirect_levels = (
        when(col("in_group")[level] > col("own")[level], level) for level in LEVELS
    )
    return salted_join(members, groups, [GROUP]).select(
        APPLICANT,
        GROUP,
        "group_members",
        "group_loans",
        "group_debt",
        greatest(*indirect_levels).alias("indirect_worst_level"),
    )


def _read_loan_exposures(spark: SparkSession, data_dir: str, period: int) -> DataFrame:
    """Return one row per loan and owner, with ``first_owner``, ``debt`` and ``worst`` level."""
    bureau = read_table(spark, data_dir, "bureau")
    reports = recent_balances(read_table(spark, data_dir, "bureau_balance"), period)
    worst_levels = reports.groupBy(LOAN).agg(
        F.max(decode_status(STATUS)).alias("worst")
    )
    loans = bureau.groupBy(LOAN).agg(
        F.min(APPLICANT).alias("first_owner"),
        F.max("amt_credit_sum_debt").alias("debt"),
    )
    owners = bureau.select(LOAN, APPLICANT).distinct()
    return salted_join(
        owners, loans.join(worst_levels, LOAN, "left"), [LOAN], key_rows=bureau
    ).drop(LOAN)


def _count_loans_by_level(condition: Column) -> Column:
    return array(*(count_if(condition & (col("worst") == level)) for level in LEVELS))
