"""Cohort-level fits: linear regressions, sigma-clipped means and additive effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from riskloom.functions.columns import all_not_null
from riskloom.functions.scalar import difference
from riskloom.functions.series import trend_slope
from riskloom.models.additive import additive_effects
from riskloom.operators.clipping import clipped_means
from riskloom.operators.joins import join_group_stats
from riskloom.plans.applications import (
    EDUCATION,
    EMPLOYER,
    OCCUPATION,
    read_clean_applications,
)
from riskloom.sources.schemas import APPLICANT


def cohort_annuity_regression(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = (EDUCATION, OCCUPATION)
) -> DataFrame:
    """Regress annuity on credit amount within each cohort and return each applicant's residual.

    A cohort with one distinct credit amount gets a zero slope and its mean annuity as intercept.
    """
    annuity = col("amt_annuity")
    credit = col("amt_credit")
    applications = read_clean_applications(spark, data_dir)
    slope = trend_slope(annuity, credit)
    coefficients = (
        applications.filter(all_not_null([annuity, credit]))
        .groupBy(*keys)
        .agg(
            slope.alias("slope"),
            (avg(annuity) - slope * avg(credit)).alias("intercept"),
        )
    )
    predicted = col("intercept") + col("slope") * credit
    return join_group_stats(applications, coefficients, keys).select(
        APPLICANT,
        "slope",
        "intercept",
        difference(annuity, predicted).alias("residual"),
    )


def cohort_clipped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean income per occupation after iterative three-sigma clipping."""
    return clipped_means(
        read_clean_applications(spark, data_dir), [OCCUPATION], "amt_income_total"
    )


def cohort_additive_effects(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Estimate the additive effects of education, occupation and employer on an external score.

    Plain cohort means confound these effects.
    """
    keys = [EDUCATION, OCCUPATION, EMPLOYER]
    return additive_effects(
        read_clean_applications(spark, data_dir), keys, "ext_source_2", penalty
    )
