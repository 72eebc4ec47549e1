"""Features that compare each applicant with their cohort.

Cohort keys are skewed: a single cohort can contain most applicants. These jobs therefore aggregate
by cohort and join the result back, since a window would process the whole cohort in one task.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.columns import all_not_null
from riskloom.functions.scalar import abs_difference, difference
from riskloom.functions.series import Series
from riskloom.operators.cohorts import (
    CohortAggregation,
    aggregate_grouping_sets,
    add_cohort_deviations,
    add_cohort_features,
    is_grouped_by,
)
from riskloom.operators.joins import Lookup, assemble_features, join_group_stats
from riskloom.operators.ordering import running_totals
from riskloom.operators.tables import POSITION, to_long
from riskloom.plans.applications import (
    COMMUTER,
    EDUCATION,
    EMPLOYER,
    GENDER,
    OCCUPATION,
    read_clean_applications,
)
from riskloom.plans.history_features import read_level_means
from riskloom.session import checkpoint
from riskloom.sources.schemas import APPLICANT, TARGET

PEER_KEYS = (EDUCATION, OCCUPATION)

MEDIAN_MIN_RECIPES = (
    CohortAggregation(
        [GENDER, EDUCATION],
        [("amt_income_total", "median"), ("amt_credit", "min")],
        "gender_edu",
    ),
    CohortAggregation(
        [OCCUPATION], [("ext_source_2", "median"), ("days_employed", "min")]
    ),
)

# Cohort keys from most to least granular; the final fallback is the global mean.
FALLBACK_LEVELS = (
    (GENDER, EDUCATION, OCCUPATION, COMMUTER),
    (EDUCATION, OCCUPATION),
    (EDUCATION,),
)


def cohort_median_min_deviations(
    spark: SparkSession,
    data_dir: str,
    recipes: Sequence[CohortAggregation] = MEDIAN_MIN_RECIPES,
) -> DataFrame:
    """Compute cohort statistics and deviations for ``recipes`` (default: exact median and min)."""
    applications = read_clean_applications(spark, data_dir)
    features = add_cohort_deviations(
        add_cohort_features(applications, recipes), recipes
    )
    return features.select(APPLICANT, *features.columns[len(applications.columns) :])


def cohort_leave_one_out_deviation(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = PEER_KEYS,
    column: str = "amt_credit",
) -> DataFrame:
    """Compute leave-one-out cohort statistics, so that small cohorts do not mask outliers."""
    value, cohort_max = col(column), col("top")
    df = read_clean_applications(spark, data_dir).select(APPLICANT, *keys, column)
    df = join_group_stats(df, df.groupBy(*keys).agg(F.max(value).alias("top")), keys)
    # Exclude the maximum from the sum: subtracting an extreme outlier later would lose precision.
    below_max = Series(value, value < cohort_max)
    cohort_stats = df.groupBy(*keys).agg(
        count(value).alias("values"),
        count_if(value == cohort_max).alias("tops"),
        below_max.sum().alias("lower_sum"),
        below_max.max().alias("runner_up"),
    )
    peer_count = col("values") - value.isNotNull().cast("int")
    peers_at_max = col("tops") - when(value == cohort_max, 1).otherwise(0)
    below_max_sum = col("lower_sum") - when(value < cohort_max, value).otherwise(0)
    peer_mean = try_divide(below_max_sum + peers_at_max * cohort_max, peer_count)
    return join_group_stats(df, cohort_stats, keys).select(
        APPLICANT,
        peer_count.alias("peer_count"),
        peer_mean.alias("peer_mean"),
        when(peers_at_max > 0, cohort_max)
        .otherwise(col("runner_up"))
        .alias("peer_max"),
        difference(value, peer_mean).alias("peer_diff"),
    )


def cohort_mean_with_fallback(
    spark: SparkSession,
    data_dir: str,
    column: str = "ext_source_1",
    levels: Sequence[Sequence[str]] = FALLBACK_LEVELS,
    min_values: int = 30,
) -> DataFrame:
    """Average a sparse column over each applicant's most granular cohort with enough values."""
    applications = read_clean_applications(spark, data_dir)
    summary = struct(
        count(column).alias("value_count"), avg(column).alias("cohort_mean")
    )
    cohort_lookup = Lookup.of(
        aggregate_grouping_sets(applications, [*levels, ()], [summary.alias("summary")])
    )

    def select_eligible_cohorts(
        level: int, keys: Sequence[str], stats: DataFrame
    ) -> DataFrame:
        eligible = stats.filter(
            is_grouped_by(keys) & (col("summary.value_count") >= min_values)
        )
        return eligible.select(*keys, col("summary").alias(f"level_{level}"))

    df, candidates = applications, []
    for level, keys in enumerate(levels, start=1):
        level_lookup = cohort_lookup.part(partial(select_eligible_cohorts, level, keys))
        df = level_lookup.attach(df, keys, key_rows=applications)
        candidates.append(col(f"level_{level}"))
    candidates.append(
        cohort_lookup.table.filter(is_grouped_by([])).select("summary").scalar()
    )

    cohort_level = coalesce(
        *(when(c.isNotNull(), n) for n, c in enumerate(candidates, start=1))
    )
    return df.withColumn("chosen", coalesce(*candidates)).select(
        APPLICANT,
        cohort_level.alias("cohort_level"),
        "chosen.*",
        difference(column, col("chosen.cohort_mean")).alias("cohort_diff"),
    )


def cohort_top_deviators(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (GENDER, EMPLOYER),
    top: int = 10,
) -> DataFrame:
    """Return each cohort's ``top`` applicants by absolute deviation from its mean stated income."""
    income_col = "amt_income_total"
    df = read_clean_applications(spark, data_dir).select(APPLICANT, *keys, income_col)
    df = df.filter(all_not_null([*keys, income_col]))
    cohort_means = df.groupBy(*keys).agg(avg(income_col).alias("cohort_mean"))
    # Round to millionths so that floating-point error in the mean cannot break a tie between
    # values equally far above and below it.
    abs_deviation = rint(F.abs("income_diff") * 1e6)
    rank_window = Window.partitionBy(*keys).orderBy(abs_deviation.desc(), APPLICANT)
    # Spark also applies the rank limit map-side, so it never shuffles a whole cohort.
    return (
        join_group_stats(df, cohort_means, keys)
        .withColumn("income_diff", difference(income_col, "cohort_mean"))
        .withColumn("deviation_rank", row_number().over(rank_window))
        .filter(col("deviation_rank") <= top)
        .select(
            *keys, "deviation_rank", APPLICANT, income_col, "cohort_mean", "income_diff"
        )
    )


def cohort_percentile_rank(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (GENDER, EDUCATION),
    columns: Sequence[str] = ("amt_credit", "ext_source_2"),
) -> DataFrame:
    """Compute the exact fraction of cohort values at or below each applicant's (``cume_dist``)."""
    applications = read_clean_applications(spark, data_dir).select(
        APPLICANT, *keys, *columns
    )
    long_df = to_long(applications, keys, columns).filter(col("value").isNotNull())
    value_counts = long_df.groupBy(*keys, POSITION, "value").count()
    rank_lookup = Lookup.of(
        running_totals(value_counts, [*keys, POSITION], ["value"], ["count"])
    )

    def compute_percentiles(column: str, cumulative_counts: DataFrame) -> DataFrame:
        percentile = col("count_so_far") / col("count_total")
        return cumulative_counts.filter(col(POSITION) == columns.index(column)).select(
            *keys, col("value").alias(column), percentile.alias(f"{column}_percentile")
        )

    df = applications
    for column in columns:
        percentile_lookup = rank_lookup.part(partial(compute_percentiles, column))
        df = percentile_lookup.attach(df, [*keys, column], key_rows=applications)
    return df.select(APPLICANT, *(f"{column}_percentile" for column in columns))


def cohort_delinquency_deviation(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PEER_KEYS
) -> DataFrame:
    """Compare each applicant's 12-month mean delinquency level with their cohort's mean."""
    applicants = read_clean_applications(spark, data_dir).select(APPLICANT, *keys)
    df = checkpoint(
        assemble_features(applicants, [read_level_means(spark, data_dir)], APPLICANT)
    )
    cohort_means = df.groupBy(*keys).agg(avg("level_mean").alias("cohort_mean"))
    return join_group_stats(df, cohort_means, keys).select(
        APPLICANT,
        "level_mean",
        "cohort_mean",
        difference("level_mean", "cohort_mean").alias("level_diff"),
        abs_difference("level_mean", "cohort_mean").alias("level_abs_diff"),
    )


def cohort_default_rate_encoding(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = PEER_KEYS,
    folds: int = 5,
    prior_weight: float = 20.0,
) -> DataFrame:
    """Target-encode each applicant's cohort with its out-of-fold default rate to avoid leakage.

    Folds are assigned by applicant ID. Training rows use only labels from the other folds, while
    test rows use all labels. The rate is smoothed towards a prior, the overall rate of those same
    labels, with a pseudo-count of ``prior_weight``. Applicants without a cohort get the prior.
    """
    test_fold = lit(folds)
    fold = when(col(TARGET).isNull(), test_fold).otherwise(pmod(APPLICANT, test_fold))
    df = read_clean_applications(spark, data_dir).select(
        APPLICANT, TARGET, *keys, fold.cast("int").alias("fold")
    )
    labelled = df.filter(col(TARGET).isNotNull()).withColumnRenamed("fold", "own_fold")
    oof_stats = checkpoint(
        labelled.groupBy(*keys, "own_fold")
        .agg(count("*").alias("peers"), F.sum(TARGET).alias("defaults"))
        .withColumn("fold", explode(sequence(lit(0), test_fold)))
        .filter("fold != own_fold")
        .groupBy(*keys, "fold")
        .agg(F.sum("peers").alias("peers"), F.sum("defaults").alias("defaults"))
    )
    priors = oof_stats.groupBy("fold").agg(
        (F.sum("defaults") / F.sum("peers")).alias("prior")
    )
    peer_count = zeroifnull("peers")
    default_count = zeroifnull("defaults")
    smoothed_rate = try_divide(
        default_count + prior_weight * col("prior"), peer_count + prior_weight
    )
    with_cohort_stats = join_group_stats(df, oof_stats, [*keys, "fold"])
    return join_group_stats(with_cohort_stats, priors, ["fold"]).select(
        APPLICANT,
        peer_count.alias("labelled_peers"),
        smoothed_rate.alias("cohort_default_rate"),
    )
