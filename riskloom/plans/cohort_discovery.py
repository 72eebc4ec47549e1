"""Data-driven cohort discovery and cohort feature selection."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.columns import all_not_null, as_column, double_array
from riskloom.models.clusters import Clustering
from riskloom.models.logistic import (
    FOLD,
    LABEL,
    LogisticModel,
    Trial,
    fit_models,
    held_out_losses,
)
from riskloom.models.scaling import VALUES, Scaler, feature_array
from riskloom.models.selection import (
    SharedStatistics,
    fit_candidate_scalers,
    estimate_gains,
)
from riskloom.operators.cohorts import (
    ADDITIVE_STATISTICS,
    COMPARABLE_STATISTICS,
    MEMBER_COUNT,
    CohortAggregation,
    Spec,
    add_cohort_deviations,
    add_cohort_features,
    group_aggregate,
)
from riskloom.operators.joins import Lookup
from riskloom.operators.medians import overlapping_medians, compute_slice_boundaries
from riskloom.operators.neighbours import NEIGHBOURS, POINT, nearest_neighbours
from riskloom.plans.applications import (
    COHORT_KEYS,
    SCORES,
    read_clean_applications,
    row_features,
)
from riskloom.plans.default_models import (
    WIDE_LIMIT,
    WIDE_TOLERANCE,
    prepare_model_inputs,
)
from riskloom.session import checkpoint, resolve_output_folder
from riskloom.sources.inputs import local_table
from riskloom.sources.schemas import APPLICANT, NUMERIC_COLUMNS, TARGET

ALL_KEY_SETS = tuple(
    keys
    for size in range(len(COHORT_KEYS))
    for keys in combinations(COHORT_KEYS, size + 1)
)
RECIPE_STATISTICS = (*COMPARABLE_STATISTICS, "sum")

_SEARCH_FOLDS = 3
_SEARCH_PENALTY = 0.003
_EXAMPLES_PER_BLOCK = 1024
_BLOCKS_PER_CHUNK = 128


def learned_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = (
        "days_birth",
        "cnt_fam_members",
        "amt_credit",
        "ext_source_2",
    ),
    cohorts: int = 8,
) -> DataFrame:
    """Cluster applicants with k-means and return each one's distance from their cohort's centroid.

    The model is saved so that ``Clustering.load`` can restore it to assign new applicants.
    """
    applications = read_clean_applications(spark, data_dir).select(APPLICANT, *columns)
    clustering = Clustering.fit(applications, columns, cohorts)
    clustering.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/learned_cohorts"
    )
    return clustering.assign(applications).drop(*columns)


def neighbour_default_rate(
    spark: SparkSession, data_dir: str, neighbours: int = 100
) -> DataFrame:
    """Compute the default rate among each applicant's nearest neighbours in the training set.

    The neighbours exclude the applicant and form a per-applicant cohort that needs no grouping
    keys. Distance is Euclidean over the three external scores and the loan term in instalments,
    standardised on the training rows.
    """
    loan_term = row_features("credit_to_annuity_ratio")
    applications = read_clean_applications(spark, data_dir).withColumns(loan_term)
    features = [*SCORES, *loan_term]
    is_labelled = isnotnull(TARGET)
    scaler = Scaler.fit(
        applications.filter(is_labelled).select(feature_array(features)), features
    )
    points = applications.select(APPLICANT, TARGET, scaler.standardised().alias(POINT))
    with_neighbours = nearest_neighbours(
        points, points.filter(is_labelled), APPLICANT, neighbours
    )
    default_count = F.size(array_remove(col(NEIGHBOURS)[TARGET], 0))
    return with_neighbours.select(
        APPLICANT,
        F.size(NEIGHBOURS).alias("neighbour_count"),
        try_divide(default_count, F.size(NEIGHBOURS)).alias("default_rate"),
        array_max(col(NEIGHBOURS)["distance"]).alias("max_distance"),
    )


def cohort_recipe_search(
    spark: SparkSession,
    data_dir: str,
    key_sets: Sequence[Sequence[str]] = ALL_KEY_SETS,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    statistics: Sequence[str] = RECIPE_STATISTICS,
    min_gain: float | None = None,
) -> DataFrame:
    """Run greedy forward selection of cohort statistics for a cross-validated default risk model.

    Step 0 is the baseline model on the raw numeric columns. A candidate adds its statistic and,
    where comparable, the applicant's absolute deviation from it. By default there are 3,410
    candidates: every combination of the cohort keys with every numeric column and statistic. Each
    step scores them all in one scan and refits the model with the best.

    The search stops when the log loss improves by less than ``min_gain``. This defaults to the best
    gain expected by chance from the same number of uninformative candidates,
    ``log(candidate count) / training row count``, with a floor of 0.0001.
    """
    specs = list(product(columns, statistics))
    input_columns = list(
        dict.fromkeys([*(key for keys in key_sets for key in keys), *columns])
    )
    applications = read_clean_applications(spark, data_dir)
    applications = applications.select(
        *sorted({APPLICANT, TARGET, *NUMERIC_COLUMNS, *input_columns})
    )
    candidates = _Candidates.of(applications, key_sets, specs)
    iter_chunks = partial(_iter_example_chunks, specs)

    features = list(NUMERIC_COLUMNS)
    selected = np.zeros((len(key_sets), len(specs)), bool)
    train, model, loss = _fit_and_cross_validate(applications, features, input_columns)
    if min_gain is None:
        min_gain = max(math.log(selected.size) / max(train.count(), 1), 1e-4)
    names = [
        f"{stat}_{column}{suffix}"
        for column, stat in specs
        for suffix in ("", "_abs_diff")
    ]
    scalers = fit_candidate_scalers(
        candidates.packs(train), iter_chunks, len(key_sets), names, WIDE_LIMIT
    )

    steps = [(0, None, None, None, loss, None)]
    while not selected.all():
        blocks = candidates.packs(train)
        gains = estimate_gains(
            blocks, iter_chunks, model, scalers, _SEARCH_FOLDS, _SEARCH_PENALTY
        )
        best = np.unravel_index(
            np.where(selected, -np.inf, gains).argmax(), gains.shape
        )
        selected[best], best_agg = True, CohortAggregation(
            key_sets[best[0]], [specs[best[1]]]
        )
        enriched = add_cohort_deviations(
            add_cohort_features(applications, [best_agg]), [best_agg]
        )
        (name,), applications = best_agg.features(), checkpoint(enriched)
        features += [
            column
            for column in (name, f"{name}_abs_diff")
            if column in enriched.columns
        ]
        previous_loss = loss
        train, model, loss = _fit_and_cross_validate(
            applications, features, input_columns
        )
        if (gain := previous_loss - loss) < min_gain:
            break
        steps.append(
            (len(steps), "+".join(best_agg.keys), *best_agg.specs[0], loss, gain)
        )
    return local_table(
        spark,
        steps,
        "step int, cohort_keys string, column_name string, statistic string,"
        " validation_log_loss double, gain double",
    )


def _fit_and_cross_validate(
    applications: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> tuple[DataFrame, LogisticModel, float]:
    """Return the training rows, a model fitted on all of them, and the cross-validated log loss."""
    train = prepare_model_inputs(
        applications.filter(isnotnull(TARGET)), features, _SEARCH_FOLDS, keep
    )
    trials = [
        Trial(features, _SEARCH_PENALTY, fold) for fold in (*range(_SEARCH_FOLDS), None)
    ]
    scaler = Scaler.fit(train, features, WIDE_LIMIT)
    *fold_models, model = fit_models(train, scaler, trials, WIDE_TOLERANCE)
    return train, model, held_out_losses(train, trials[:-1], fold_models).sum()


def _memberships(rows: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Explode each row by key set and add its ``cohort``, which is null if any key is null."""
    cohorts = (
        when(
            all_not_null(keys),
            array(lit(str(i)), *(col(k).cast("string") for k in keys)),
        )
        for i, keys in enumerate(key_sets)
    )
    return rows.select("*", posexplode(array(*cohorts)).alias("key_set", "cohort"))


@dataclass(frozen=True)
class _Candidates:
    """Candidate statistics for all key sets, stored per distinct combination of key values.

    Applicants with identical key values share all their statistics. They are grouped into blocks
    that hold one copy of those statistics, so only an applicant's own values are stored per row.
    """

    keys: Column
    compared: Column
    pack_counts: Lookup
    statistics: DataFrame

    @classmethod
    def of(
        cls,
        applications: DataFrame,
        key_sets: Sequence[Sequence[str]],
        specs: Sequence[Spec],
    ) -> "_Candidates":
        keys = struct(*sorted({key for keys in key_sets for key in keys})).alias("keys")
        block_count = ceil(count(TARGET) / _EXAMPLES_PER_BLOCK).alias("packs")
        block_counts = Lookup.of(
            applications.groupBy(keys).agg(block_count).filter("packs > 0")
        )

        cohorts = _cohort_statistics(applications.select("*", keys), key_sets, specs)
        memberships = _memberships(block_counts.table.select("*", "keys.*"), key_sets)
        encoded_stats = coalesce(
            "own", lit(np.full(len(specs), np.nan).tobytes())
        ).alias("own")
        sorted_stats = sort_array(collect_list(struct("key_set", encoded_stats)))
        statistics = (
            Lookup.of(cohorts).attach(memberships, ["cohort"]).groupBy("keys", "packs")
        )
        statistics = checkpoint(statistics.agg(sorted_stats["own"].alias("statistics")))
        compared = double_array(_spec_columns(specs)).alias("compared")
        return cls(keys, compared, block_counts, statistics)

    def packs(self, train: DataFrame) -> DataFrame:
        """Group the training rows into blocks of ``examples`` with their shared ``statistics``."""
        with_block_counts = self.pack_counts.attach(
            train.select("*", self.keys), ["keys"]
        )
        examples = collect_list(struct(VALUES, LABEL, FOLD, self.compared)).alias(
            "examples"
        )
        block_id = pmod(xxhash64(APPLICANT), "packs").alias("pack")
        replicated_stats = self.statistics.withColumn(
            "pack", expr("explode(sequence(0, packs - 1))")
        )
        blocks = (
            with_block_counts.groupBy("keys", block_id)
            .agg(examples)
            .join(replicated_stats, ["keys", "pack"])
        )
        return blocks.select("examples", "statistics")


def _spec_columns(specs: Sequence[Spec]) -> list[str]:
    return list(dict.fromkeys(column for column, _ in specs))


def _cohort_statistics(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], specs: Sequence[Spec]
) -> DataFrame:
    """Return each ``cohort`` of every key set, with its statistics in ``own`` in ``specs`` order.

    Rows are pre-aggregated by ``keys``, and only the partial aggregates are replicated per key
    set. The raw rows are replicated only for dispersion and shape statistics.
    """
    merge_functions = {"count": "sum", "sum": "sum", "max": "max", "min": "min"}
    partial_agg = CohortAggregation(
        ["keys"], list(product(_spec_columns(specs), merge_functions)), label=""
    )
    subtotals = checkpoint(group_aggregate(rows, partial_agg))
    memberships = _memberships(subtotals.select("*", "keys.*"), key_sets)
    merge_specs = [
        (name, merge_functions[stat])
        for name, (_, stat) in partial_agg.features().items()
    ]
    final_agg = CohortAggregation(["cohort"], merge_specs, label="")
    numbered = group_aggregate(memberships, final_agg).withColumn(
        "number", monotonically_increasing_id()
    )
    table = cohorts = checkpoint(numbered)
    stat_exprs = dict(
        zip(partial_agg.specs, map(as_column, final_agg.features()), strict=True)
    )
    for column in _spec_columns(specs):
        stat_exprs[column, "mean"] = try_divide(
            stat_exprs[column, "sum"], stat_exprs[column, "count"]
        )

    if median_columns := _spec_columns([spec for spec in specs if spec[1] == "median"]):
        table = table.join(
            _cohort_medians(rows, memberships, cohorts, median_columns),
            "number",
            "left",
        )
        for position, column in enumerate(median_columns):
            stat_exprs[column, "median"] = col("medians")[position]
    if remaining_specs := [
        spec for spec in specs if spec[1] not in (*ADDITIVE_STATISTICS, "median")
    ]:
        remaining_agg = CohortAggregation(["cohort"], remaining_specs)
        table = table.join(
            group_aggregate(_memberships(rows, key_sets), remaining_agg),
            "cohort",
            "left",
        )
        stat_exprs |= {
            spec: as_column(name) for name, spec in remaining_agg.features().items()
        }
    encoded_stats = arrow_udf(_to_binary_array, "binary")(
        array(*(stat_exprs[spec] for spec in specs))
    )
    return table.select("cohort", encoded_stats.alias("own"))


def _to_binary_array(lists: pa.Array) -> pa.Array:
    """Encode equal-length double arrays as binary, which Spark copies in bulk. Nulls become NaN."""
    matrix = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _cohort_medians(
    rows: DataFrame, memberships: DataFrame, cohorts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a ``medians`` map for each cohort ``number``, keyed by position in ``columns``."""
    numbered = Lookup.of(cohorts.select("cohort", "number")).attach(
        memberships, ["cohort"]
    )
    cohort_id = coalesce("number", lit(-1)).alias("number")
    cohorts_by_keys = numbered.groupBy("keys").agg(
        ceil(F.max(MEMBER_COUNT) / _EXAMPLES_PER_BLOCK).alias("packs"),
        sort_array(collect_list(struct("key_set", cohort_id)))["number"].alias(
            "cohorts"
        ),
    )
    cohorts_by_keys = Lookup.of(cohorts_by_keys)
    with_block_counts = cohorts_by_keys.part(
        lambda table: table.drop("cohorts")
    ).attach(rows, ["keys"])
    blocks = with_block_counts.groupBy(
        "keys", pmod(xxhash64(APPLICANT), "packs").alias("pack")
    ).agg(collect_list(double_array(columns)).alias("rows"))
    medians = overlapping_medians(
        cohorts_by_keys.attach(blocks, ["keys"]),
        compute_slice_boundaries(rows, columns),
    )
    by_position = map_from_entries(collect_list(struct("position", "median")))
    return medians.groupBy(col("cohort").alias("number")).agg(
        by_position.alias("medians")
    )


def _iter_example_chunks(
    specs: Sequence[Spec], batch: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield the examples in each chunk of blocks, with their cohort statistics by key set."""
    columns = _spec_columns(specs)
    comparable_indices = np.flatnonzero(
        [statistic in COMPARABLE_STATISTICS for _, statistic in specs]
    )
    column_indices = np.array([columns.index(column) for column, _ in specs])[
        comparable_indices
    ]
    for start in range(0, len(batch), _BLOCKS_PER_CHUNK):
        blocks = batch[start : start + _BLOCKS_PER_CHUNK]
        statistics = np.frombuffer(b"".join(blocks["statistics"].flatten().to_pylist()))
        examples = pa.RecordBatch.from_struct_array(blocks["examples"].flatten())
        block_indices = np.repeat(
            np.arange(len(blocks)), pc.list_value_length(blocks["examples"])
        )
        values = examples["compared"].flatten().to_numpy(zero_copy_only=False)
        applicant_values = values.reshape(-1, len(columns)).take(column_indices, axis=1)
        stats_by_key_set = statistics.reshape(len(blocks), -1, len(specs))
        yield examples, SharedStatistics(
            stats_by_key_set, block_indices, applicant_values, comparable_indices
        )
