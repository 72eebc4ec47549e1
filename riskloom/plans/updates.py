"""Incrementally merge new reports and applications into stored tables and features.

Each job performs an initial load, unless ``output_dir`` already holds one, and then merges the
updates. Jobs are idempotent: rerunning one, even after a failure at any point, gives the same tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    struct,
)

from riskloom.functions.columns import all_not_null
from riskloom.operators.cohorts import (
    IS_EXACT,
    MEMBER_COUNT,
    CohortAggregation,
    merge_subtotals,
    rollup_aggregates,
    subtotal_aggregates,
    subtract_subtotals,
)
from riskloom.operators.joins import Lookup, filter_by_keys
from riskloom.operators.lookback import lookback_stats
from riskloom.operators.tables import distinct_keys, sentinel_to_null
from riskloom.plans.applications import (
    EDUCATION,
    GENDER,
    NULL_SENTINELS,
    TYPE,
    read_applications,
    read_clean_applications,
)
from riskloom.plans.history import (
    LEVEL,
    REPORT_ORDER,
    ROWS,
    balances_by_period,
    history_session,
    invalid_reports,
    read_balances,
    recent_balances,
    tallied_history,
    filter_valid_reports,
)
from riskloom.plans.history_features import PERIODS
from riskloom.session import checkpoint, resolve_output_folder
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import (
    APPLICANT,
    APPLICATION_FIELDS,
    LOAN,
    MONTH,
    STATUS,
    TARGET,
    select_schema_fields,
)
from riskloom.sources.stored import KeyedTable, append_new_rows

# Sort order for deduplicating an applicant's submissions; the last one is kept.
UPDATE_ORDER = ("submitted_at", "update_id")

REFRESHED_RECIPE = CohortAggregation(
    [GENDER, EDUCATION],
    [("amt_credit", "max"), ("ext_source_2", "mean"), ("own_car_age", "sum")],
    label="",
)

_LOAN_MONTH = (LOAN, MONTH)
_REPORT_SCHEMA = select_schema_fields(
    "balance_updates", *_LOAN_MONTH, STATUS, *REPORT_ORDER
)


@dataclass(frozen=True)
class CohortStore:
    """Stored statistics for one cohort aggregation, plus the latest row for each applicant.

    Each cohort row holds its statistics and its subtotals per applicant bucket.
    """

    recipe: CohortAggregation
    members: KeyedTable
    cohorts: KeyedTable

    @classmethod
    def open(
        cls, folder: str, recipe: CohortAggregation, updates: DataFrame
    ) -> "CohortStore":
        """Open the store in ``folder``, deriving its table schemas from ``updates``."""
        spark = updates.sparkSession
        member_rows = updates.select(APPLICANT, *UPDATE_ORDER, *recipe.columns())
        members = KeyedTable(
            spark, f"{folder}/members", member_rows.schema, [APPLICANT], bucketed=True
        )
        schema = _roll_up(
            _bucket_subtotals(member_rows, members, recipe), recipe
        ).schema
        return cls(
            recipe,
            members,
            KeyedTable(spark, f"{folder}/statistics", schema, recipe.keys),
        )

    def statistics(self) -> DataFrame:
        """Return one row per cohort with its keys, member count and statistics."""
        return self.cohorts.read().drop("subtotals")

    def start(self, applications: DataFrame) -> None:
        """Initialize the store from ``applications``, treating them as older than any update."""
        self.members.replace(applications)
        self.cohorts.replace(
            _roll_up(self._subtotals(self.members.read()), self.recipe)
        )

    def merge(self, updates: DataFrame) -> None:
        """Subtract the updated applicants' old rows from the subtotals and add their new rows.

        Only those applicants are read, unless the subtraction would be inexact for a bucket. That
        bucket's subtotals are then recomputed in full.
        """
        updates = updates.select(*self.members.schema.names)
        changes = checkpoint(self.members.newer(updates, UPDATE_ORDER))
        # Members are written last. If this tag already exists, a merge failed just before that write.
        tag = f"after{self.members.version()}"
        if self.cohorts.last_tag() in (None, tag):
            subtotals = self._subtotals(
                self.members.overlay(self.members.read(), changes)
            )
        else:
            subtotals = self._adjusted_subtotals(changes)
        self.cohorts.replace(_roll_up(subtotals, self.recipe), tag)
        self.members.upsert(changes)

    def _subtotals(self, df: DataFrame) -> DataFrame:
        return _bucket_subtotals(df, self.members, self.recipe)

    def _adjusted_subtotals(self, changes: DataFrame) -> DataFrame:
        group_keys = [*self.recipe.keys, "bucket"]
        stored = self.cohorts.read().select(*self.recipe.keys, inline("subtotals"))
        removed = self._subtotals(self.members.lookup(changes))
        remaining = checkpoint(subtract_subtotals(stored, removed, group_keys))
        inexact_buckets = (
            remaining.filter(~col(IS_EXACT)).agg(collect_set("bucket")).first()[0]
        )
        needs_recompute = col("bucket").isin(inexact_buckets)
        added = self._subtotals(changes)
        adjusted = merge_subtotals(
            remaining.drop(IS_EXACT).unionByName(added), group_keys
        )
        recomputed = self._subtotals(
            self.members.overlay(self.members.read(inexact_buckets), changes)
        )
        return adjusted.filter(~needs_recompute).unionByName(
            recomputed.filter(needs_recompute)
        )


def balance_updates_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid reports into the stored balances and quarantine invalid ones.

    The latest valid report for a loan and month replaces all rows with that key.
    """
    spark = history_session(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    reports = read_table(spark, data_dir, "balance_updates")
    table = KeyedTable(
        spark, f"{folder}/balances", _REPORT_SCHEMA, _LOAN_MONTH, repeats_keys=True
    )
    # Initial rows are older than any report, so detect changes before loading them to save a scan.
    changes = table.newer(filter_valid_reports(reports), REPORT_ORDER)
    if not table.exists():
        table.replace(read_balances(spark, data_dir))
    append_new_rows(
        invalid_reports(reports).distinct(), f"{folder}/invalid_reports", ["report_id"]
    )
    table.upsert(changes)
    return table.read().drop("reported_at")


def application_updates_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert submissions into the stored applications.

    An applicant's latest submission replaces every field except their type and label.
    """
    applications = read_applications(spark, data_dir).select(
        APPLICANT, *APPLICATION_FIELDS, TYPE, TARGET
    )
    updates = read_table(spark, data_dir, "application_updates")
    schema = applications.unionByName(updates, allowMissingColumns=True).schema
    path = f"{resolve_output_folder(spark, output_dir)}/applications"
    table = KeyedTable(spark, path, schema, [APPLICANT])
    # Initial rows are older than any update, so detect changes before loading them to save a scan.
    changes = table.newer(updates, UPDATE_ORDER)
    if not table.exists():
        table.replace(applications)
    labels = filter_by_keys(
        table.read().select(APPLICANT, TYPE, TARGET), updates, [APPLICANT]
    )
    table.upsert(changes.join(labels, APPLICANT, "left").fillna({TYPE: 0}))
    return table.read().drop("submitted_at")


def history_features_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored lookback features, recomputing only borrowers with a report.

    The latest report per loan and month is also stored, so later refreshes build on earlier ones.
    """
    folder = resolve_output_folder(spark, output_dir)
    loans = read_table(spark, data_dir, "bureau").select(APPLICANT, LOAN)
    balances = recent_balances(
        read_table(spark, data_dir, "bureau_balance"), max(PERIODS)
    )
    initial_features = _level_features(loans, balances).withColumn(
        "refreshed", lit(False)
    )
    features = KeyedTable(
        spark, f"{folder}/level_features", initial_features.schema, [APPLICANT]
    )
    if not features.exists():
        features.replace(initial_features)

    reports = filter_valid_reports(read_table(spark, data_dir, "balance_updates"))
    latest_reports = KeyedTable(
        spark, f"{folder}/reports_in_force", _REPORT_SCHEMA, _LOAN_MONTH
    )
    latest_reports.upsert(latest_reports.newer(reports, REPORT_ORDER))

    reported_loans = loans.join(distinct_keys(reports, LOAN), LOAN)
    borrower_loans = checkpoint(filter_by_keys(loans, reported_loans, [APPLICANT]))
    updated_balances = _apply_balance_updates(
        borrower_loans, balances, latest_reports.read()
    )
    recomputed = _level_features(borrower_loans, updated_balances)
    features.upsert(recomputed.withColumn("refreshed", lit(True)))
    return features.read()


def cohort_statistics_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored cohort statistics and return their values before and after the updates."""
    folder = f"{resolve_output_folder(spark, output_dir)}/refreshed_cohorts"
    recipe = REFRESHED_RECIPE
    updates = sentinel_to_null(
        read_table(spark, data_dir, "application_updates"), NULL_SENTINELS
    )
    store = CohortStore.open(folder, recipe, updates)
    baseline = KeyedTable(
        spark, f"{folder}/original", store.statistics().schema, recipe.keys
    )
    if not baseline.exists():
        store.start(read_clean_applications(spark, data_dir))
        baseline.replace(store.statistics())
    store.merge(updates)

    def add_suffix(statistics: DataFrame, suffix: str) -> DataFrame:
        names = [MEMBER_COUNT, *recipe.features()]
        return statistics.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in names}
        )

    joined = add_suffix(baseline.read(), "before").join(
        add_suffix(store.statistics(), "after"), list(recipe.keys), "full"
    )
    return joined.fillna(
        0, [name for name in joined.columns if name.startswith((MEMBER_COUNT, "sum_"))]
    )


def _bucket_subtotals(
    df: DataFrame, members: KeyedTable, recipe: CohortAggregation
) -> DataFrame:
    group_keys = [*recipe.keys, members.bucket().alias("bucket")]
    return (
        df.filter(all_not_null(recipe.keys))
        .groupBy(*group_keys)
        .agg(*subtotal_aggregates(recipe.specs))
    )


def _roll_up(subtotals: DataFrame, recipe: CohortAggregation) -> DataFrame:
    subtotal_list = collect_list(struct(*subtotals.drop(*recipe.keys).columns)).alias(
        "subtotals"
    )
    return subtotals.groupBy(*recipe.keys).agg(
        *rollup_aggregates(recipe.features()), subtotal_list
    )


def _apply_balance_updates(
    loans: DataFrame, balances: DataFrame, reports: DataFrame
) -> DataFrame:
    """Union ``reports`` with the balances of ``loans`` for months that have no report."""
    reported_months = reports.groupBy(LOAN).agg(collect_list(MONTH).alias("reported"))
    loan_lookup = Lookup.of(
        distinct_keys(loans, LOAN).join(reported_months, LOAN, "left")
    )
    is_replaced = array_contains("reported", col(MONTH)).eqNullSafe(True)
    unchanged_balances = loan_lookup.attach(balances, [LOAN], "inner").filter(
        ~is_replaced
    )
    return unchanged_balances.select(*balances.columns).union(
        reports.select(*balances.columns)
    )


def _level_features(loans: DataFrame, balances: DataFrame) -> DataFrame:
    history = tallied_history(loans, balances_by_period(balances, PERIODS), padded=True)
    levels = history.withColumnRenamed(LEVEL, "level")
    specs = {"level": ("sum", "mean", "max")}
    return lookback_stats(levels, APPLICANT, MONTH, PERIODS, specs, ROWS)
