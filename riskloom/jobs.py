"""Registry of jobs available to the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.plans import (
    applications,
    audit,
    borrowers,
    build,
    cohort_discovery,
    cohort_fits,
    default_models,
    early_warning,
    estimates,
    exposure,
    history,
    history_features,
    ingest,
    loans,
    peers,
    pruning,
    quality,
    scorecard,
    screening,
    training_table,
    updates,
)
from riskloom.streaming import application_feed, balance_feed, report_feed

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        applications.application_features,
        applications.application_row_features,
        applications.cohort_statistics_table,
        applications.submission_features,
        history_features.history_features,
        training_table.training_table,
        history_features.all_history_stats,
        history_features.recent_vs_lifetime_delinquency,
        history_features.lookback_order_stats,
        history_features.multi_period_lookback_stats,
        history_features.multi_period_trends,
        history_features.multi_period_fractions,
        history.prepared_history_table,
        history.history_recency_index,
        build.feature_csv_round_trip,
        ingest.application_csv_ingest,
        ingest.application_csv_quarantine,
        ingest.application_csv_schema_inference,
        quality.input_integrity_report,
        quality.application_column_profile,
        quality.train_test_feature_drift,
        quality.feature_health_report,
        peers.cohort_median_min_deviations,
        peers.cohort_leave_one_out_deviation,
        peers.cohort_mean_with_fallback,
        peers.cohort_top_deviators,
        peers.cohort_percentile_rank,
        peers.cohort_delinquency_deviation,
        peers.cohort_default_rate_encoding,
        cohort_fits.cohort_annuity_regression,
        cohort_fits.cohort_clipped_means,
        cohort_fits.cohort_additive_effects,
        borrowers.applicant_debt_burden,
        borrowers.loan_amount_stats,
        borrowers.latest_reports_stats,
        borrowers.loan_to_applicant_rollup,
        borrowers.lookback_by_loan_state,
        borrowers.monthly_worst_level_trend,
        borrowers.lookback_backfill,
        borrowers.delinquency_known_at_submission,
        borrowers.user_group_function,
        borrowers.user_function_unknown_statuses,
        exposure.connected_borrower_groups,
        loans.user_value_function,
        loans.delinquency_spells,
        loans.status_roll_rates,
        loans.vintage_delinquency_curves,
        loans.worst_level_probability,
        screening.cohort_default_rate_cube,
        screening.score_band_default_rates,
        screening.history_coverage_default_rates,
        screening.feature_target_auc,
        screening.feature_correlation_matrix,
        estimates.approx_cohort_quartiles,
        estimates.approx_lookback_borrowers,
        estimates.approx_heavy_applicants,
        updates.balance_updates_upsert,
        updates.application_updates_upsert,
        updates.history_features_refresh,
        updates.cohort_statistics_refresh,
        audit.feature_rebuild_audit,
        report_feed.stream_balance_ingest,
        report_feed.stream_daily_delinquency,
        report_feed.stream_worsening_alerts,
        application_feed.stream_application_features,
        application_feed.stream_cohort_statistics,
        balance_feed.stream_lookback_features,
        default_models.default_model_logistic,
        default_models.default_model_all_features,
        default_models.default_model_tuning,
        default_models.feature_family_cross_validation,
        default_models.feature_importance_ranking,
        early_warning.delinquency_early_warning,
        pruning.redundant_feature_pruning,
        scorecard.credit_scorecard,
        cohort_discovery.neighbour_default_rate,
        cohort_discovery.learned_cohorts,
        cohort_discovery.cohort_recipe_search,
    )
}
