"""Test that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from riskloom.plans import (
    applications,
    applications_sql,
    borrowers,
    borrowers_sql,
    build,
    build_sql,
    cohort_fits,
    cohort_fits_sql,
    exposure,
    exposure_sql,
    history,
    history_features,
    history_features_sql,
    history_sql,
    loans,
    loans_sql,
    peers,
    peers_sql,
    quality,
    quality_sql,
    screening,
    screening_sql,
    training_table,
    training_table_sql,
    updates,
    updates_sql,
)
from riskloom.steps import (
    application_steps,
    application_steps_sql,
    history_steps,
    history_steps_sql,
)
from riskloom.streaming import (
    application_feed,
    application_feed_sql,
    balance_feed,
    balance_feed_sql,
    report_feed,
    report_feed_sql,
)
from tests.support import assert_matches_sql, session_settings

JOBS = [
    (applications.application_features, applications_sql.APPLICATION_FEATURES),
    (history_features.history_features, history_features_sql.HISTORY_FEATURES),
    (training_table.training_table, training_table_sql.TRAINING_TABLE),
    (applications.application_row_features, applications_sql.APPLICATION_ROW_FEATURES),
    (applications.cohort_statistics_table, applications_sql.COHORT_STATISTICS_TABLE),
    (applications.submission_features, applications_sql.SUBMISSION_FEATURES),
    (build.feature_csv_round_trip, build_sql.FEATURE_CSV_ROUND_TRIP),
    (exposure.connected_borrower_groups, exposure_sql.CONNECTED_BORROWER_GROUPS),
    (quality.input_integrity_report, quality_sql.INPUT_INTEGRITY_REPORT),
    (quality.application_column_profile, quality_sql.APPLICATION_COLUMN_PROFILE),
    (quality.train_test_feature_drift, quality_sql.TRAIN_TEST_FEATURE_DRIFT),
    (quality.feature_health_report, quality_sql.FEATURE_HEALTH_REPORT),
    (peers.cohort_median_min_deviations, peers_sql.COHORT_MEDIAN_MIN_DEVIATIONS),
    (peers.cohort_leave_one_out_deviation, peers_sql.COHORT_LEAVE_ONE_OUT_DEVIATION),
    (peers.cohort_mean_with_fallback, peers_sql.COHORT_MEAN_WITH_FALLBACK),
    (peers.cohort_top_deviators, peers_sql.COHORT_TOP_DEVIATORS),
    (peers.cohort_percentile_rank, peers_sql.COHORT_PERCENTILE_RANK),
    (peers.cohort_delinquency_deviation, peers_sql.COHORT_DELINQUENCY_DEVIATION),
    (peers.cohort_default_rate_encoding, peers_sql.COHORT_DEFAULT_RATE_ENCODING),
    (cohort_fits.cohort_annuity_regression, cohort_fits_sql.COHORT_ANNUITY_REGRESSION),
    (cohort_fits.cohort_clipped_means, cohort_fits_sql.COHORT_CLIPPED_MEANS),
    (history.prepared_history_table, history_sql.PREPARED_HISTORY_TABLE),
    (history.history_recency_index, history_sql.HISTORY_RECENCY_INDEX),
    (history_features.all_history_stats, history_features_sql.ALL_HISTORY_STATS),
    (history_features.lookback_order_stats, history_features_sql.LOOKBACK_ORDER_STATS),
    (
        history_features.multi_period_lookback_stats,
        history_features_sql.MULTI_PERIOD_LOOKBACK_STATS,
    ),
    (history_features.multi_period_trends, history_features_sql.MULTI_PERIOD_TRENDS),
    (
        history_features.multi_period_fractions,
        history_features_sql.MULTI_PERIOD_FRACTIONS,
    ),
    (borrowers.applicant_debt_burden, borrowers_sql.APPLICANT_DEBT_BURDEN),
    (borrowers.loan_amount_stats, borrowers_sql.LOAN_AMOUNT_STATS),
    (borrowers.latest_reports_stats, borrowers_sql.LATEST_REPORTS_STATS),
    (borrowers.loan_to_applicant_rollup, borrowers_sql.LOAN_TO_APPLICANT_ROLLUP),
    (borrowers.lookback_by_loan_state, borrowers_sql.LOOKBACK_BY_LOAN_STATE),
    (borrowers.monthly_worst_level_trend, borrowers_sql.MONTHLY_WORST_LEVEL_TREND),
    (borrowers.lookback_backfill, borrowers_sql.LOOKBACK_BACKFILL),
    (
        borrowers.delinquency_known_at_submission,
        borrowers_sql.DELINQUENCY_KNOWN_AT_SUBMISSION,
    ),
    (borrowers.user_group_function, borrowers_sql.RECENT_CONDUCT),
    (borrowers.user_function_unknown_statuses, borrowers_sql.UNKNOWN_STATUSES),
    (
        history_features.recent_vs_lifetime_delinquency,
        history_features_sql.RECENT_VS_LIFETIME_DELINQUENCY,
    ),
    (loans.user_value_function, loans_sql.STATUS_BANDS),
    (loans.delinquency_spells, loans_sql.DELINQUENCY_SPELLS),
    (loans.status_roll_rates, loans_sql.STATUS_ROLL_RATES),
    (loans.vintage_delinquency_curves, loans_sql.VINTAGE_DELINQUENCY_CURVES),
    (loans.worst_level_probability, loans_sql.WORST_LEVEL_PROBABILITY),
    (screening.cohort_default_rate_cube, screening_sql.COHORT_DEFAULT_RATE_CUBE),
    (screening.score_band_default_rates, screening_sql.SCORE_BAND_DEFAULT_RATES),
    (
        screening.history_coverage_default_rates,
        screening_sql.HISTORY_COVERAGE_DEFAULT_RATES,
    ),
    (screening.feature_target_auc, screening_sql.FEATURE_TARGET_AUC),
    (screening.feature_correlation_matrix, screening_sql.FEATURE_CORRELATION_MATRIX),
    (updates.balance_updates_upsert, updates_sql.BALANCE_UPDATES_UPSERT),
    (updates.application_updates_upsert, updates_sql.APPLICATION_UPDATES_UPSERT),
    (updates.history_features_refresh, updates_sql.HISTORY_FEATURES_REFRESH),
    (updates.cohort_statistics_refresh, updates_sql.COHORT_STATISTICS_REFRESH),
    (report_feed.stream_balance_ingest, report_feed_sql.INGESTED_REPORTS),
    (report_feed.stream_daily_delinquency, report_feed_sql.DAILY_DELINQUENCY),
    (report_feed.stream_worsening_alerts, report_feed_sql.WORSENING_ALERTS),
    (
        application_feed.stream_application_features,
        application_feed_sql.LIVE_APPLICATION_FEATURES,
    ),
    (
        application_feed.stream_cohort_statistics,
        application_feed_sql.LIVE_COHORT_STATISTICS,
    ),
    (balance_feed.stream_lookback_features, balance_feed_sql.LIVE_LOOKBACK_FEATURES),
]

STEPS = [
    (history_steps.exported_level_sums, history_steps_sql.LEVEL_SUM),
    (
        application_steps.tagged_training_rows,
        application_steps_sql.TAGGED_TRAINING_ROWS,
    ),
    (
        application_steps.unlabelled_training_rows,
        application_steps_sql.UNLABELLED_TRAINING_ROWS,
    ),
    (application_steps.outside_scores, application_steps_sql.OUTSIDE_SCORES),
    (
        application_steps.occupation_mean_annuity,
        application_steps_sql.OCCUPATION_MEAN_ANNUITY,
    ),
    (
        application_steps.cleaned_placeholders,
        application_steps_sql.CLEANED_PLACEHOLDERS,
    ),
    (history.read_balances, history_steps_sql.IMPUTED_BALANCES),
    (
        application_steps.age_and_employment_flags,
        application_steps_sql.AGE_AND_EMPLOYMENT_FLAGS,
    ),
    (history_steps.unknown_status_flags, history_steps_sql.UNKNOWN_STATUS_FLAGS),
    (history_steps.decoded_levels, history_steps_sql.DECODED_DPD_LEVELS),
    (history_steps.short_period_balances, history_steps_sql.SHORT_PERIOD_BALANCES),
    (history_steps.short_period_statistics, history_steps_sql.SHORT_PERIOD_STATISTICS),
    (
        application_steps.attached_gender_education_statistics,
        application_steps_sql.ATTACHED_GENDER_EDUCATION_STATISTICS,
    ),
    (history_steps.owned_balances, history_steps_sql.BALANCES_WITH_APPLICANT),
    (history_steps.applicant_loan_summary, history_steps_sql.APPLICANT_LOAN_SUMMARY),
    (
        application_steps.gender_education_statistics,
        application_steps_sql.GENDER_EDUCATION_STATISTICS,
    ),
    (
        application_steps.all_cohort_statistics,
        application_steps_sql.ALL_COHORT_STATISTICS,
    ),
    (
        application_steps.all_cohort_deviations,
        application_steps_sql.ALL_COHORT_DEVIATIONS,
    ),
    (history_steps.borrower_ids, history_steps_sql.BORROWER_IDS),
    (history_steps.balance_table_shape, history_steps_sql.BALANCE_TABLE_SHAPE),
    (history_steps.loan_age_stats, history_steps_sql.LOAN_AGE_STATS),
    (history_steps.level_sum, history_steps_sql.LEVEL_SUM),
    (history_steps.level_mean, history_steps_sql.LEVEL_MEAN),
    (history_steps.level_max, history_steps_sql.LEVEL_MAX),
    (history_steps.level_min, history_steps_sql.LEVEL_MIN),
    (history_steps.level_std, history_steps_sql.LEVEL_STD),
    (history_steps.level_count, history_steps_sql.LEVEL_COUNT),
    (history_steps.level_skew, history_steps_sql.LEVEL_SKEW),
    (history_steps.level_kurt, history_steps_sql.LEVEL_KURT),
    (history_steps.level_iqr, history_steps_sql.LEVEL_IQR),
    (history_steps.level_median, history_steps_sql.LEVEL_MEDIAN),
    (history_steps.period_statistics, history_steps_sql.PERIOD_STATISTICS),
    (history_steps.loan_level_slopes, history_steps_sql.LOAN_LEVEL_SLOPES),
    (history_steps.loan_level_trends, history_steps_sql.LOAN_LEVEL_TRENDS),
    (history_steps.numbered_loans, history_steps_sql.NUMBERED_LOANS),
    (history_steps.loans_newest_first, history_steps_sql.LOANS_NEWEST_FIRST),
    (applications.read_applications, application_steps_sql.STACKED_APPLICATIONS),
    (application_steps.burden_ratios, application_steps_sql.BURDEN_RATIOS),
    (application_steps.amounts_per_child, application_steps_sql.AMOUNTS_PER_CHILD),
    (application_steps.adults_in_family, application_steps_sql.ADULTS_IN_FAMILY),
    (application_steps.credit_price_gap, application_steps_sql.CREDIT_PRICE_GAP),
    (application_steps.weighted_score, application_steps_sql.WEIGHTED_SCORE),
    (application_steps.lowest_score, application_steps_sql.LOWEST_SCORE),
    (application_steps.highest_score, application_steps_sql.HIGHEST_SCORE),
    (application_steps.total_score, application_steps_sql.TOTAL_SCORE),
    (application_steps.mean_score, application_steps_sql.MEAN_SCORE),
    (application_steps.median_score, application_steps_sql.MEDIAN_SCORE),
    (history_steps.short_to_long_fractions, history_steps_sql.SHORT_TO_LONG_FRACTIONS),
    (history_steps.tidy_loan_types, history_steps_sql.NORMALISED_LOAN_TYPES),
    (history_steps.usual_loan_types, history_steps_sql.MOST_FREQUENT_LOAN_TYPES),
]

NON_DEFAULT_SESSION_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


def parametrize_queries(pairs):
    return pytest.mark.parametrize(
        "query, sql", pairs, ids=[query.__name__ for query, _ in pairs]
    )


@parametrize_queries(JOBS)
def test_job_matches_sql_with_non_default_session_conf(spark, small_dir, query, sql):
    with session_settings(spark, NON_DEFAULT_SESSION_CONF):
        assert_matches_sql(query(spark, small_dir), small_dir, sql)


@parametrize_queries(JOBS)
def test_job_matches_sql_on_edge_cases_at_scale(
    spark, at_scale, awkward_dir, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


@parametrize_queries(STEPS)
def test_step_matches_sql_on_edge_cases(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


@pytest.mark.parametrize(
    "query, key, table",
    [
        (history_steps.loan_level_trends, "sk_id_bureau", "bureau_balance"),
        (history_steps.usual_loan_types, "sk_id_curr", "bureau"),
    ],
)
def test_output_has_one_row_per_source_key(spark, medium_dir, query, key, table):
    keys_df = query(spark, medium_dir).select(key)
    assert_matches_sql(keys_df, medium_dir, f"SELECT DISTINCT {key} FROM {table}")
