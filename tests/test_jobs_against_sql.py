"""Tests that compare each deterministic job with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom.plans import (
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    evidence,
    evidence_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    labelling,
    labelling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_table, run_sql

EXPECTED_SQL_BY_JOB = {
    ingestion.csv_ingest: ingestion_sql.ACCEPTED_EXPORT_PAYMENTS,
    ingestion.csv_export_round_trip: ingestion_sql.PAYMENTS_WITHOUT_MARKERS,
    ingestion.csv_schema_inference: ingestion_sql.EXPORT_COLUMN_TYPES,
    ingestion.parse_start_times: ingestion_sql.PARSED_START_TIMES,
    ingestion.validate_requests: ingestion_sql.VALIDATED_REQUESTS,
    exploration.profile_report: exploration_sql.PAYMENT_PROFILE,
    exploration.population_stability: exploration_sql.FEED_STABILITY,
    exploration.column_overview: exploration_sql.COLUMN_OVERVIEW,
    exploration.preview_rows: exploration_sql.FIRST_PAYMENTS,
    exploration.feature_summary_statistics: exploration_sql.FEATURE_SUMMARY,
    exploration.outlier_metrics: exploration_sql.AMOUNT_OUTLIERS,
    exploration.outliers_by_category: exploration_sql.OUTLIERS_BY_CATEGORY,
    exploration.boxplot_stats: exploration_sql.BOX_PLOTS,
    exploration.categorical_metrics: exploration_sql.CATEGORY_DIVERSITY,
    exploration.monthly_category_diversity: exploration_sql.MONTHLY_CATEGORY_DIVERSITY,
    exploration.category_counts: exploration_sql.CATEGORY_COUNTS,
    exploration.top_categories: exploration_sql.TOP_CATEGORIES,
    exploration.signed_log_amounts: exploration_sql.SIGNED_LOG_AMOUNTS,
    exploration.amount_histograms: exploration_sql.AMOUNT_HISTOGRAMS,
    exploration.amount_density: exploration_sql.AMOUNT_DENSITIES,
    exploration.corr_pearson: exploration_sql.FEATURE_PEARSON,
    exploration.corr_spearman: exploration_sql.AMOUNT_SPEARMAN,
    exploration.corr_kendall: exploration_sql.AMOUNT_KENDALL,
    features.datetime_features: features_sql.CALENDAR_PARTS,
    features.customer_aggregates: features_sql.CUSTOMER_AGGREGATES,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.attach_labels: features_sql.LABELLED_FEATURE_TABLE,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.class_balance: features_sql.CLASS_BALANCE,
    features.customer_aggregates_upsert: features_sql.AGGREGATES_WITH_FEED,
    features.feature_table_upsert: features_sql.CORRECTED_FEATURE_TABLE,
    labelling.rfm_metrics: labelling_sql.CUSTOMER_RFM,
    labelling.rfm_at_snapshot: labelling_sql.RFM_AT_SNAPSHOT,
    labelling.rfm_summary: labelling_sql.RFM_SUMMARY,
    labelling.cluster_risk_profile: labelling_sql.SEGMENT_PROFILES,
    encoding.impute_median: encoding_sql.MEDIAN_FILLED_FEED,
    encoding.impute_mode: encoding_sql.MODE_FILLED_FEED,
    encoding.standard_scale: encoding_sql.STANDARDISED_FEED,
    encoding.one_hot_encode: encoding_sql.ONE_HOT_FEED,
    encoding.preprocessor_fit: encoding_sql.PREPROCESSOR_STATE,
    encoding.preprocess_new_payments: encoding_sql.PREPROCESSED_FEED,
    encoding.encoded_feature_matrix: encoding_sql.ENCODED_FEATURE_MATRIX,
    evidence.woe_monotonic_bins: evidence_sql.MONOTONIC_BINS,
    evidence.woe_category_table: evidence_sql.CATEGORY_WOE,
    evidence.woe_transform: evidence_sql.WOE_TRAINING_MATRIX,
    evidence.woe_encode_new_payments: evidence_sql.WOE_FEED,
    evidence.information_value: evidence_sql.INFORMATION_VALUES,
    evaluation.classification_metrics: evaluation_sql.RUN_CONFUSION_METRICS,
    evaluation.roc_auc_leaderboard: evaluation_sql.RUN_LEADERBOARD,
    evaluation.roc_curve: evaluation_sql.RUN_ROC_CURVES,
    evaluation.monthly_run_metrics: evaluation_sql.MONTHLY_RUN_METRICS,
    evaluation.backtest_registered_models: evaluation_sql.MODEL_BACKTESTS,
    scoring.score_requests_batch: scoring_sql.REQUEST_SCORES,
    scoring.score_customers: scoring_sql.CUSTOMER_SCORES,
    scoring.staging_versus_production: scoring_sql.PROMOTION_EFFECTS,
    scoring.explain_logistic_scores: scoring_sql.HIGH_RISK_REASONS,
    streams.stream_csv_ingest: streams_sql.EXPORT_RECONCILIATION,
    streams.stream_customer_aggregates: streams_sql.FEED_AGGREGATES,
    streams.stream_rfm: streams_sql.RFM_WITH_FEED,
    streams.stream_daily_profile: streams_sql.DAILY_FEED_PROFILE,
    streams.stream_score_payments: streams_sql.DELIVERY_SCORES,
    streams.score_requests_stream: scoring_sql.VERSIONED_REQUEST_SCORES,
    streams.stream_hourly_scoring_report: streams_sql.HOURLY_SCORING_REPORT,
}


@pytest.fixture(
    scope="module", params=EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__
)
def job(request):
    return request.param


@pytest.fixture(scope="module")
def results(job, spark, spark_as_if_large, sample_dir, odd_dir, empty_dir):
    """Yield the job's result futures by data directory. The three runs are concurrent as each mostly waits on Spark."""
    sessions = {sample_dir: spark, odd_dir: spark_as_if_large, empty_dir: spark}
    with ThreadPoolExecutor() as pool:
        yield {
            data_dir: pool.submit(
                lambda path: job(sessions[path], path).toArrow(), data_dir
            )
            for data_dir in sessions
        }


def test_job_on_sample_tables(job, results, sample_dir):
    assert_same_table(
        results[sample_dir].result(), run_sql(EXPECTED_SQL_BY_JOB[job], sample_dir)
    )


def test_job_on_edge_case_tables_treated_as_large(job, results, odd_dir):
    assert_same_table(
        results[odd_dir].result(), run_sql(EXPECTED_SQL_BY_JOB[job], odd_dir)
    )


def test_job_on_empty_tables(job, results, empty_dir):
    if job.__module__ == evidence.__name__:
        with pytest.raises(ValueError, match="must be binary"):
            results[empty_dir].result()
    else:
        assert_same_table(
            results[empty_dir].result(), run_sql(EXPECTED_SQL_BY_JOB[job], empty_dir)
        )
