"""Compare each SQL-expressible job with its reference query on clean and damaged data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.plans import (
    applications,
    applications_sql,
    bureau,
    bureau_sql,
    correlations,
    correlations_sql,
    dataset,
    dataset_sql,
    distributions,
    distributions_sql,
    external_scores,
    external_scores_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    applications.clean_application_categories: applications_sql.CLEANED_CATEGORIES,
    applications.preprocess_applications: applications_sql.CLEANED_CATEGORY_FLAGS,
    applications.encode_applications_jointly: applications_sql.JOINT_ENCODING,
    applications.encode_with_training_levels: applications_sql.TRAINING_LEVEL_FLAGS,
    applications.unseen_application_levels: applications_sql.UNSEEN_LEVELS,
    applications.baseline_preprocessing: applications_sql.BASELINE_FEATURES,
    applications.mode_impute: applications_sql.MODE_IMPUTED,
    applications.mean_impute: applications_sql.MEAN_IMPUTED,
    applications.min_max_scale: applications_sql.MIN_MAX_SCALED,
    bureau.latest_status_rows: bureau_sql.LATEST_REPORTS,
    bureau.bureau_loan_features: bureau_sql.LOAN_STATUSES,
    bureau.bureau_features: bureau_sql.BUREAU_FEATURES,
    bureau.applicant_arrears_summary: bureau_sql.ARREARS_SUMMARY,
    history.previous_application_features: history_sql.PREVIOUS_APPLICATION_FEATURES,
    history.installment_features: history_sql.INSTALLMENT_FEATURES,
    history.pos_cash_features: history_sql.POS_CASH_FEATURES,
    history.credit_card_features: history_sql.CREDIT_CARD_FEATURES,
    history.all_history_features: history_sql.ALL_HISTORY_FEATURES,
    history.loan_applicant_ids: history_sql.LOAN_APPLICANT_IDS,
    history.applicant_exposure_summary: history_sql.EXPOSURE_SUMMARY,
    dataset.top_history_features: dataset_sql.TOP_HISTORY_CORRELATIONS,
    dataset.dense_network_input: dataset_sql.DENSE_INPUT,
    profiles.null_profile: profiles_sql.MISSING_SHARES,
    profiles.null_map: profiles_sql.MISSING_BY_BLOCK,
    profiles.co_missingness: profiles_sql.MISSING_COOCCURRENCE,
    profiles.value_counts: profiles_sql.LEVEL_SHARES,
    profiles.conditional_value_counts: profiles_sql.CONDITIONAL_LEVEL_SHARES,
    profiles.distinct_counts: profiles_sql.DISTINCT_IDS_AND_SCORES,
    profiles.history_size_distribution: profiles_sql.HISTORY_SIZES,
    profiles.dictionary_lookup: profiles_sql.DESCRIBED_COLUMNS,
    profiles.sentinel_audit: profiles_sql.FUTURE_DUE_DATES,
    profiles.sorted_head_and_tail: profiles_sql.INCOME_EXTREMES,
    distributions.describe_numeric_columns: distributions_sql.NUMERIC_SUMMARIES,
    distributions.box_statistics: distributions_sql.BOX_PLOT_STATISTICS,
    distributions.density_curves: distributions_sql.SCORE_DENSITIES,
    distributions.joint_score_distribution: distributions_sql.SCORE_GRID,
    distributions.loan_age_histogram: distributions_sql.LOAN_AGES,
    correlations.correlation_matrix: correlations_sql.PAIRWISE_CORRELATIONS,
    correlations.target_correlations: correlations_sql.NUMERIC_DEFAULT_CORRELATIONS,
    correlations.level_target_correlations: correlations_sql.LEVEL_DEFAULT_CORRELATIONS,
    correlations.gap_target_correlations: correlations_sql.MISSINGNESS_DEFAULT_CORRELATIONS,
    external_scores.roc_auc: external_scores_sql.RANK_AUC,
    external_scores.thresholded_auc: external_scores_sql.TRAPEZOID_AUC,
    external_scores.log_loss: external_scores_sql.MEAN_LOG_LOSS,
    external_scores.calibration_curve: external_scores_sql.CALIBRATION_BINS,
    external_scores.score_saturation: external_scores_sql.SATURATED_SCORES,
    external_scores.regression_errors: external_scores_sql.IMPUTATION_ERRORS,
    quality.check_unique_keys: quality_sql.KEY_UNIQUENESS,
    quality.check_key_coverage: quality_sql.KEY_COVERAGE,
    quality.lost_history_keys: quality_sql.ORPHAN_KEYS,
    quality.check_category_nulls: quality_sql.CATEGORY_NULLS,
    quality.check_loan_owners: quality_sql.LOAN_OWNERS,
    ingestion.ingest_application_csv: ingestion_sql.VALID_APPLICATION_LINES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, damaged_data_dir):
    """Run the selected comparisons in a thread pool, since jobs on small tables mostly wait on Spark."""
    data_dirs = {"clean": data_dir, "damaged": damaged_data_dir}

    def compare(job, tables):
        assert_matches_sql(
            job(spark, data_dirs[tables]), REFERENCE_SQL_BY_JOB[job], data_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["clean", "damaged"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()


def test_modeling_dataset_values_match_reference_sql(spark, any_data_dir):
    dataset_df = dataset.modeling_dataset(spark, any_data_dir)
    assert_matches_sql(
        dataset_df.drop("split"), dataset_sql.DATASET_VALUES, any_data_dir
    )
