"""Compare every query expressible in plain SQL with its reference SQL on edge-case data."""

import pytest

from riskframe.queries import (
    audits,
    encoding,
    evaluation,
    histories,
    intake,
    preparation,
    training_logs,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    audits.feature_stage_shapes: audits.FEATURE_STAGE_SHAPES_SQL,
    audits.label_balance: audits.LABEL_BALANCE_SQL,
    audits.history_key_audit: audits.HISTORY_KEY_AUDIT_SQL,
    audits.cardinality_profile: audits.CARDINALITY_PROFILE_SQL,
    audits.null_profile: audits.NULL_PROFILE_SQL,
    encoding.category_dictionary: encoding.CATEGORY_DICTIONARY_SQL,
    encoding.label_encode_previous: encoding.ENCODED_PREVIOUS_SQL,
    encoding.encode_with_saved_dictionary: encoding.ENCODED_WITH_SAVED_DICTIONARY_SQL,
    encoding.one_hot_applications: encoding.ONE_HOT_APPLICATIONS_SQL,
    encoding.assemble_training_set: encoding.TRAINING_SET_SQL,
    evaluation.roc_auc_per_score: evaluation.ROC_AUC_PER_SCORE_SQL,
    evaluation.roc_auc_by_segment: evaluation.ROC_AUC_BY_SEGMENT_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.precision_recall_curve: evaluation.PRECISION_RECALL_CURVE_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    histories.previous_count_and_total: histories.PREVIOUS_COUNT_AND_TOTAL_SQL,
    histories.previous_numeric_means: histories.PREVIOUS_NUMERIC_MEANS_SQL,
    histories.previous_category_modes: histories.PREVIOUS_CATEGORY_MODES_SQL,
    histories.card_recency_means: histories.CARD_RECENCY_MEANS_SQL,
    histories.card_latest_snapshot: histories.CARD_LATEST_SNAPSHOT_SQL,
    histories.bureau_enriched_applications: histories.BUREAU_ENRICHED_APPLICATIONS_SQL,
    histories.pos_recency_means: histories.POS_RECENCY_MEANS_SQL,
    histories.pos_latest_status: histories.POS_LATEST_STATUS_SQL,
    histories.installment_means: histories.INSTALLMENT_MEANS_SQL,
    histories.bureau_balance_features: histories.BUREAU_BALANCE_FEATURES_SQL,
    histories.loan_level_features: histories.LOAN_LEVEL_FEATURES_SQL,
    histories.card_features_at_cutoffs: histories.CARD_FEATURES_AT_CUTOFFS_SQL,
    histories.customer_order_features: histories.CUSTOMER_ORDER_FEATURES_SQL,
    intake.parse_application_files: intake.PARSED_APPLICATION_FILES_SQL,
    intake.infer_file_column_types: intake.FILE_COLUMN_TYPES_SQL,
    intake.head_rows_per_file: intake.HEAD_ROWS_PER_FILE_SQL,
    intake.stack_applications: intake.STACKED_APPLICATIONS_SQL,
    preparation.drop_sparse_and_zero_fill: preparation.ZERO_FILLED_CELLS_SQL,
    preparation.median_fill: preparation.MEDIAN_FILLED_SQL,
    preparation.standardize_applications: preparation.STANDARDIZED_APPLICATIONS_SQL,
    preparation.prepare_with_saved_state: preparation.PREPARED_WITH_SAVED_STATE_SQL,
    training_logs.early_stop_epochs: training_logs.EARLY_STOP_EPOCHS_SQL,
    training_logs.cv_mean_curves: training_logs.CV_MEAN_CURVES_SQL,
    training_logs.best_round_per_trial: training_logs.BEST_ROUND_PER_TRIAL_SQL,
    training_logs.best_trial_per_stage: training_logs.BEST_TRIAL_PER_STAGE_SQL,
    training_logs.tuned_parameters: training_logs.TUNED_PARAMETERS_SQL,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), REFERENCE_SQL_BY_QUERY[query], awkward_dir
    )
