"""Tests that built-in jobs expressible in SQL match the rows and types of their reference SQL."""

import pytest

from featureworks.queries import (
    features,
    files,
    interactions,
    predictions,
    recommendations,
    schedules,
    streams,
)
from tests.compare import assert_matches_sql
from tests.odd_tables import LOW_THRESHOLD_CONF
from tests.plans import recorded_plans
from tests.side_by_side import submit_selected_cases

REFERENCE_SQL = {
    files.csv_schema_infer: files.CSV_COLUMN_TYPES_SQL,
    files.csv_schema_check: files.CSV_SCHEMA_MISMATCHES_SQL,
    files.csv_scan_typed: files.RATING_RECORDS_SQL,
    files.csv_scan_raw: files.RAW_FIELDS_SQL,
    files.csv_scan_defaults: files.FILLED_EXAMPLE_LINES_SQL,
    files.csv_quarantine: files.REJECTED_LINES_SQL,
    files.json_instances_scan: files.TYPED_INSTANCES_SQL,
    interactions.ratings_by_movie: interactions.KEYED_RATINGS_SQL,
    interactions.rename_roles: interactions.EVENT_ROLES_SQL,
    interactions.interaction_triples_scaled: interactions.SCALED_CELLS_SQL,
    interactions.items_per_user: interactions.ITEMS_PER_USER_SQL,
    interactions.users_per_item: interactions.USERS_PER_ITEM_SQL,
    interactions.sparse_rows_chunked: interactions.MOVIE_CHUNKS_SQL,
    interactions.parts_per_customer: interactions.PARTS_PER_CUSTOMER_SQL,
    interactions.sparse_rows_merge: interactions.MERGED_LISTS_SQL,
    interactions.sparse_rows_transpose: interactions.TRANSPOSED_LISTS_SQL,
    interactions.sparse_rows_text_sink: interactions.VALID_SPARSE_ROWS_SQL,
    interactions.sparse_rows_tfrecord_sink: interactions.SIZED_RECORDS_SQL,
    interactions.preprocess_ratings_job: interactions.BOTH_ORIENTATIONS_SQL,
    interactions.sparse_store_merge_job: interactions.ALL_ENTRIES_PER_USER_SQL,
    interactions.latest_ratings_upsert: interactions.LATEST_RATINGS_SQL,
    features.vocabulary_fit: features.VOCABULARY_SQL,
    features.vocabulary_apply: features.TOKEN_IDS_SQL,
    features.vocabulary_upsert: features.EXTENDED_VOCABULARY_SQL,
    features.column_stats: features.COLUMN_STATISTICS_SQL,
    features.sum_to_average: features.AVERAGES_SQL,
    features.scale_min_max: features.UNIT_RANGES_SQL,
    features.scale_z_score: features.Z_SCORES_SQL,
    features.auto_features: features.DEFAULT_TRANSFORM_SQL,
    features.wide_deep_assemble: features.MODEL_INPUTS_SQL,
    features.transform_persist: features.TRANSFORMED_INSTANCES_SQL,
    features.dataset_with_schema: features.STORED_COLUMNS_SQL,
    features.analyze_and_transform: features.BASKET_FEATURES_SQL,
    features.prepare_features_job: features.PREPARED_SETS_SQL,
    features.auto_features_customers: features.CUSTOMER_FEATURES_SQL,
    features.user_features_from_ratings: features.USER_FEATURES_SQL,
    schedules.train_eval_split: schedules.SPLIT_ASSIGNMENTS_SQL,
    schedules.feature_label_split: schedules.FEATURES_AND_LABEL_SQL,
    schedules.batch_rows: schedules.PACKED_BATCHES_SQL,
    schedules.repeat_epochs: schedules.EPOCH_SCHEDULE_SQL,
    schedules.limit_steps: schedules.BUDGETED_STEPS_SQL,
    recommendations.factor_score_summary: recommendations.SCORE_RANGES_SQL,
    recommendations.factor_scores_rated_pairs: recommendations.SCORED_PAIRS_SQL,
    recommendations.top_k_items: recommendations.TOP_MOVIES_SQL,
    recommendations.top_k_unrated_items: recommendations.TOP_UNRATED_MOVIES_SQL,
    recommendations.top_k_users_per_item: recommendations.TOP_USERS_SQL,
    recommendations.top_k_related_items: recommendations.RELATED_MOVIES_SQL,
    recommendations.recommendation_hit_rate: recommendations.HIT_RATES_SQL,
    recommendations.recommendation_exposure: recommendations.EXPOSURE_SQL,
    predictions.batch_predict: predictions.EXAMPLE_PREDICTIONS_SQL,
    predictions.predict_job: predictions.INSTANCE_PREDICTIONS_SQL,
    predictions.export_rmse: predictions.EXPORT_ERRORS_SQL,
    predictions.rmse_by_segment: predictions.SEGMENT_ERRORS_SQL,
    predictions.export_prediction_shift: predictions.PREDICTION_SHIFT_SQL,
    predictions.transform_coverage_report: predictions.COVERAGE_SQL,
    streams.stream_ratings_ingest: streams.INGESTED_FILES_SQL,
    streams.stream_items_per_user: streams.RATED_ITEMS_PER_USER_SQL,
    streams.stream_daily_rmse: streams.DAILY_ERRORS_SQL,
    streams.stream_transform: features.EXPORT_TRANSFORM_SQL,
    streams.stream_column_stats: streams.RUNNING_STATISTICS_SQL,
    streams.stream_vocabulary: features.VOCABULARY_SQL,
    streams.stream_predict: streams.LATEST_PREDICTIONS_SQL,
    streams.stream_predict_new_exports: streams.TIMED_PREDICTIONS_SQL,
}


@pytest.fixture(scope="module")
def checks(request, spark, tiny_dir, odd_dir, empty_dir):
    """Submit the SQL comparisons, forcing edge-case data through the large-table code paths."""
    low_threshold_session = spark.newSession()
    for limit, value in LOW_THRESHOLD_CONF.items():
        low_threshold_session.conf.set(limit.setting, str(value))
    cases = {
        "sample": (spark, tiny_dir),
        "odd": (low_threshold_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(query, tables):
        session, data_dir = cases[tables]
        with recorded_plans(session) as plans:
            assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)
        return "".join(plans)

    yield from submit_selected_cases(request, check_query)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql_with_scalable_plan(request, checks, query, tables):
    plan = checks[request.node.name].result()
    assert "Physical Plan" in plan
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
