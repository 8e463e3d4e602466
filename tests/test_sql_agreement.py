"""Compare every query that can be expressed in SQL with its reference SQL, row by row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tabwright.queries import (
    conversion,
    conversion_sql,
    diagnosis,
    diagnosis_sql,
    features,
    features_sql,
    files,
    files_sql,
    impressions,
    impressions_sql,
    records,
    records_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    files.load_impression_log: files_sql.ACCEPTED_LINES,
    files.validate_log_files: files_sql.FILE_OUTCOMES,
    files.rejected_log_lines: files_sql.REJECTED_LINES,
    files.infer_log_schema: files_sql.INFERRED_LOG_COLUMNS,
    files.log_files_to_feature_table: files_sql.FEATURES_FROM_FILES,
    files.merge_log_deliveries: files_sql.MERGED_LOG,
    files.refresh_features_with_late_rows: files_sql.FEATURES_WITH_LATE_ROWS,
    impressions.deduplicate_impressions: impressions_sql.DISTINCT_IMPRESSIONS,
    impressions.clean_impressions: impressions_sql.CLEAN_IMPRESSIONS,
    impressions.missing_value_report: impressions_sql.MISSING_VALUES,
    impressions.repeated_instance_report: impressions_sql.DUPLICATE_INSTANCES,
    impressions.local_time_columns: impressions_sql.SHANGHAI_TIMES,
    impressions.export_parsed_lists: impressions_sql.PARSED_LISTS,
    impressions.search_item_matches: impressions_sql.SEARCH_MATCHES,
    impressions.item_list_dimension: impressions_sql.ITEM_VERSIONS,
    impressions.attach_item_dimension: impressions_sql.IMPRESSIONS_BY_ITEM_VERSION,
    impressions.time_holdout: impressions_sql.SPLIT_BY_DAY,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.scoring_features: features_sql.SCORING_FEATURES,
    features.conversion_feature_matrix: features_sql.FEATURE_MATRIX,
    features.user_activity_counts: features_sql.USER_ACTIVITY,
    features.prior_purchase_counts: features_sql.PRIOR_PURCHASES,
    features.asof_purchase_counts: features_sql.PURCHASES_BEFORE_NEW_IMPRESSIONS,
    features.history_join_all_matches: features_sql.ALL_HISTORY_MATCHES,
    features.item_buyer_profiles: features_sql.ITEM_PROFILES,
    features.point_in_time_buyer_profiles: features_sql.POINT_IN_TIME_PROFILES,
    features.daily_buyer_profile_upsert: features_sql.PURCHASED_ITEM_PROFILES,
    features.impute_scoring_rows: features_sql.IMPUTED_USER_ATTRIBUTES,
    features.purchase_rate_by_feature: features_sql.PURCHASE_RATES,
    features.scoring_coverage_report: features_sql.SCORING_COVERAGE,
    conversion.baseline_log_loss: conversion_sql.BASELINE_LOSSES,
    records.class_distribution: records_sql.CLASS_DISTRIBUTION,
    records.encode_cohort_records: records_sql.ENCODED_OUTPATIENTS,
    records.encode_strings: records_sql.STRING_CODES,
    records.integer_feature_matrix: records_sql.INTEGER_FEATURES,
    diagnosis.majority_baseline_accuracy: diagnosis_sql.MAJORITY_ACCURACY,
    streams.stream_log_ingest: files_sql.ACCEPTED_LINES,
    streams.stream_clean_impressions: impressions_sql.CLEAN_IMPRESSIONS,
    streams.stream_user_activity: streams_sql.ACTIVITY_BY_HOUR,
    streams.stream_prior_purchases: streams_sql.PRIOR_PURCHASES_BY_SECOND,
    streams.stream_scoring_lookups: streams_sql.SCORING_LOOKUPS,
    steps.read_delimited: steps_sql.ALL_IMPRESSIONS,
    steps.write_feature_table: steps_sql.ALL_RECORDS,
    steps.write_scores: steps_sql.SHOP_RATE_SCORES,
    steps.select_columns: steps_sql.IDS_AND_LABEL,
    steps.drop_columns: steps_sql.RECORD_FEATURES,
    steps.filter_equals: steps_sql.OUTPATIENTS,
    steps.distinct_projection: steps_sql.SHOP_ITEMS,
    steps.append_rows: steps_sql.COMBINED_RECORDS,
    steps.deduplicate: steps_sql.DISTINCT_NEW_IMPRESSIONS,
    steps.replace_value: steps_sql.RECODED_GENDER,
    steps.sentinel_to_null: steps_sql.NULLED_SENTINELS,
    steps.drop_incomplete: steps_sql.COMPLETE_RECORDS,
    steps.fill_constant: steps_sql.FILLED_RECORDS,
    steps.map_values: steps_sql.SEX_CODES,
    steps.cast_integers: steps_sql.INTEGER_MEASUREMENTS,
    steps.impute_mean: steps_sql.IMPUTED_AGE,
    steps.impute_mode: steps_sql.IMPUTED_SEX,
    steps.group_counts: steps_sql.USER_SHOP_COUNTS,
    steps.conditional_mean: steps_sql.MEAN_PRICE_SOLD,
    steps.conditional_mode: steps_sql.BEST_SELLERS,
    steps.attach_aggregate: steps_sql.SHOP_IMPRESSION_COUNTS,
    steps.attach_dimension: steps_sql.KNOWN_CATEGORY_LISTS,
    steps.lookup_trained: steps_sql.TRAINED_PROFILES,
    steps.join_history: steps_sql.KNOWN_LABELS,
    steps.keep_members: steps_sql.RECORDS_OF_FREQUENT_CLASSES,
    steps.daily_activity: steps_sql.DAILY_ACTIVITY,
    steps.hourly_activity: steps_sql.HOURLY_ACTIVITY,
    steps.prior_event_count: steps_sql.PRIOR_SHOP_PURCHASES,
    steps.asof_event_count: steps_sql.PRIOR_ITEM_PURCHASES,
    steps.format_epoch: steps_sql.UTC_TIMES,
    steps.day_and_hour: steps_sql.DAYS_AND_HOURS,
    steps.split_list: steps_sql.ITEM_PROPERTIES,
    steps.split_pairs: steps_sql.GUESSES,
    steps.pair_keys: steps_sql.GUESSED_CATEGORIES,
    steps.pair_values: steps_sql.PREDICTED_PROPERTIES,
    steps.category_match: steps_sql.CATEGORY_MATCHES,
    steps.property_match: steps_sql.PROPERTY_MATCHES,
    steps.safe_ratio: steps_sql.SALES_PER_VIEW,
    steps.rebase: steps_sql.REBASED_CODES,
    steps.frequent_classes: steps_sql.FREQUENT_CLASSES,
    steps.class_deficits: steps_sql.CLASS_DEFICITS,
    steps.frequency_index: steps_sql.CLASS_CODES,
    steps.decode_labels: steps_sql.DECODED_LABELS,
    steps.assemble_features: steps_sql.FEATURE_ARRAYS,
    steps.log_loss: steps_sql.SHOP_RATE_LOSS,
    steps.accuracy: steps_sql.SINGLE_FEATURE_ACCURACY,
    steps.prediction_table: steps_sql.SINGLE_FEATURE_PREDICTIONS,
    steps.best_trial: steps_sql.MOST_ACCURATE_SOURCE,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, hostile_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {"typical": data_dir, "hostile": hostile_dir}

    def compare(query, tables):
        assert_matches_sql(
            query(spark, data_dirs[tables]), REFERENCE_SQL[query], data_dirs[tables]
        )

    pool = ThreadPoolExecutor(4)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["typical", "hostile"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node].result()
