"""Queries that build the purchase model's features, individually and as a full feature set."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.activity import user_activity
from tabwright.operators.cleaning import deduplicate
from tabwright.operators.encoding import FEATURES
from tabwright.operators.history import asof_event_count
from tabwright.operators.joins import join_aggregate, join_history
from tabwright.plans.conversion import features, jobs, profiles, reports
from tabwright.plans.conversion.features import (
    PURCHASE_COUNT,
    TrainingLog,
    prepare_training_rows,
    with_purchase_counts,
)
from tabwright.plans.conversion.log import (
    LABEL,
    TIME,
    USER_AND_ITEM,
    drop_incomplete_rows,
    is_purchase,
    with_day_and_hour,
)
from tabwright.plans.conversion.model import build_labelled_matrix
from tabwright.sources.tables import read_table
from tabwright.workspace import materialize, new_folder_path


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned log with all 29 features to a feature table and read it back."""
    log = read_table(spark, data_dir, "impressions")
    return jobs.build_feature_table(log, new_folder_path(spark, "training"))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 29 features for new impressions, using the training log's history and profiles."""
    train = prepare_training_rows(read_table(spark, data_dir, "impressions"))
    return features.build_scoring_features(
        read_table(spark, data_dir, "new_impressions"), train
    )


def conversion_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and an ordered array of finite feature values for each training row."""
    rows = features.build_training_features(read_table(spark, data_dir, "impressions"))
    return build_labelled_matrix(rows).select("instance_id", "label", FEATURES)


def user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate impressions and add each user's daily and hourly impression counts."""
    deduplicated = deduplicate(read_table(spark, data_dir, "impressions"))
    rows = with_day_and_hour(deduplicated.select("instance_id", "user_id", TIME))
    return user_activity(materialize(rows, "visits"))


def prior_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior purchases with the same user and item for each cleaned impression."""
    rows = prepare_training_rows(read_table(spark, data_dir, "impressions"))
    return with_purchase_counts(rows.select("instance_id", *USER_AND_ITEM, TIME, LABEL))


def asof_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged purchases with the same user and item before each new impression's timestamp."""
    # The count is over distinct timestamps (in seconds), so the history needs no deduplication.
    history = drop_incomplete_rows(read_table(spark, data_dir, "impressions"))
    new_log = read_table(spark, data_dir, "new_impressions")
    rows = new_log.select("instance_id", *USER_AND_ITEM, TIME)
    return asof_event_count(
        rows, history, USER_AND_ITEM, TIME, is_purchase(), PURCHASE_COUNT
    )


def history_join_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new impression to all training rows with the same user and item."""
    counts = prior_purchase_counts(spark, data_dir).select(
        *USER_AND_ITEM, TIME, PURCHASE_COUNT
    )
    history = materialize(
        counts.withColumnRenamed(TIME, "history_timestamp"), "history"
    )
    rows = read_table(spark, data_dir, "new_impressions").select(
        "instance_id", *USER_AND_ITEM
    )
    return join_history(
        rows, history, USER_AND_ITEM, PURCHASE_COUNT, carry="history_timestamp"
    )


def item_buyer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each item's buyer profile, along with the fallback for unseen items."""
    log = read_table(spark, data_dir, "impressions")
    return jobs.build_item_profiles(log, new_folder_path(spark, "profiles"))


def point_in_time_buyer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned impression to its item's buyer profile from strictly earlier purchases."""
    rows = prepare_training_rows(read_table(spark, data_dir, "impressions"))
    return join_aggregate(
        rows, profiles.build_point_in_time_profiles(rows), profiles.ITEM_AND_TIME
    ).select(
        "instance_id", "item_id", TIME, "earlier_purchases", *profiles.PROFILE_FEATURES
    )


def daily_buyer_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert buyer profiles from daily batches of purchases and return the resulting table."""
    purchases = prepare_training_rows(
        read_table(spark, data_dir, "impressions").filter(is_purchase())
    )
    return profiles.upsert_daily_profiles(purchases, new_folder_path(spark, "profiles"))


def impute_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing user attributes in new impressions using statistics from the cleaned log."""
    imputed = features.impute_user_attributes(
        read_table(spark, data_dir, "new_impressions"),
        read_table(spark, data_dir, "impressions"),
    )
    return imputed.select(
        "instance_id", *profiles.PROFILE_FEATURES.values(), "n_filled"
    )


def purchase_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase rates per value of the match count, activity, history and hour features."""
    log = read_table(spark, data_dir, "impressions")
    return reports.compute_purchase_rates(TrainingLog.prepare(log).user_features())


def scoring_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of scoring rows that match known items and users or fall back to defaults."""
    return reports.compute_scoring_coverage(
        read_table(spark, data_dir, "new_impressions"),
        read_table(spark, data_dir, "impressions"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature quantiles for training and scoring rows to detect drift."""
    log = TrainingLog.prepare(read_table(spark, data_dir, "impressions"))
    scoring = log.statistics().transform(read_table(spark, data_dir, "new_impressions"))
    return reports.compute_feature_drift(log.features(), scoring)
