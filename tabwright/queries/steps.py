"""Individual steps of the two pipelines, each run in isolation on a full table.

They serve as operator usage examples and allow each step to be inspected or benchmarked separately.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from tabwright.functions import clock, lists, numbers
from tabwright.models import forest
from tabwright.operators import (
    activity,
    aggregates,
    cleaning,
    history,
    joins,
    labels,
    metrics,
    projection,
    sampling,
)
from tabwright.operators.encoding import FEATURES, MISSING_FEATURE
from tabwright.plans.conversion.features import build_training_features
from tabwright.plans.conversion.log import (
    CODE_OFFSETS,
    GENDER,
    PREDICTED_CATEGORY_PROPERTY,
    LABEL,
    TIME,
    is_purchase,
    rebase_user_codes,
    with_day_and_hour,
)
from tabwright.plans.conversion.profiles import PROFILE_FEATURES
from tabwright.plans.diagnosis.classifier import tree_matrix
from tabwright.plans.diagnosis.cohort import (
    COHORT_SOURCE,
    DIAGNOSIS,
    RECORD_KEY,
    SEX_CODES,
    Cohort,
)
from tabwright.schemas import IMPRESSIONS, PATIENT_RECORDS
from tabwright.sources import delimited
from tabwright.sources.tables import read_table
from tabwright.workspace import new_folder_path

_USER_AND_SHOP = ("user_id", "shop_id")

# Delimited text


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write impressions as space-delimited text and read them back with an explicit schema."""
    output_dir = new_folder_path(spark, "log-text")
    delimited.write_delimited(read_table(spark, data_dir, "impressions"), output_dir)
    return delimited.read_delimited(
        spark, output_dir, schema=IMPRESSIONS, multi_line=True
    )


def write_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip patient records through CSV, including commas, quotes and NaN values."""
    output_dir = new_folder_path(spark, "record-text")
    delimited.write_feature_table(
        read_table(spark, data_dir, "patient_records"), output_dir
    )
    return delimited.read_feature_table(spark, output_dir, PATIENT_RECORDS)


def write_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back baseline scores for new impressions, using shop conversion rates."""
    output_dir = new_folder_path(spark, "scores")
    new_impressions = read_table(spark, data_dir, "new_impressions")
    scored = _with_shop_rate(
        new_impressions, read_table(spark, data_dir, "impressions")
    )
    delimited.write_scores(scored, output_dir)
    return delimited.read_scores(spark, output_dir)


# Projection, filtering and missing values


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the instance ID, item ID and label, renaming the label to ``purchased``."""
    impressions = read_table(spark, data_dir, "impressions")
    return projection.select_columns(
        impressions, ["instance_id", "item_id", LABEL], {LABEL: "purchased"}
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the record ID, source and diagnosis, leaving only feature columns."""
    records = read_table(spark, data_dir, "patient_records")
    return projection.drop_columns(records, ["source", DIAGNOSIS])


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter patient records to outpatients."""
    records = read_table(spark, data_dir, "patient_records")
    return projection.filter_equals(records, "source", COHORT_SOURCE)


def distinct_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct shop-item pairs in the impression log."""
    impressions = read_table(spark, data_dir, "impressions")
    return projection.distinct_projection(impressions, ["shop_id", "item_id"])


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled and new patient records, excluding the diagnosis column."""
    return projection.append_rows(
        read_table(spark, data_dir, "patient_records").drop(DIAGNOSIS),
        read_table(spark, data_dir, "new_patient_records"),
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate rows from the scoring batch."""
    return cleaning.deduplicate(read_table(spark, data_dir, "new_impressions"))


def replace_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode unknown gender to 0 in the impression log."""
    return cleaning.replace_value(read_table(spark, data_dir, "impressions"), GENDER)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the -1 sentinel with null in all numeric impression columns."""
    return cleaning.sentinel_to_null(read_table(spark, data_dir, "impressions"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop patient records that contain a null or NaN."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, "patient_records"))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in patient records with -999."""
    return cleaning.fill_constant(
        read_table(spark, data_dir, "patient_records"), MISSING_FEATURE
    )


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's sex to a numeric code, keeping the original column."""
    records = read_table(spark, data_dir, "patient_records").select("record_id", "sex")
    return cleaning.map_values(records, "sex", SEX_CODES, "sex_code")


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``rest_hours`` and ``marker`` to integers, truncating toward zero."""
    measurements = ["rest_hours", "marker"]
    records = read_table(spark, data_dir, "patient_records").select(
        "record_id", *measurements
    )
    return cleaning.cast_integers(records, measurements)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing age in new records with the mean from labelled records."""
    new_records = read_table(spark, data_dir, "new_patient_records").select(
        "record_id", "age"
    )
    return aggregates.impute_mean(
        new_records, "age", read_table(spark, data_dir, "patient_records"), "age"
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sex in new records with the mode from labelled records."""
    new_records = read_table(spark, data_dir, "new_patient_records").select(
        "record_id", "sex"
    )
    return aggregates.impute_mode(
        new_records, "sex", read_table(spark, data_dir, "patient_records"), "sex"
    )


# Aggregations, joins and event history


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per user and shop."""
    return aggregates.group_counts(
        read_table(spark, data_dir, "impressions"), _USER_AND_SHOP
    )


def conditional_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price level of purchases per shop."""
    impressions = read_table(spark, data_dir, "impressions")
    return aggregates.conditional_mean(
        impressions, "shop_id", "item_price_level", is_purchase()
    )


def conditional_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shop's best-selling item."""
    impressions = read_table(spark, data_dir, "impressions")
    return aggregates.conditional_mode(
        impressions, "shop_id", "item_id", is_purchase(), "best_seller"
    )


def attach_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each impression to its shop's impression count."""
    impressions = read_table(spark, data_dir, "impressions").select(
        "instance_id", "shop_id"
    )
    return joins.join_aggregate(
        impressions, aggregates.group_counts(impressions, "shop_id"), "shop_id"
    )


def attach_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new impression to every category list seen for its item in the training log."""
    columns = ["item_id", "item_category_list"]
    item_dimension = projection.distinct_projection(
        read_table(spark, data_dir, "impressions"), columns
    )
    new_impressions = read_table(spark, data_dir, "new_impressions").select(
        "instance_id", *columns
    )
    return joins.join_dimension(new_impressions, item_dimension, prefix="known_")


def lookup_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each new impression's buyer profile in the training table; unseen items get null."""
    training_features = build_training_features(
        read_table(spark, data_dir, "impressions")
    )
    new_impressions = read_table(spark, data_dir, "new_impressions").select(
        "instance_id", "item_id"
    )
    return joins.lookup_training_values(
        new_impressions, training_features, "item_id", list(PROFILE_FEATURES)
    )


def join_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new impression to every distinct historical label for its ID, defaulting to 0."""
    new_impressions = read_table(spark, data_dir, "new_impressions").select(
        "instance_id"
    )
    known_labels = (
        read_table(spark, data_dir, "impressions")
        .select("instance_id", LABEL)
        .distinct()
    )
    return joins.join_history(new_impressions, known_labels, "instance_id", LABEL)


def keep_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter records to frequent diagnoses with a semi join."""
    records = read_table(spark, data_dir, "patient_records")
    return joins.semi_join(
        records, labels.frequent_classes(records, DIAGNOSIS), DIAGNOSIS
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the row count per user and calendar date to each new impression."""
    new_impressions = read_table(spark, data_dir, "new_impressions").select(
        "instance_id", "user_id", clock.local_date(TIME).alias("log_date")
    )
    return activity.add_daily_activity(new_impressions, day="log_date")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the row count per user, day and hour to each new impression."""
    new_impressions = with_day_and_hour(read_table(spark, data_dir, "new_impressions"))
    return activity.add_hourly_activity(
        new_impressions.select("instance_id", "user_id", "day", "hour")
    )


def prior_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct earlier purchase timestamps for each impression's user and shop."""
    impressions = read_table(spark, data_dir, "impressions")
    events = impressions.select("instance_id", *_USER_AND_SHOP, TIME, LABEL)
    return history.prior_event_count(events, _USER_AND_SHOP, TIME, is_purchase())


def asof_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct earlier purchase timestamps for each new impression's item."""
    impressions = read_table(spark, data_dir, "impressions")
    new_impressions = read_table(spark, data_dir, "new_impressions").select(
        "instance_id", "item_id", TIME
    )
    return history.asof_event_count(
        new_impressions, impressions, "item_id", TIME, is_purchase()
    )


# Row-level expressions


def format_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each impression's timestamp as a UTC string."""
    return _derive_impression_columns(
        spark, data_dir, utc_time=clock.format_epoch(TIME)
    )


def day_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each impression's UTC day of month and hour."""
    return _derive_impression_columns(spark, data_dir, **clock.day_and_hour(TIME))


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each impression's item property list into an array."""
    return _derive_impression_columns(
        spark, data_dir, properties=lists.split_list("item_property_list")
    )


def split_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each impression's search predictions into an array of arrays."""
    return _derive_impression_columns(
        spark, data_dir, guesses=lists.split_pairs(PREDICTED_CATEGORY_PROPERTY)
    )


def pair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the categories from each impression's search predictions."""
    return _derive_impression_columns(
        spark,
        data_dir,
        categories=lists.pair_keys(lists.split_pairs(PREDICTED_CATEGORY_PROPERTY)),
    )


def pair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a flat array of properties from each impression's search predictions."""
    predicted_properties = lists.pair_values(
        lists.split_pairs(PREDICTED_CATEGORY_PROPERTY), value_sep=","
    )
    return _derive_impression_columns(spark, data_dir, properties=predicted_properties)


def category_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the item categories matching each impression's search predictions."""
    match_count = lists.category_match(
        "item_category_list", PREDICTED_CATEGORY_PROPERTY
    )
    return _derive_impression_columns(spark, data_dir, category_match=match_count)


def property_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the item properties matching each impression's search predictions."""
    match_count = lists.property_match(
        "item_property_list", PREDICTED_CATEGORY_PROPERTY
    )
    return _derive_impression_columns(spark, data_dir, property_match=match_count)


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of item sales level to page-view level for each impression."""
    rate = numbers.safe_ratio("item_sales_level", "item_pv_level")
    return _derive_impression_columns(spark, data_dir, buy_show_rate=rate)


def rebase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each impression's user codes to zero-based values."""
    impressions = read_table(spark, data_dir, "impressions")
    return rebase_user_codes(impressions).select("instance_id", *CODE_OFFSETS)


# Classes and predictions


def frequent_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnoses with more than five records."""
    return labels.frequent_classes(
        read_table(spark, data_dir, "patient_records"), DIAGNOSIS
    )


def class_deficits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many more records each diagnosis needs to match the majority class."""
    return labels.class_deficits(
        read_table(spark, data_dir, "patient_records"), DIAGNOSIS
    )


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label index that maps frequent diagnoses to codes."""
    return labels.build_label_index(
        read_table(spark, data_dir, "patient_records"), DIAGNOSIS
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode label codes back to names for records with frequent diagnoses."""
    cohort = Cohort.of(read_table(spark, data_dir, "patient_records"))
    codes = cohort.records.select("record_id", labels.LABEL_CODE)
    return labels.decode_labels(codes, labels.LABEL_CODE, cohort.dictionary, DIAGNOSIS)


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly oversample outpatients with frequent diagnoses to equal class sizes."""
    outpatients = Cohort.of(
        read_table(spark, data_dir, "patient_records")
    ).outpatients()
    return sampling.oversample(outpatients, labels.LABEL_CODE, RECORD_KEY)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each record's features into the input array for the tree models."""
    return tree_matrix(read_table(spark, data_dir, "patient_records")).select(
        "record_id", FEATURES
    )


def oob_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-bag accuracy of a random forest trained on records from all sources."""
    records = Cohort.of(read_table(spark, data_dir, "patient_records")).records
    matrix = tree_matrix(records).select(*RECORD_KEY, labels.LABEL_CODE, FEATURES)
    return forest.oob_accuracy(matrix, labels.LABEL_CODE, RECORD_KEY)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-sample log loss of the shop conversion rate baseline."""
    impressions = read_table(spark, data_dir, "impressions")
    return metrics.log_loss(
        _with_shop_rate(impressions, impressions), LABEL, delimited.SCORE
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of predicting diagnosis from the first questionnaire answer alone."""
    predictions = _with_single_feature_prediction(
        read_table(spark, data_dir, "patient_records")
    )
    return metrics.accuracy(predictions, DIAGNOSIS, "guess")


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each record's diagnosis with the prediction from its first questionnaire answer."""
    predictions = _with_single_feature_prediction(
        read_table(spark, data_dir, "patient_records")
    )
    return metrics.prediction_table(predictions, RECORD_KEY, DIAGNOSIS, "guess")


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source where predictions from the first questionnaire answer are most accurate."""
    predictions = _with_single_feature_prediction(
        read_table(spark, data_dir, "patient_records")
    )
    accuracy_by_source = metrics.accuracy(
        predictions.dropna(subset="source"), DIAGNOSIS, "guess", by="source"
    )
    return metrics.best_trial(accuracy_by_source, "accuracy", "source")


def _derive_impression_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    impressions = read_table(spark, data_dir, "impressions")
    return impressions.withColumns(columns).select("instance_id", *columns)


def _with_shop_rate(df: DataFrame, train_df: DataFrame) -> DataFrame:
    shop_rates = aggregates.conditional_mean(
        train_df, "shop_id", LABEL, name=delimited.SCORE
    )
    scored = joins.join_aggregate(df, shop_rates, "shop_id")
    return aggregates.impute_mean(scored, delimited.SCORE, train_df, LABEL)


def _with_single_feature_prediction(records: DataFrame) -> DataFrame:
    mode_by_score = aggregates.conditional_mode(
        records, "score_1", DIAGNOSIS, name="guess"
    )
    return joins.join_aggregate(records, mode_by_score, "score_1")
