"""Queries that inspect, clean and split the impression log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.clock import format_epoch
from tabwright.functions.lists import category_match, property_match
from tabwright.operators.cleaning import deduplicate
from tabwright.operators.sketches import find_heavy_hitters
from tabwright.operators.splitting import stable_test_flag
from tabwright.plans.conversion import items, reports
from tabwright.plans.conversion.jobs import publish_text_table
from tabwright.plans.conversion.log import (
    PREDICTED_CATEGORY_PROPERTY,
    ITEM_LISTS,
    LABEL,
    TIME,
    clean_log,
    drop_incomplete_rows,
    parsed_lists,
    with_day_and_hour,
)
from tabwright.plans.conversion.validation import split_by_day
from tabwright.sources.stored import write_splits
from tabwright.sources.tables import read_table, read_table_repartitioned
from tabwright.workspace import new_folder_path


def deduplicate_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate impressions, recording each row's occurrence count in ``copies``."""
    return deduplicate(read_table(spark, data_dir, "impressions"), count_as="copies")


def clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, complete impressions eligible for training."""
    return clean_log(read_table(spark, data_dir, "impressions"))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column and the rows and purchases dropped because of them."""
    return reports.summarize_missing_values(read_table(spark, data_dir, "impressions"))


def repeated_instance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate instance IDs and the columns with conflicting values."""
    return reports.find_duplicate_instances(read_table(spark, data_dir, "impressions"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, items and shops that account for at least 1% of impressions."""
    impressions = read_table(spark, data_dir, "impressions")
    return find_heavy_hitters(impressions, ["user_id", "item_id", "shop_id"])


def approx_lookup_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of users, items and purchase pairs by date."""
    return reports.estimate_lookup_growth(read_table(spark, data_dir, "impressions"))


def local_time_columns(
    spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai"
) -> DataFrame:
    """Return each impression's formatted timestamp, day and hour in time zone ``tz``."""
    impressions = read_table(spark, data_dir, "impressions")
    times = impressions.select(
        "instance_id", TIME, format_epoch(TIME, tz).alias("local_time")
    )
    return with_day_and_hour(times, tz)


def export_parsed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three delimited columns into arrays and round-trip them through CSV."""
    list_columns = parsed_lists()
    parsed = read_table_repartitioned(spark, data_dir, "impressions").withColumns(
        list_columns
    )
    return publish_text_table(
        parsed.select("instance_id", *list_columns), new_folder_path(spark, "lists")
    )


def search_item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the item categories and properties matching each impression's search predictions."""
    categories, properties = ITEM_LISTS
    return read_table_repartitioned(spark, data_dir, "impressions").select(
        "instance_id",
        "item_id",
        category_match(categories, PREDICTED_CATEGORY_PROPERTY).alias("category_match"),
        property_match(properties, PREDICTED_CATEGORY_PROPERTY).alias("property_match"),
        property_match(properties, PREDICTED_CATEGORY_PROPERTY, value_sep=",").alias(
            "property_match_split"
        ),
    )


def item_list_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item dimension from complete rows, keeping every version of each item's lists."""
    return items.build_item_dimension(
        drop_incomplete_rows(read_table(spark, data_dir, "impressions"))
    )


def attach_item_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw impression to every version of its item's category and property lists."""
    return items.attach_item_versions(
        read_table(spark, data_dir, "impressions")
    ).select(
        "instance_id", "item_id", "item_category", "item_property", "is_own_version"
    )


def time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training (before day 24) and holdout tables, then read both splits back."""
    split = split_by_day(read_table(spark, data_dir, "impressions"))
    stored = write_splits(split, new_folder_path(spark, "holdout"), test_name="holdout")
    return stored.select("instance_id", TIME, LABEL, "day", "side")


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign impressions to train or test by ID alone, so the split is stable as the log grows."""
    split_name = F.when(stable_test_flag("instance_id"), "test").otherwise("train")
    impressions = read_table(spark, data_dir, "impressions")
    return impressions.select("instance_id", TIME, split_name.alias("side"))
