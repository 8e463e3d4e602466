"""Column definitions, cleaning rules and row-level features for the impression log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions import lists
from tabwright.functions.clock import day_and_hour
from tabwright.functions.numbers import rebase, safe_ratio
from tabwright.operators.cleaning import (
    UNKNOWN_SENTINEL,
    deduplicate,
    drop_incomplete,
    replace_value,
)
from tabwright.schemas import IMPRESSIONS, conform_to_schema

TIME = "context_timestamp"
LABEL = "is_trade"
GENDER = "user_gender_id"
PREDICTED_CATEGORY_PROPERTY = "predict_category_property"
USER_AND_ITEM = ("user_id", "item_id")
ITEM_LISTS = ("item_category_list", "item_property_list")

# Base value of each encoded user attribute in the raw log.
CODE_OFFSETS = {
    "user_age_level": 1000,
    "user_occupation_id": 2000,
    "user_star_level": 3000,
}


def is_purchase() -> Column:
    """Return whether the impression led to a purchase; false for a null label."""
    return F.col(LABEL).eqNullSafe(1)


def recode_unknown_gender(log: DataFrame) -> DataFrame:
    """Recode unknown gender as 0, since it is too common to justify dropping those rows."""
    return replace_value(log, GENDER, UNKNOWN_SENTINEL, 0)


def drop_incomplete_rows(log: DataFrame) -> DataFrame:
    """Recode unknown gender, then drop rows with any null, NaN or numeric -1. Duplicates are kept."""
    return drop_incomplete(
        recode_unknown_gender(log), IMPRESSIONS.names, UNKNOWN_SENTINEL
    )


def clean_log(log: DataFrame) -> DataFrame:
    """Prepare the log for training by removing exact duplicates and incomplete rows."""
    return drop_incomplete_rows(deduplicate(conform_to_schema(log, IMPRESSIONS)))


def with_day_and_hour(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add the ``day`` of the month and the ``hour`` of each impression."""
    return log.withColumns(day_and_hour(TIME, tz))


def rebase_user_codes(log: DataFrame) -> DataFrame:
    """Convert the age, occupation and star level codes to zero-based values."""
    return log.withColumns(
        {name: rebase(name, offset) for name, offset in CODE_OFFSETS.items()}
    )


def parsed_item_lists() -> dict[str, Column]:
    """Return expressions that parse the item's delimited categories and properties into arrays."""
    return {name.removesuffix("_list"): lists.split_list(name) for name in ITEM_LISTS}


def parsed_lists() -> dict[str, Column]:
    """Return array expressions for the item lists and the query's predicted categories and properties."""
    predicted_pairs = lists.split_pairs(PREDICTED_CATEGORY_PROPERTY)
    return {
        **parsed_item_lists(),
        "category_property": predicted_pairs,
        "predict_category": lists.pair_keys(predicted_pairs),
        "predict_property": lists.pair_values(predicted_pairs),
    }


def with_row_level_features(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add the features that depend only on the current row. Null inputs produce null features."""
    category_col, property_col = ITEM_LISTS
    return rebase_user_codes(with_day_and_hour(log, tz)).withColumns(
        {
            "category_match": lists.category_match(
                category_col, PREDICTED_CATEGORY_PROPERTY
            ),
            "property_match": lists.property_match(
                property_col, PREDICTED_CATEGORY_PROPERTY
            ),
            "buy_show_rate": safe_ratio("item_sales_level", "item_pv_level"),
        }
    )
