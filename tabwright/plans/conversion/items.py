"""Item dimension derived from the log, versioned by distinct category and property lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.aggregates import group_counts
from tabwright.operators.joins import join_aggregate, join_dimension
from tabwright.operators.projection import distinct_projection
from tabwright.plans.conversion.log import ITEM_LISTS, parsed_item_lists
from tabwright.workspace import materialize


def extract_item_versions(log: DataFrame) -> DataFrame:
    """Return the distinct item versions, parsing the list columns once per version."""
    versions = materialize(
        distinct_projection(log, ["item_id", *ITEM_LISTS]), "item-versions"
    )
    return versions.withColumns(parsed_item_lists())


def build_item_dimension(log: DataFrame) -> DataFrame:
    """Return the output of :func:`extract_item_versions` with each item's version count."""
    versions = extract_item_versions(log)
    return join_aggregate(
        versions, group_counts(versions, "item_id", "n_versions"), "item_id"
    )


def attach_item_versions(log: DataFrame) -> DataFrame:
    """Join each impression to every version of its item, flagging the version that was shown."""
    joined = join_dimension(
        log, extract_item_versions(log), "item_id", prefix="version_"
    )
    same_categories, same_properties = (
        F.col(name).eqNullSafe(F.col(f"version_{name}")) for name in ITEM_LISTS
    )
    is_own_version = F.col("item_id").isNotNull() & same_categories & same_properties
    return joined.select(
        *log.columns, *parsed_item_lists(), is_own_version.alias("is_own_version")
    )
