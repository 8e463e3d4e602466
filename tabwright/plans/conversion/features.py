"""The 29 features of the purchase model, for training and scoring."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.clock import format_epoch
from tabwright.operators.activity import (
    DAILY_ACTIVITY_COL,
    HOURLY_ACTIVITY_COL,
    user_activity,
)
from tabwright.operators.aggregates import as_scalar_struct
from tabwright.operators.cleaning import (
    UNKNOWN_SENTINEL,
    fill_missing,
    is_complete,
    sentinel_to_null,
)
from tabwright.operators.history import asof_event_count, prior_event_count
from tabwright.operators.joins import join_aggregate, semi_join_batch
from tabwright.operators.repeats import deduplicate_wide
from tabwright.plans.conversion.log import (
    PREDICTED_CATEGORY_PROPERTY,
    ITEM_LISTS,
    LABEL,
    TIME,
    USER_AND_ITEM,
    clean_log,
    recode_unknown_gender,
    is_purchase,
    parsed_lists,
    rebase_user_codes,
    with_day_and_hour,
    with_row_level_features,
)
from tabwright.plans.conversion.profiles import (
    ITEM_AND_TIME,
    PROFILE_FEATURES,
    attach_profiles,
    build_purchased_item_profiles,
    build_fallback_profile,
    fill_missing_profiles,
    build_point_in_time_profiles,
)
from tabwright.schemas import IMPRESSIONS, NEW_IMPRESSIONS, conform_to_schema
from tabwright.sources.stored import VersionedOutput
from tabwright.workspace import materialize

PURCHASE_COUNT = "num_user_buy_item"

# The model's features, in the order of the feature matrix.
MODEL_FEATURES = (
    "num_user_buy_item",
    "item_user_occupation_mode",
    "item_user_gender_mode",
    "item_user_mean_star_level",
    "item_user_mean_age_level",
    "buy_show_rate",
    "property_match",
    "category_match",
    "item_id",
    "item_brand_id",
    "item_city_id",
    "item_price_level",
    "item_sales_level",
    "item_collected_level",
    "item_pv_level",
    "user_gender_id",
    "user_occupation_id",
    "user_age_level",
    "user_star_level",
    "user_query_day",
    "user_query_day_hour",
    "hour",
    "shop_id",
    "shop_review_num_level",
    "shop_star_level",
    "shop_review_positive_rate",
    "shop_score_service",
    "shop_score_delivery",
    "shop_score_description",
)
# Activity counts include future rows, so they are unavailable when an impression arrives.
STREAMING_FEATURES = tuple(
    name
    for name in MODEL_FEATURES
    if name not in (DAILY_ACTIVITY_COL, HOURLY_ACTIVITY_COL)
)

ROW_KEYS = ("instance_id", "user_id", TIME, "day")
TRAINING_COLUMNS = (*ROW_KEYS, LABEL, *MODEL_FEATURES)
SCORING_COLUMNS = (*ROW_KEYS, *MODEL_FEATURES)


def with_purchase_counts(df: DataFrame) -> DataFrame:
    """Add the number of distinct prior purchase timestamps for each row's user and item."""
    return prior_event_count(df, USER_AND_ITEM, TIME, is_purchase(), PURCHASE_COUNT)


def prepare_training_rows(log: DataFrame) -> DataFrame:
    """Clean the log and materialize only the columns needed for purchase history and profiles."""
    cleaned = rebase_user_codes(clean_log(log))
    columns = ["instance_id", *USER_AND_ITEM, TIME, LABEL, *PROFILE_FEATURES.values()]
    return materialize(cleaned.select(*columns), "training-rows")


class TrainingStatistics(Model):
    """Three lookup tables derived from the training log, used to score new impressions.

    ``transform`` adds all model features. New rows are neither deduplicated nor cleaned, since
    each needs a score, and columns outside the log schema pass through.
    """

    TABLES = ("purchases", "profiles", "fallback")

    def __init__(
        self,
        purchases: DataFrame,
        profiles: DataFrame,
        fallback: DataFrame,
        tz: str = "UTC",
    ):
        super().__init__()
        self.purchases = purchases
        self.profiles = profiles
        self.fallback = fallback
        self.tz = tz

    @classmethod
    def of(cls, df: DataFrame, tz: str = "UTC") -> "TrainingStatistics":
        """Build statistics from :func:`prepare_training_rows` or a training feature table."""
        purchases = df.filter(is_purchase()).select(*USER_AND_ITEM, TIME)
        profiles = build_purchased_item_profiles(df).drop("purchases")
        return cls(purchases, profiles, build_fallback_profile(df), tz)

    def computed_once(self) -> "TrainingStatistics":
        """Materialize the profiles and the fallback for reuse in training and scoring."""
        profiles = materialize(self.profiles, "profiles")
        fallback = materialize(self.fallback, "fallback")
        return TrainingStatistics(self.purchases, profiles, fallback, self.tz)

    def narrowed_to(self, batch: DataFrame) -> "TrainingStatistics":
        """Filter the lookup tables to a small batch's keys to avoid shuffling unused rows."""
        purchases = semi_join_batch(self.purchases, batch, USER_AND_ITEM)
        profiles = semi_join_batch(self.profiles, batch, "item_id")
        return TrainingStatistics(purchases, profiles, self.fallback, self.tz)

    def with_arrival_features(self, new_log: DataFrame) -> DataFrame:
        """Add the features that do not depend on other new rows."""
        df = with_row_level_features(
            conform_to_schema(new_log, NEW_IMPRESSIONS, keep_extra=True), self.tz
        )
        df = asof_event_count(
            df, self.purchases, USER_AND_ITEM, TIME, name=PURCHASE_COUNT
        )
        return attach_profiles(df, self.profiles, self.fallback)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self.with_arrival_features(dataset)
        return user_activity(df, counted=with_day_and_hour(dataset, self.tz))

    def save(self, folder: str) -> None:
        """Commit the statistics as a new version of ``folder``. Safe to retry if interrupted."""
        with VersionedOutput(
            self.purchases.sparkSession, folder
        ).new_commit() as version_path:
            self.write_tables(version_path)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, tz: str = "UTC"
    ) -> "TrainingStatistics":
        """Load the latest version committed by :meth:`save`."""
        return cls.read_tables(spark, VersionedOutput(spark, folder).current(), tz)

    def write_tables(self, folder: str) -> None:
        """Write the tables as Parquet to new subfolders of ``folder``."""
        for name in self.TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")

    @classmethod
    def read_tables(
        cls, spark: SparkSession, folder: str, tz: str
    ) -> "TrainingStatistics":
        """Read the tables written by :meth:`write_tables`."""
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in cls.TABLES), tz)


class ConversionFeatures(Estimator):
    """Fits :class:`TrainingStatistics` on a labelled log, standalone or in an MLlib pipeline."""

    def __init__(self, tz: str = "UTC"):
        super().__init__()
        self.tz = tz

    def _fit(self, dataset: DataFrame) -> TrainingStatistics:
        return TrainingStatistics.of(prepare_training_rows(dataset), self.tz)


@dataclass(frozen=True)
class TrainingLog:
    """A deduplicated, labelled log with row-level features and an ``is_complete`` flag.

    Deduplication must read the large list columns. Its result is materialized, so downstream
    feature aggregations scan a few narrow columns instead of recomputing it.
    """

    rows: DataFrame
    tz: str

    @classmethod
    def prepare(
        cls, log: DataFrame, tz: str = "UTC", keep_lists: bool = False
    ) -> "TrainingLog":
        """Validate the schema of ``log``, deduplicate it and materialize the result."""
        df = recode_unknown_gender(
            deduplicate_wide(conform_to_schema(log, IMPRESSIONS), "instance_id")
        )
        df = df.withColumn("is_complete", is_complete(df, sentinel=UNKNOWN_SENTINEL))
        df = with_row_level_features(df, tz)
        if not keep_lists:
            df = df.drop(*ITEM_LISTS, PREDICTED_CATEGORY_PROPERTY)
        return cls(materialize(df, "training-log"), tz)

    def before(self, day: int) -> "TrainingLog":
        """Return the log filtered to rows before the given day of the month."""
        return TrainingLog(self.rows.filter(F.col("day") < day), self.tz)

    def cleaned(self) -> DataFrame:
        """Return the complete rows, which are eligible for training."""
        return self.rows.filter("is_complete").drop("is_complete")

    def statistics(self) -> TrainingStatistics:
        """Build the lookup tables for scoring new impressions against this log."""
        return TrainingStatistics.of(self.cleaned(), self.tz)

    def user_features(self, df: DataFrame | None = None) -> DataFrame:
        """Give the cleaned rows, or a projection of them, their purchase and activity counts.

        Rows that cleaning drops still count as activity, but never as purchases.
        """
        history = self.cleaned()
        df = history if df is None else df
        df = asof_event_count(
            df, history, USER_AND_ITEM, TIME, is_purchase(), PURCHASE_COUNT
        )
        return user_activity(df, counted=self.rows)

    def features(
        self, point_in_time: bool = False, statistics: TrainingStatistics | None = None
    ) -> DataFrame:
        """Build the training table, with parsed lists and a formatted time if lists were kept.

        By default a purchase contributes to its own item's buyer profile, causing target leakage.
        With ``point_in_time``, a row's profile uses only strictly earlier purchases. Pass
        ``statistics`` to avoid recomputing them for this log.
        """
        statistics, cleaned = statistics or self.statistics(), self.cleaned()

        def add_lookup_features(df: DataFrame) -> DataFrame:
            df = self.user_features(df)
            if not point_in_time:
                return attach_profiles(df, statistics.profiles, statistics.fallback)
            df = join_aggregate(
                df, build_point_in_time_profiles(cleaned), ITEM_AND_TIME
            )
            return fill_missing_profiles(df, statistics.fallback)

        if PREDICTED_CATEGORY_PROPERTY not in cleaned.columns:
            return add_lookup_features(cleaned).select(*TRAINING_COLUMNS)
        # Run the three lookups on the keys alone, so the large list columns are shuffled only once.
        join_keys = [*USER_AND_ITEM, TIME]
        lookup_df = add_lookup_features(
            cleaned.select(*join_keys, "day", "hour").distinct()
        ).drop("day", "hour")
        display_cols = {"time": format_epoch(TIME, self.tz), **parsed_lists()}
        df = join_aggregate(cleaned, lookup_df, join_keys).withColumns(display_cols)
        return df.select(*TRAINING_COLUMNS, *display_cols)


def build_training_features(
    log: DataFrame, tz: str = "UTC", keep_lists: bool = False
) -> DataFrame:
    """Clean a labelled log and compute the 29 model features."""
    return TrainingLog.prepare(log, tz, keep_lists).features()


def build_scoring_features(
    new_log: DataFrame, train_df: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """Compute the 29 model features for new impressions, returning one row per input row.

    ``train_df`` supplies history and profiles: the output of :func:`prepare_training_rows` or a
    training feature table.
    """
    return (
        TrainingStatistics.of(train_df, tz).transform(new_log).select(*SCORING_COLUMNS)
    )


def impute_user_attributes(new_log: DataFrame, log: DataFrame) -> DataFrame:
    """Impute unknown user attributes with the cleaned log's means and modes; add ``n_filled``."""
    attributes = list(PROFILE_FEATURES.values())
    fill_values = as_scalar_struct(build_fallback_profile(clean_log(log)))
    df = sentinel_to_null(recode_unknown_gender(new_log), cols=attributes)
    n_filled = sum(F.isnull(attribute).cast("int") for attribute in attributes)
    return fill_missing(
        df.withColumn("n_filled", n_filled),
        {attribute: fill_values[name] for name, attribute in PROFILE_FEATURES.items()},
    )
