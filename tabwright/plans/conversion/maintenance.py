"""Incremental updates to the stored log and its feature table for late-arriving files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.clock import local_date
from tabwright.operators.activity import (
    DAILY_ACTIVITY_COL,
    HOURLY_ACTIVITY_COL,
    user_activity,
)
from tabwright.operators.history import asof_event_count
from tabwright.operators.joins import broadcast_if_small, join_lookup, semi_join_batch
from tabwright.operators.projection import append_rows, distinct_projection
from tabwright.operators.repeats import deduplicate_wide
from tabwright.plans.conversion.features import (
    PURCHASE_COUNT,
    TRAINING_COLUMNS,
    TrainingLog,
    TrainingStatistics,
    build_training_features,
)
from tabwright.plans.conversion.ingest import QUARANTINE, delivered_rows
from tabwright.plans.conversion.log import TIME, USER_AND_ITEM, with_day_and_hour
from tabwright.plans.conversion.profiles import PROFILE_FEATURES, attach_profiles
from tabwright.schemas import IMPRESSIONS, conform_to_schema
from tabwright.sources.log_files import LINE_KEY
from tabwright.sources.stored import StoredTable
from tabwright.workspace import materialize, scratch_scope

_MAX_LISTED_DATES = 1000
_USER_AND_DAY = ("user_id", "day")
_COUNT_FEATURES = (PURCHASE_COUNT, DAILY_ACTIVITY_COL, HOURLY_ACTIVITY_COL)


class LogStore:
    """A folder with the tables ``log``, ``features`` and ``quarantine``.

    The log is deduplicated, append-only and partitioned by UTC date. The ``inserted`` flag
    distinguishes merged rows from those in the initial load.
    """

    def __init__(self, spark: SparkSession, folder: str, tz: str = "UTC"):
        self.spark, self.tz = spark, tz
        self.log = StoredTable(spark, f"{folder}/log", partition_by="log_date")
        # Rows that share this key share every derived value, so they are replaced together.
        self.features = StoredTable(
            spark, f"{folder}/features", keys=[*USER_AND_ITEM, TIME]
        )
        self.quarantine = StoredTable(spark, f"{folder}/{QUARANTINE}", keys=LINE_KEY)

    @scratch_scope()
    def start(self, log: DataFrame) -> None:
        """Initialize the store with the distinct rows of ``log``. No-op if already initialized."""
        if not self.log.commits():
            deduplicated = deduplicate_wide(
                conform_to_schema(log, IMPRESSIONS), "instance_id"
            )
            self.log.replace(_with_storage_columns(deduplicated, inserted=False))

    @scratch_scope()
    def merge(self, batch: DataFrame) -> None:
        """Append the distinct rows of ``batch`` that have no exact match in the stored log.

        The scan is pruned to the batch's date partitions, unless there are too many to list.
        Only stored rows with a matching ``instance_id`` are compared on all columns.
        """
        incoming = _with_storage_columns(
            conform_to_schema(batch, IMPRESSIONS), inserted=True
        )
        self.start(batch.limit(0))
        existing = self.log.read()
        date_col = F.col("log_date")
        dates = [
            day
            for (day,) in incoming.select(date_col)
            .distinct()
            .take(_MAX_LISTED_DATES + 1)
        ]
        if len(dates) <= _MAX_LISTED_DATES:
            existing = existing.filter(date_col.isin(dates) | date_col.isNull())
        candidates = semi_join_batch(existing, incoming, "instance_id")
        self.log.append(
            incoming.subtract(candidates.withColumn("inserted", F.lit(True)))
        )

    @scratch_scope()
    def merge_files(self, folder: str) -> None:
        """Merge a folder of labelled log files, quarantining invalid lines."""
        with delivered_rows(self.spark, folder, self.quarantine.upsert) as batch:
            self.merge(batch)

    @scratch_scope()
    def refresh_features(self) -> DataFrame:
        """Update the feature table from the stored log and return it.

        Each feature commit is labelled with the last log commit it processed. A repeated refresh,
        or a retry after an interruption, therefore picks up exactly the unprocessed rows.
        """
        last_processed = max(map(int, self.features.labels()), default=0)
        pending_commits = [
            commit for commit in self.log.commits() if commit.number > last_processed
        ]
        if last_processed:
            # Non-delta commits are compactions, which add no new rows.
            pending_commits = [
                commit for commit in pending_commits if commit.kind == "delta"
            ]
        if pending_commits:
            label = str(pending_commits[-1].number)
            if last_processed:
                self.features.upsert(
                    self._changes(self.log.read_commits(pending_commits)), label
                )
            else:
                self.features.replace(
                    build_training_features(self.log.read(), self.tz), label
                )
        return self.features.read()

    def _changes(self, late_rows: DataFrame) -> DataFrame:
        """Return the feature rows to insert or update as a result of ``late_rows``.

        A stored row's counts can change only if a late row matches on (user, day) or (user, item),
        so a high-volume user's other rows are not recounted. Any other row changes only if its
        item's profile or the fallback profile does.
        """
        incoming = TrainingLog.prepare(late_rows, self.tz)
        existing = self.features.read()
        base_cols = existing.drop(*_COUNT_FEATURES, *PROFILE_FEATURES).columns
        affected = [incoming.cleaned().select(base_cols)]
        statistics = TrainingStatistics.of(
            append_rows(existing.select(base_cols), *affected)
        )
        unaffected = existing
        for join_key in (_USER_AND_DAY, USER_AND_ITEM):
            incoming_keys = broadcast_if_small(
                distinct_projection(incoming.rows, join_key)
            )
            affected.append(
                join_lookup(unaffected, incoming_keys, join_key, "left_semi").select(
                    base_cols
                )
            )
            unaffected = join_lookup(unaffected, incoming_keys, join_key, "left_anti")
        rows = self._recounted(
            append_rows(*affected), statistics.purchases
        ).unionByName(
            unaffected.withColumn("stored_profile", F.struct(*PROFILE_FEATURES)).drop(
                *PROFILE_FEATURES
            ),
            allowMissingColumns=True,
        )
        refreshed = attach_profiles(rows, statistics.profiles, statistics.fallback)
        is_changed = ~F.col("stored_profile").eqNullSafe(F.struct(*PROFILE_FEATURES))
        return refreshed.filter(is_changed).select(*TRAINING_COLUMNS)

    def _recounted(self, rows: DataFrame, purchases: DataFrame) -> DataFrame:
        """Add the purchase and activity counts. Of the log, only users and times are read."""
        rows = materialize(rows, "affected-rows")
        purchases = semi_join_batch(purchases, rows, USER_AND_ITEM)
        impressions = with_day_and_hour(
            self.log.read().select("user_id", TIME), self.tz
        )
        with_purchase_count = asof_event_count(
            rows, purchases, USER_AND_ITEM, TIME, name=PURCHASE_COUNT
        )
        return user_activity(
            with_purchase_count, semi_join_batch(impressions, rows, _USER_AND_DAY)
        )


def _with_storage_columns(log: DataFrame, inserted: bool) -> DataFrame:
    log_date = local_date(TIME).cast("string")
    return log.withColumns({"inserted": F.lit(inserted), "log_date": log_date})
