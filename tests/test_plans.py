"""Tests that physical plans scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tabwright.operators import aggregates, joins
from tabwright.operators.activity import user_activity
from tabwright.operators.history import prior_event_count
from tabwright.plans.conversion.features import build_training_features
from tabwright.plans.conversion.maintenance import LogStore
from tabwright.queries import features, impressions, records, streams
from tabwright.sources.stored import StoredTable
from tests.support import get_final_plan, make_impression, values

# Make Spark treat a few megabytes of data like a table that is too large to broadcast.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
}
NUM_ROWS = 120_000


@pytest.fixture
def hot_log(spark, configure):
    """Return a skewed log where a third of the rows share one user, item and timestamp."""
    configure(CLUSTER_LIKE_CONF)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    columns = {
        name: F.lit(value) for name, value in make_impression(is_trade=1).items()
    }
    columns |= {
        name: F.xxhash64("id", F.lit(name)) for name in ("instance_id", "shop_id")
    }
    columns |= {
        "user_id": skewed_key,
        "item_id": skewed_key,
        "day": F.lit(1),
        "hour": F.lit(2),
    }
    return spark.range(0, NUM_ROWS, 1, 16).withColumns(columns).drop("id")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_initial_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def get_initial_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_subplans(plan):
    """Yield the subtree rooted at each shuffle Exchange in a physical plan string."""
    lines = plan.splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines] + [0]
    for start, line in enumerate(lines):
        if line[depths[start] :].startswith("Exchange"):
            end = next(
                i for i in range(start + 1, len(depths)) if depths[i] <= depths[start]
            )
            yield "\n".join(lines[start:end])


@pytest.mark.parametrize(
    "step",
    [
        lambda df: joins.join_aggregate(
            df, aggregates.group_counts(df, "item_id"), "item_id"
        ),
        lambda df: joins.semi_join(df, df, "item_id"),
        lambda df: joins.semi_join(df, df, "item_id").distinct(),
        lambda df: prior_event_count(
            df, "user_id", "context_timestamp", F.col("is_trade") == 1
        ),
        user_activity,
    ],
    ids=["aggregate", "members", "distinct-members", "history", "activity"],
)
def test_hot_key_is_spread_across_partitions(hot_log, step):
    partition_ids = (
        step(hot_log).withColumn("task", F.spark_partition_id()).toPandas().task
    )
    assert len(partition_ids) == NUM_ROWS
    assert partition_ids.value_counts().max() < NUM_ROWS / 10


def test_join_key_with_high_fan_out_is_salted(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    join_key = F.when(F.col("id") < 200, 0).when(F.col("id") < 290, F.col("id"))
    left_df = spark.range(300).withColumn("key", join_key)
    right_df = spark.range(250).select(
        join_key.alias("key"), F.col("id").alias("match")
    )
    joined_df = joins.join_all_matches(left_df, right_df, "key", pairs_per_task=1000)
    assert values(joined_df) == values(
        left_df.join(right_df, "key", "left"), *joined_df.columns
    )
    partition_ids = joined_df.withColumn("task", F.spark_partition_id()).toPandas().task
    assert partition_ids.value_counts().max() < len(partition_ids) / 3


def test_all_feature_table_joins_use_skew_optimization(hot_log):
    features_df = build_training_features(hot_log)
    plan = get_final_plan(features_df.agg(F.max(F.xxhash64(*features_df.columns))))
    assert re.findall(r"\w+Join\S*", plan) == ["SortMergeJoin(skew=true)"] * 3


def test_list_columns_are_shuffled_once_after_deduplication(hot_log, configure):
    configure({"spark.sql.debug.maxToStringFields": "99"})
    plan = get_initial_plan(build_training_features(hot_log, keep_lists=True))
    assert (
        sum("item_property_list" in subplan for subplan in get_shuffle_subplans(plan))
        == 1
    )


@pytest.mark.parametrize(
    "query", [streams.stream_prior_purchases, features.daily_buyer_profile_upsert]
)
def test_upsert_filters_stored_table_before_every_shuffle(
    spark, hostile_dir, configure, written_plans, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    query(spark, hostile_dir)
    subplans = [
        subplan
        for plan in written_plans
        for subplan in get_shuffle_subplans(plan)
        if "commit#" in subplan
    ]
    assert subplans and all(
        re.search("BroadcastHashJoin .* LeftSemi", subplan) for subplan in subplans
    )


def test_key_filter_is_pushed_down_to_upserted_table_scans(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=["id"])
    for _ in range(2):
        table.upsert(spark.range(9))
    assert get_initial_plan(table.read().where("id = 7")).count("EqualTo(id,7)") == 2


@pytest.mark.parametrize(
    "query",
    [
        features.conversion_feature_matrix,
        features.scoring_features,
        features.point_in_time_buyer_profiles,
        features.impute_scoring_rows,
        records.oversample_classes,
    ],
)
def test_feature_queries_avoid_python_udfs_and_cross_joins(
    spark, hostile_dir, written_plans, query
):
    for plan in [get_final_plan(query(spark, hostile_dir)), *written_plans]:
        assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [records.sample_per_class, features.prior_purchase_counts]
)
def test_recomputation_after_shuffle_file_loss_is_deterministic(
    spark, hostile_dir, query
):
    result_df = query(spark, hostile_dir)
    expected_rows = values(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert values(result_df) == expected_rows


def test_fallback_values_reuse_one_subquery(spark, hostile_dir):
    plan = get_final_plan(features.scoring_features(spark, hostile_dir))
    assert sorted(re.findall(r"- (\w*Subquery) ", plan)) == ["ReusedSubquery"] * 3 + [
        "Subquery"
    ]


def test_scans_prune_unused_columns(spark, hostile_dir):
    plan = get_final_plan(impressions.local_time_columns(spark, hostile_dir))
    assert "ReadSchema: struct<instance_id:bigint,context_timestamp:bigint>" in plan


def test_cleaning_filters_are_pushed_down_past_deduplication(spark, hostile_dir):
    plan = get_final_plan(impressions.clean_impressions(spark, hostile_dir))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(item_id\)", plan)


def get_unfiltered_list_shuffles(plans):
    """Return shuffle subplans that include list columns without filtering to duplicate IDs."""
    list_shuffles = [
        subplan
        for plan in plans
        for subplan in get_shuffle_subplans(plan)
        if "item_property_list" in subplan
    ]
    return [
        subplan
        for subplan in list_shuffles
        if re.findall(r"_key#\d+L\], (Left\w+)", subplan) != ["LeftSemi"]
    ]


def test_log_preparation_shuffles_only_rows_with_duplicate_ids(
    spark, hostile_dir, written_plans
):
    build_training_features(
        spark.read.parquet(f"{hostile_dir}/impressions.parquet"), keep_lists=True
    )
    assert written_plans and not get_unfiltered_list_shuffles(written_plans)


def test_new_store_shuffles_list_columns_only_to_partition_by_date(
    spark, hostile_dir, written_plans, tmp_path
):
    store = LogStore(spark, str(tmp_path))
    store.start(spark.read.parquet(f"{hostile_dir}/impressions.parquet"))
    store.refresh_features()
    (date_shuffle,) = get_unfiltered_list_shuffles(written_plans)
    assert "log_date" in date_shuffle


def test_cleaning_stream_shuffles_only_rows_with_duplicate_ids(
    spark, hostile_dir, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    streams.stream_clean_impressions(spark, hostile_dir)
    assert written_plans and not get_unfiltered_list_shuffles(written_plans)
