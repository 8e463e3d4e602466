"""Unit tests for the cleaning, aggregate, join, history, label, encoding and metric operators."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.operators import (
    aggregates,
    cleaning,
    encoding,
    history,
    joins,
    labels,
    metrics,
)
from tabwright.operators.ranking import add_global_rank, add_position_in_group
from tabwright.schemas import IMPRESSIONS, SchemaError, conform_to_schema
from tests.support import get_final_plan, make_log_df, values

PURCHASES = [(1, 10, 1), (1, 10, 1), (1, 10, 0), (1, 20, 0), (1, 30, 1), (1, 40, 0)]
EVENT_SCHEMA = "key int, ts bigint, bought int"

timestamps = st.none() | st.integers(-200, 200) | st.sampled_from([-(2**63), 2**63 - 1])
events = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), timestamps, st.integers(0, 1)), min_size=30
)


def test_conform_to_schema_matches_by_name_and_reports_all_errors(spark):
    log_df = make_log_df(spark, [{}])
    reordered_df = log_df.select(*reversed(log_df.columns), F.lit("x").alias("extra"))
    assert (
        conform_to_schema(
            reordered_df.withColumn("item_id", F.lit(10)), IMPRESSIONS
        ).dtypes
        == log_df.dtypes
    )
    assert conform_to_schema(reordered_df, IMPRESSIONS, keep_extra=True).columns == [
        *log_df.columns,
        "extra",
    ]
    with pytest.raises(
        SchemaError, match="item_id is double, not bigint; user_id is missing"
    ):
        conform_to_schema(
            log_df.drop("user_id").withColumn("item_id", F.lit(1.5)), IMPRESSIONS
        )


def test_sentinel_to_null_skips_strings_and_preserves_large_ids(spark):
    rows = [(2**53 + 1, "-1", -1.0), (-1, "", -2.0)]
    df = spark.createDataFrame(rows, "a long, b string, c double")
    assert values(cleaning.sentinel_to_null(df)) == [
        (None, "", -2.0),
        (2**53 + 1, "-1", None),
    ]


def test_nan_is_treated_as_missing(spark):
    df = spark.createDataFrame(
        [(1, math.nan), (None, 2.0), (3, 4.0)], "a int, b double"
    )
    assert values(cleaning.drop_incomplete(df)) == [(3, 4.0)]
    assert values(cleaning.drop_incomplete(df, subset="b"), "b") == [2.0, 4.0]
    assert values(cleaning.fill_constant(df, 2.5)) == [(1, 2.5), (2.5, 2), (3, 4)]


def test_conditional_mode_breaks_ties_by_smallest_value(spark):
    observations = [2, 2, 1, 1, 3, 3, None, None, None]
    df = spark.createDataFrame([(0, value) for value in observations], "k int, v int")
    assert values(aggregates.conditional_mode(df, "k", "v")) == [(0, 1)]


def test_imputation_uses_source_table_without_rounding(spark):
    target_df = spark.createDataFrame([(None,), (7,)], "v int")
    source_df = spark.createDataFrame([(2,), (4,), (0,), (4,)], "age int")
    assert values(aggregates.impute_mean(target_df, "v", source_df, "age")) == [2.5, 7]
    assert values(aggregates.impute_mode(target_df, "v", source_df, "age")) == [4, 7]
    assert values(
        aggregates.impute_mode(target_df, "v", source_df.limit(0), "age")
    ) == [None, 7]


def test_prior_event_count_counts_distinct_earlier_timestamps(spark):
    df = spark.createDataFrame(PURCHASES, EVENT_SCHEMA)
    counts_df = history.prior_event_count(df, "key", "ts", F.col("bought") == 1)
    assert values(counts_df, "earlier_events") == [0, 0, 0, 1, 1, 2]

    keys_df = spark.createDataFrame([(1,), (2,)], "key int")
    joined_df = joins.join_history(keys_df, counts_df, "key", "earlier_events")
    assert values(joined_df) == [*((1, count) for count in (0, 0, 0, 1, 1, 2)), (2, 0)]


@settings(max_examples=6, deadline=None, database=None)
@given(events, events)
def test_asof_event_count_matches_brute_force(spark, query_rows, history_rows):
    result_rows = history.asof_event_count(
        spark.createDataFrame(query_rows, EVENT_SCHEMA),
        spark.createDataFrame(history_rows, EVENT_SCHEMA),
        "key",
        "ts",
        F.col("bought") == 1,
    ).collect()
    assert len(result_rows) == len(query_rows)
    for key, ts, _, count in result_rows:
        valid_rows = [row for row in history_rows if None not in (key, ts, *row)]
        assert count == len(
            {t for k, t, bought in valid_rows if k == key and bought and t < ts}
        )


def test_running_totals_accumulate_across_time_buckets(spark):
    rows = [
        (key, ts, ts % 7) for key in (1, 2) for ts in range(-9000, 20_000, 700 * key)
    ]
    events_df = spark.createDataFrame(rows, "key int, ts bigint, a int").withColumn(
        "b", F.col("a")
    )
    for row in history.running_totals(events_df, "key", "ts", ["a"], ["b"]).collect():
        prior_values = [a for key, ts, a in rows if key == row.key and ts < row.ts]
        assert (row.a_before, row.b_before) == (
            sum(prior_values),
            max(prior_values, default=None),
        )


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100)
    lookup_df = spark.range(50).withColumn("value", F.col("id") * 2)
    broadcast_join_df = joins.join_aggregate(
        df, joins.broadcast_if_small(lookup_df), "id"
    )
    shuffle_join_df = joins.join_aggregate(
        df, joins.broadcast_if_small(lookup_df, max_bytes=100), "id"
    )
    assert "BroadcastHashJoin" in get_final_plan(broadcast_join_df)
    assert "Broadcast" not in get_final_plan(shuffle_join_df)
    assert values(broadcast_join_df) == values(shuffle_join_df)


def test_ranks_have_no_gaps_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = add_global_rank(spark.range(3000).repartition(5), [F.desc("id")])
    assert values(ranked_df) == [(i, 3000 - i) for i in range(3000)]


def test_positions_have_no_gaps_within_groups(spark):
    df = spark.range(20_000).withColumn("group", F.col("id") < 15_000)
    assert values(add_position_in_group(df, "group", "id"), "group", "position") == [
        (group, position)
        for group, n in ((False, 5000), (True, 15_000))
        for position in range(n)
    ]


def test_label_encoding_orders_by_frequency_then_name_and_round_trips(spark):
    class_sizes = {"b": 6, "a": 6, "big": 10, "five": 5, None: 9}
    df = spark.createDataFrame(
        [(label,) for label, size in class_sizes.items() for _ in range(size)],
        "y string",
    )
    label_index = labels.build_label_index(df, "y")
    assert values(label_index) == [("a", 1), ("b", 2), ("big", 0)]
    encoded_df = labels.encode_labels(df, "y", label_index)
    decoded_rows = labels.decode_labels(
        encoded_df, labels.LABEL_CODE, label_index, "name"
    ).collect()
    assert len(decoded_rows) == 22 and all(row.name == row.y for row in decoded_rows)


def test_unseen_strings_are_encoded_as_next_unused_index(spark):
    train_df = spark.createDataFrame(
        [("b", None, 1), ("c", None, 2)], "s string, blank string, n int"
    )
    scoring_df = spark.createDataFrame(
        [("c", "x", 1), ("z", "x", 1), (None, None, 1)], train_df.schema
    )
    encoded_df = encoding.encode_strings(scoring_df, fit_on=train_df)
    assert values(encoded_df, "s", "s_code", "blank_code") == [
        (None, 2, 0),
        ("c", 1, 0),
        ("z", 2, 0),
    ]


def test_assembled_features_are_finite_and_preserve_names(spark):
    df = spark.createDataFrame(
        [(2**53 + 1, math.inf, None, 0.5)], "a long, b double, c int, d float"
    )
    features_df = encoding.assemble_features(
        df, ["c", "a", "b", "d"], categorical=["c"]
    )
    assert values(features_df, "features") == [[-999, 2.0**53, -999, 0.5]]
    assert encoding.feature_names(features_df) == ["c", "a", "b", "d"]
    assert encoding.categorical_features(features_df) == ["c"]
    with pytest.raises(ValueError, match="not among the features"):
        encoding.assemble_features(df, ["a"], categorical=["c"])


def test_log_loss_clips_probabilities_and_skips_unlabelled_rows(spark):
    df = spark.createDataFrame(
        [(1, 0.8), (0, 0.4), (None, 0.1), (2, 0.1)], "y int, p double"
    )
    assert values(metrics.log_loss(df, "y", "p")) == [
        (2, pytest.approx(0.366985, abs=1e-6))
    ]
    clipped_loss_df = metrics.log_loss(df, "y", F.lit(0.0))
    assert values(clipped_loss_df, "log_loss") == [pytest.approx(-math.log(1e-15) / 2)]


def test_accuracy_applies_weights_and_counts_nulls_as_incorrect(spark):
    df = spark.createDataFrame(
        [(1, 1, 3), (1, 2, 1), (None, None, 4)], "y int, guess int, n int"
    )
    assert values(metrics.accuracy(df, "y", "guess", "n")) == [(8, 3, 0.375)]
    assert values(metrics.accuracy(df.limit(0), "y", "guess")) == [(0, 0, None)]


def test_area_under_roc_counts_ties_as_half_and_requires_both_classes(spark):
    df = spark.createDataFrame(
        [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1)], "y int, p double"
    )
    assert metrics.area_under_roc(df, "y", "p") == pytest.approx(3.5 / 4)
    assert metrics.area_under_roc(df.filter("y = 1"), "y", "p") is None


def test_confusion_matrix_includes_zero_count_cells(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 0), (0, 2)], "y int, guess int")
    assert values(metrics.confusion_matrix(df, "y", "guess", [0, 2])) == [
        (0, 0, 3, 0.75),
        (0, 2, 1, 0.25),
        (2, 0, 0, None),
        (2, 2, 0, None),
    ]


def test_best_trial_breaks_ties_by_trial_order(spark):
    trials_df = spark.createDataFrame(
        [(0, None), (1, 0.7), (3, 0.9), (2, 0.9)], "seed int, m double"
    )
    assert values(metrics.best_trial(trials_df, "m", "seed"), "seed") == [2]
    flagged_df = metrics.mark_best(trials_df, "m", "seed", lower_is_better=True)
    assert values(flagged_df.filter("is_best"), "seed") == [1]
