"""Tests that approximate statistics stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.operators.sketches import approx_column_quantiles, find_heavy_hitters
from tabwright.queries import features, features_sql, impressions
from tabwright.queries.impressions_sql import UTC_TIME
from tests.support import run_sql, values


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id, bucket = F.col("id"), F.col("id") % 1000
    key = (
        F.when(bucket < 10, -1)
        .when(bucket < 18, -2)
        .when(bucket < 351, -3)
        .when(bucket > 450, row_id)
    )
    heavy_hitters_df = find_heavy_hitters(
        spark.range(0, 400_000, 1, 7).select(key.alias("key")), ["key"]
    )
    assert values(heavy_hitters_df) == [
        ("key", -3, pytest.approx(133_200, abs=400), 400_000),
        ("key", -1, pytest.approx(4000, abs=400), 400_000),
    ]


def test_log_heavy_hitters_are_within_error_bounds(spark, any_dir):
    heavy_hitters = impressions.approx_heavy_keys(spark, any_dir).collect()
    for column in ("user_id", "item_id", "shop_id"):
        exact = run_sql(
            f"SELECT {column}, count(*) FROM impressions GROUP BY ALL", any_dir
        )
        counts = dict(zip(*exact.to_pydict().values()))
        total = sum(counts.values())
        estimates = {
            row.key_value: row for row in heavy_hitters if row.key_column == column
        }
        assert {key for key, n in counts.items() if n >= total / 100} - {None} <= set(
            estimates
        )
        for key, row in estimates.items():
            assert (
                key is not None
                and counts[key] >= 0.009 * total
                and row.total_rows == total
            )
            assert abs(row.estimated_rows - counts[key]) <= total / 1000


def test_lookup_growth_is_within_error_bounds(spark, any_dir):
    exact = run_sql(
        f"""
        SELECT log_date, count(*), count(DISTINCT user_id), count(DISTINCT item_id),
               count(DISTINCT user_id || ' ' || item_id) FILTER (is_trade = 1)
        FROM (SELECT DISTINCT {UTC_TIME}::DATE AS log_date FROM impressions)
        JOIN impressions ON {UTC_TIME}::DATE <= log_date GROUP BY log_date ORDER BY log_date
        """,
        any_dir,
    )
    assert values(impressions.approx_lookup_growth(spark, any_dir)) == [
        (
            date,
            row_count,
            *(pytest.approx(count, rel=0.03) for count in distinct_counts),
        )
        for date, row_count, *distinct_counts in zip(*exact.to_pydict().values())
    ]


def test_all_missing_column_has_null_quantiles(spark):
    df = spark.createDataFrame([(None, 1), (float("nan"), 3)], "a double, b int")
    assert values(approx_column_quantiles(df, ["a", "b"], [50])) == [
        ("a", 50, 0, None),
        ("b", 50, 2, 1.0),
    ]


def test_feature_quantiles_are_within_rank_error_bounds(spark, data_dir):
    rows = features.approx_feature_quantiles(spark, data_dir).collect()
    exact = {
        "training": run_sql(features_sql.TRAINING_FEATURES, data_dir),
        "scoring": run_sql(features_sql.SCORING_FEATURES, data_dir),
    }
    assert len({row[:3] for row in rows}) == len(rows) == 2 * 29 * 7
    for dataset, feature, pct, n_values, quantile in rows:
        sorted_values = np.sort(
            exact[dataset][feature].drop_null().to_numpy().astype(float)
        )
        ranks = 1 + np.flatnonzero(sorted_values == quantile)
        assert n_values == len(sorted_values)
        assert np.abs(ranks - pct / 100 * n_values).min() <= 1 + 0.002 * n_values
