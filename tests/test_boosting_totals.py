"""Test the data that executors return to the driver during a boosting pass."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from tabwright.models import boosting
from tabwright.models.boosting import BoostingSettings, train_boosted_trees
from tabwright.operators.encoding import assemble_features


def test_driver_collects_single_compressed_aggregate(spark, monkeypatch):
    histogram = np.random.default_rng(0).integers(-(2**24), 2**24, (32, 2000)) / 2**20
    histogram, original_collect, collected = histogram.view(complex), RDD.collect, []

    def collect_and_record(rdd):
        collected.extend(original_collect(rdd))
        return collected

    monkeypatch.setattr(RDD, "collect", collect_and_record)
    monkeypatch.setattr(boosting, "_SUMS_PER_REDUCER", 3)
    sums_rdd = spark.sparkContext.parallelize(range(7), 7).map(
        lambda task_id: task_id * histogram
    )
    assert (boosting._total(sums_rdd, histogram.shape) == 21 * histogram).all()
    (payload,) = collected
    assert len(payload) < 0.7 * histogram.nbytes


def make_wide_dataset(spark):
    columns = (
        "pmod(hash(id), 250) a",
        "pmod(xxhash64(id), 250) b",
        "pmod(hash(id, 1), 2) y",
    )
    return assemble_features(spark.range(4000).selectExpr(*columns), ["a", "b"])


@pytest.mark.parametrize("side_by_side, returned_levels", [(1, 2), (6, 0)])
def test_deep_levels_and_concurrent_fits_collect_only_splits(
    spark, monkeypatch, side_by_side, returned_levels
):
    train_df = make_wide_dataset(spark)
    settings = BoostingSettings(rounds=2, depth=5)
    baseline = train_boosted_trees(train_df, "y", settings)
    original_total, shapes = boosting._total, []

    def aggregate_and_record(sums_rdd, shape):
        shapes.append(shape)
        return original_total(sums_rdd, shape)

    monkeypatch.setattr(boosting, "_total", aggregate_and_record)
    monkeypatch.setattr(boosting, "_MOST_UNREDUCED_SUMS", 0)
    monkeypatch.setattr(boosting, "_MOST_RETURNED_SUMS", 600)
    distributed_settings = replace(
        settings, one_task_cells=0, side_by_side=side_by_side
    )
    assert (
        train_boosted_trees(train_df, "y", distributed_settings).to_json()
        == baseline.to_json()
    )
    assert len(shapes) == settings.rounds * returned_levels
