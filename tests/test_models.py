"""Tests for classifiers on small synthetic datasets with known solutions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabwright import filesystem
from tabwright.models import boosting
from tabwright.models.binning import find_bins
from tabwright.models.boosting import (
    BoostedTrees,
    BoostingSettings,
    train_boosted_trees,
)
from tabwright.models.forest import oob_accuracy, train_random_forest
from tabwright.models.logistic import train_logistic
from tabwright.models.training import task_count
from tabwright.operators.encoding import assemble_features
from tabwright.operators.metrics import accuracy
from tabwright.operators.sampling import repeat_rows
from tabwright.plans.diagnosis.classifier import DiagnosisModel, tree_matrix
from tabwright.plans.diagnosis.cohort import Cohort, Sides
from tabwright.schemas import PATIENT_RECORDS
from tabwright.workspace import get_shared_root
from tests.support import make_record, values


def make_classification_df(spark, classes, n_rows=400, seed=0):
    """Generate rows with noisy labels based on two ordinal features and one categorical feature."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, [12, 6, 4], (n_rows, 3))
    signal = x[:, 0] / 4 + (x[:, 1] > 2) + (x[:, 2] == 1) + rng.normal(0, 0.4, n_rows)
    y = np.digitize(signal, np.linspace(1, 3, classes + 1)[1:-1])
    weights = rng.integers(1, 4, n_rows)
    rows = np.c_[np.arange(n_rows), x, y, weights].tolist()
    df = spark.createDataFrame(rows, "id int, a int, b int, kind int, y int, w int")
    return (
        assemble_features(df, ["a", "b", "kind"], categorical=["kind"]),
        x,
        y,
        weights,
    )


def collect_margins(model, df):
    return np.array(
        [margins for _, margins in values(df.select("id", model.margins(df)))]
    )


def compute_accuracy(model, df):
    return accuracy(model.transform(df), "y", "prediction").first().accuracy


def fit_reference_tree(x, gradient, hessian, settings):
    """Grow a tree best-first by exhaustive search on unbinned data; return per-row leaf values."""

    def newton_step(mask):
        return gradient[mask].sum() / (hessian[mask].sum() + settings.l2)

    def score_leaf(mask):
        return gradient[mask].sum() * newton_step(mask)

    splits = [
        x[:, column] > value for column in (0, 1) for value in np.unique(x[:, column])
    ]
    splits += [x[:, 2] == value for value in np.unique(x[:, 2])]
    leaves = [(np.full(len(x), True), 0)]
    while len(leaves) != settings.max_leaves:
        candidates = [
            (
                score_leaf(mask & split) + score_leaf(mask & ~split) - score_leaf(mask),
                index,
                split,
            )
            for index, (mask, depth) in enumerate(leaves)
            for split in splits
            if depth < settings.depth
            and min(hessian[mask & split].sum(), hessian[mask & ~split].sum()) >= 1
        ]
        gain, index, split = max(
            candidates, key=lambda c: c[0], default=(0, None, None)
        )
        if gain <= 1e-9:
            break
        mask, depth = leaves.pop(index)
        leaves += [(mask & split, depth + 1), (mask & ~split, depth + 1)]
    return -settings.rate * sum(mask * newton_step(mask) for mask, _ in leaves)


@pytest.mark.parametrize(
    "options", [{}, {"max_leaves": 6}, {"max_leaves": 6, "one_task_cells": 0}]
)
def test_binary_boosting_matches_reference_implementation(spark, options):
    df, x, y, w = make_classification_df(spark, classes=2)
    settings = BoostingSettings(rounds=4, depth=4, **options)
    expected = np.full(len(y), np.log(w[y == 1].sum() / w[y == 0].sum()))
    for _ in range(settings.rounds):
        p = 1 / (1 + np.exp(-expected))
        expected += fit_reference_tree(x, w * (p - y), w * p * (1 - p), settings)
    model = train_boosted_trees(df, "y", settings, weight="w")
    assert collect_margins(model, df)[:, 0] == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("options", [{}, {"one_task_cells": 0}])
def test_softmax_boosting_matches_reference_implementation(spark, options):
    df, x, y, w = make_classification_df(spark, classes=3)
    settings = BoostingSettings(rounds=3, depth=2, **options)
    expected = np.tile(np.log(np.bincount(y, w) / w.sum()), (len(y), 1))
    for _ in range(settings.rounds):
        probabilities = np.exp(expected) / np.exp(expected).sum(axis=1, keepdims=True)
        for class_index, p in enumerate(probabilities.T):
            gradient = w * (p - (y == class_index))
            hessian = 3 / 2 * w * p * (1 - p)
            expected[:, class_index] += fit_reference_tree(
                x, gradient, hessian, settings
            )
    model = train_boosted_trees(df, "y", settings, weight="w")
    assert collect_margins(model, df) == pytest.approx(expected, abs=1e-5)


def test_boosting_rounds_take_newton_steps_and_respect_max_leaves(spark):
    df, _, y, _ = make_classification_df(spark, classes=2)
    model = train_boosted_trees(
        df, "y", BoostingSettings(rounds=12, depth=5, max_leaves=7)
    )
    stages = np.array(
        [row[1] for row in values(df.select("id", model.margins(df, by_round=True)))]
    )
    for before, after in zip(stages.T, stages.T[1:]):
        p = 1 / (1 + np.exp(-before))
        steps = (after - before).round(9)
        assert len(set(steps)) == 7
        for step in set(steps):
            leaf_mask = steps == step
            newton_step = (p - y)[leaf_mask].sum() / (
                (p * (1 - p))[leaf_mask].sum() + 1
            )
            assert step == pytest.approx(-0.1 * newton_step, abs=1e-5)


@pytest.mark.parametrize(
    "rows, x",
    [(20_000, "greatest(0, id % 200 - 197)"), (1_500_000, "if(id % 50000 = 7, 2, 0)")],
    ids=["two-rare-values", "thirty-of-many"],
)
def test_boosting_isolates_rare_feature_value(spark, rows, x):
    df = assemble_features(
        spark.range(rows).selectExpr(f"{x} AS x", "int(x = 2) AS y"), ["x"]
    )
    settings = BoostingSettings(rounds=1, depth=1, min_leaf_weight=0)
    model = train_boosted_trees(df, "y", settings)
    test_df = assemble_features(spark.range(3).withColumn("x", F.col("id")), ["x"])
    margin_0, margin_1, margin_2 = collect_margins(model, test_df)[:, 0]
    assert margin_2 > margin_0 + 1 and (margin_1 == margin_0 or rows > 20_000)


def test_bins_cover_all_categories_and_rare_values_of_skewed_feature(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = ("id % 700 AS kind", "if(id < 1000, id, 500) AS sparse", "id AS even")
    df = assemble_features(
        spark.range(50_000).selectExpr(*columns),
        ["kind", "sparse", "even"],
        categorical=["kind"],
    )
    categorical, skewed, uniform = find_bins(df, 64).edges
    assert list(categorical) == list(range(700))
    assert (
        30 <= len(skewed) <= 64
        and len(set(np.searchsorted(skewed, [499, 500, 501]))) == 3
    )
    assert len(uniform) == 64 and set(np.diff(uniform)) <= {781, 782}


def test_boosting_is_deterministic_across_execution_plans_and_cache_eviction(
    spark, monkeypatch
):
    df, *_ = make_classification_df(spark, classes=3)
    settings = BoostingSettings(
        rounds=20, depth=3, row_share=0.8, column_share=0.7, seed=5
    )
    first = train_boosted_trees(df, "y", settings, id_cols=["id"])
    assert (
        compute_accuracy(first, make_classification_df(spark, classes=3, seed=1)[0])
        > 0.7
    )

    original_sums_of = boosting._CachedBlocks.sums_of
    evicted_rdds = []

    def evict_cache_and_sum(cache, completed_rounds, *args):
        if len(completed_rounds) in (3, 10):
            evicted_rdds.extend(spark.sparkContext._jsc.getPersistentRDDs().values())
            for rdd in evicted_rdds:
                rdd.unpersist(True)
        return original_sums_of(cache, completed_rounds, *args)

    monkeypatch.setattr(boosting._CachedBlocks, "sums_of", evict_cache_and_sum)
    monkeypatch.setattr(boosting, "_MOST_CELLS_PER_TASK", 800)
    distributed_settings = replace(settings, one_task_cells=0)
    second = train_boosted_trees(
        df.repartition(7), "y", distributed_settings, id_cols=["id"]
    )
    assert evicted_rdds and second.to_json() == first.to_json()
    assert (
        collect_margins(BoostedTrees.from_json(first.to_json()), df)
        == collect_margins(first, df)
    ).all()


def test_boosting_cleans_up_scratch_files_and_cached_rdds(spark):
    files_before = set(filesystem.list_names(spark, get_shared_root(spark)))
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    settings = BoostingSettings(rounds=18, depth=1, one_task_cells=0)
    train_boosted_trees(make_classification_df(spark, classes=2)[0], "y", settings)
    assert set(filesystem.list_names(spark, get_shared_root(spark))) == files_before
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before


def test_multistage_aggregation_over_many_tasks_produces_same_model(spark, monkeypatch):
    df, *_ = make_classification_df(spark, classes=2)
    settings = BoostingSettings(rounds=2, depth=2, one_task_cells=0)
    baseline_model = train_boosted_trees(df, "y", settings)
    monkeypatch.setattr(boosting, "_MOST_CELLS_PER_TASK", 60)
    assert train_boosted_trees(df, "y", settings).to_json() == baseline_model.to_json()


def test_boosted_trees_reject_mismatched_features_and_invalid_labels(spark):
    df, *_ = make_classification_df(spark, classes=2)
    model = train_boosted_trees(df, "y", BoostingSettings(rounds=1, depth=1))
    with pytest.raises(ValueError, match="in this order"):
        model.transform(assemble_features(df, ["b", "a", "kind"]))
    with pytest.raises(ValueError, match="class codes"):
        train_boosted_trees(
            df.withColumn("y", F.col("y") - 1), "y", BoostingSettings(1, 1)
        )


def test_forest_is_independent_of_partitioning(spark):
    train_df, *_ = make_classification_df(spark, classes=3)
    test_df, *_ = make_classification_df(spark, classes=3, seed=1)
    first, second = (
        train_random_forest(df, "y", id_cols=["id"])
        for df in (train_df, train_df.repartition(5))
    )
    assert values(first.transform(test_df)) == values(second.transform(test_df))
    assert compute_accuracy(first, test_df) > 0.7


def test_heavily_oversampled_record_is_learned_by_every_tree(spark):
    records = [make_record(i, diagnosis="ab"[i // 20], age=i) for i in range(40)]
    records[5]["diagnosis"] = "b"
    cohort = Cohort.of(
        spark.createDataFrame(records, PATIENT_RECORDS), features=("age",)
    )
    counts = {
        "train_rows": F.when(F.col("age") == 5, 50).otherwise(1),
        "test_rows": F.lit(0),
    }
    model = DiagnosisModel.fit(
        Sides(cohort.records.withColumns(counts), cohort), trees=20
    )
    row = tree_matrix(cohort.records.filter("age = 5"), ["age"]).first()
    votes = [
        tree.predict(Vectors.dense(row.features))
        for tree in model.classifier.trees.trees
    ]
    assert votes == [row.label_code] * 20


def test_max_rows_limit_reduces_forest_size(spark):
    train_df, *_ = make_classification_df(spark, classes=3)
    uncapped, capped = (
        train_random_forest(train_df, "y", max_rows=limit) for limit in (None, 40)
    )
    assert capped.trees.totalNumNodes < uncapped.trees.totalNumNodes / 3


def test_task_count_scales_with_row_count():
    counts = [task_count(10**power, overhead_rows=2000) for power in range(3, 13)]
    assert counts[0] == 2 and all(
        1.4 < curr / prev <= 10 for prev, curr in zip(counts, counts[1:])
    )


def test_out_of_bag_accuracy_is_chance_on_random_labels(spark):
    noise = spark.range(1000).withColumns(
        {"x": F.hash("id"), "y": F.pmod(F.xxhash64("id"), 2)}
    )
    estimate = oob_accuracy(assemble_features(noise, ["id", "x"]), "y", ["id"], trees=4)
    assert estimate.first().accuracy == pytest.approx(0.5, abs=0.07)


def test_logistic_sample_weights_match_repeated_rows_and_nulls_are_mean_imputed(spark):
    df, *_ = make_classification_df(spark, classes=3)
    weighted_model = train_logistic(df, "y", weight="w")
    repeated_model = train_logistic(repeat_rows(df, "w", "copy"), "y")
    for weighted_fit, repeated_fit in zip(
        weighted_model.classes, repeated_model.classes
    ):
        assert weighted_fit.weights == pytest.approx(repeated_fit.weights, abs=1e-3)
    nulls_df = spark.createDataFrame(
        [(11, None, None), (0, 0, None)], "a int, b int, kind int"
    )
    predictions = weighted_model.transform(
        assemble_features(nulls_df, nulls_df.columns, fill=None)
    )
    assert values(predictions, "a", "prediction") == [(0, 0), (11, 2)]
