"""Tests for sharded forests (stored as tables of subtrees) on small synthetic datasets."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tabwright.models import forest, sharded_forest
from tabwright.models.forest import Forest, out_of_bag_votes, train_random_forest
from tabwright.models.forest_arrays import TreeBuilder, predict_leaves
from tabwright.operators.encoding import assemble_features
from tests.support import values
from tests.test_models import make_classification_df, compute_accuracy


@pytest.fixture
def small_shards(monkeypatch):
    """Lower the size limits so a few hundred rows span multiple blocks, shards and batches."""
    monkeypatch.setattr(forest, "IN_MEMORY_ROWS", 0)
    monkeypatch.setattr(sharded_forest, "PART_ROWS", 60)
    monkeypatch.setattr(sharded_forest, "_BLOCK_ROWS", 100)
    monkeypatch.setattr(sharded_forest, "_BLOCKS_PER_VISIT", 3)


def test_large_forest_stores_nodes_in_subtree_table(spark, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    synthetic_df = spark.range(30_000).withColumns(
        {"a": F.col("id") % 200, "b": F.expr("id div 200")}
    )
    train_df = assemble_features(
        synthetic_df.withColumn("y", F.pmod(F.hash("id"), 3)), ["a", "b"]
    )
    model = train_random_forest(train_df, "y")
    assert sum(len(top_tree["left"]) for top_tree in model.crowns) == 30
    assert model.subtrees.agg(F.sum(F.length("edge"))).first()[0] > 100_000
    assert compute_accuracy(model, train_df) > 0.95


def test_splits_match_exhaustive_search_and_tree_is_fully_grown():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, [9, 14], (300, 2)).astype(np.uint8)
    labels = rng.integers(0, 4, 300)
    weights = rng.integers(1, 9, 300)
    builder = TreeBuilder(np.array([9, 14]), 5, [1])
    builder.finish(bins, labels, weights)
    tree = builder.tree()

    def compute_weighted_gini(*masks):
        class_weights = (np.bincount(labels[mask], weights[mask]) for mask in masks)
        return sum(w.sum() - w @ w / w.sum() for w in class_weights)

    conditions = [column > threshold for column in bins.T for threshold in range(14)]
    queue = [(0, np.full(300, True))]
    expected_gains = np.zeros(2)
    for node, mask in queue:
        splits = [
            (mask & ~condition, mask & condition)
            for condition in conditions
            if 0 < condition[mask].mean() < 1
        ]
        if left_child := tree["left"][node]:
            condition = bins[:, tree["feature"][node]] > tree["edge"][node]
            child_masks = mask & ~condition, mask & condition
            assert compute_weighted_gini(*child_masks) == pytest.approx(
                min(compute_weighted_gini(*split) for split in splits)
            )
            expected_gains[tree["feature"][node]] += compute_weighted_gini(
                mask
            ) - compute_weighted_gini(*child_masks)
            queue += enumerate(child_masks, left_child)
        else:
            assert not splits or len(set(labels[mask])) == 1
            assert (
                tree["vote"][node] == np.bincount(labels[mask], weights[mask]).argmax()
            )
            assert set(predict_leaves(tree, bins[mask])) == {node}
    assert builder.gains == pytest.approx(expected_gains)


def test_node_tries_other_features_when_sampled_features_are_constant():
    bins = np.zeros((40, 16), np.uint8)
    labels = np.arange(40) % 3
    bins[:, 11] = np.arange(40)
    builder = TreeBuilder(np.full(16, 40), 3, [1])
    builder.finish(bins, labels, np.ones(40))
    assert (
        builder.tree()["vote"][predict_leaves(builder.tree(), bins)] == labels
    ).all()


def test_sharded_forest_is_deterministic_across_save_and_load(
    spark, small_shards, tmp_path
):
    train_df, test_df = (
        make_classification_df(spark, classes=3, seed=seed)[0] for seed in (0, 1)
    )
    model = train_random_forest(train_df, "y")
    train_random_forest(train_df.repartition(5), "y").save(str(tmp_path / "forest"))
    loaded_model = Forest.load(str(tmp_path / "forest"))
    scored_df = model.transform(test_df)
    assert scored_df.columns == [*test_df.columns, "prediction"]
    assert values(loaded_model.transform(test_df.union(test_df))) == values(
        scored_df.union(scored_df)
    )
    assert scored_df.where("y = prediction").count() > 0.7 * 400
    assert loaded_model.transform(test_df.limit(0)).count() == 0
    a_importance, b_importance, kind_importance = loaded_model.importances()
    assert [
        a_importance,
        b_importance,
        kind_importance,
    ] == model.importances() and a_importance > max(b_importance, kind_importance)
    assert a_importance + b_importance + kind_importance == pytest.approx(1)


def test_single_class_forest_has_no_subtrees(spark, small_shards):
    train_df = make_classification_df(spark, classes=2)[0].withColumn("y", F.lit(1))
    model = train_random_forest(train_df, "y")
    assert model.subtrees.isEmpty() and compute_accuracy(model, train_df) == 1


def test_sharded_trees_vote_only_on_out_of_bag_rows(spark, small_shards):
    synthetic_df = spark.range(1000).selectExpr(
        "id", "id % 40 a", "id div 40 b", "pmod(hash(id), 2) y"
    )
    train_df = assemble_features(
        synthetic_df.withColumn("y", F.expr("if(a < 20, y, 2)")), ["a", "b"]
    )
    votes_pdf = out_of_bag_votes(train_df, "y", ["id"], trees=4).toPandas()
    assert sorted(votes_pdf.id) == list(range(1000))
    assert votes_pdf.prediction.notna().equals(votes_pdf.oob_trees > 0)
    scored_pdf = votes_pdf[votes_pdf.oob_trees > 0]
    is_correct = scored_pdf.prediction == scored_pdf.y
    assert is_correct[scored_pdf.a < 20].mean() == pytest.approx(0.5, abs=0.08)
    assert is_correct[scored_pdf.a >= 20].all()
