"""Random forests with out-of-bag evaluation, which MLlib does not provide.

MLlib builds and holds a whole forest in one process, and unpruned trees grow with the row count.
It is therefore used for up to ``IN_MEMORY_ROWS`` rows, while forests for larger inputs are stored
as tables by :mod:`~.sharded_forest`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import filesystem
from tabwright.functions.columns import evaluate_once
from tabwright.functions.randomness import random_fraction
from tabwright.models.sharded_forest import (
    CROWNS,
    ShardedForest,
    ShardedTrainingData,
    sharded_input,
)
from tabwright.models.training import (
    PREDICTION,
    Examine,
    class_totals,
    run_concurrently,
    task_count,
)
from tabwright.operators.encoding import FEATURES, feature_names
from tabwright.operators.metrics import accuracy
from tabwright.operators.sampling import add_bootstrap_counts
from tabwright.workspace import cached, materialize

TREES = 10
SEED = 36
IN_MEMORY_ROWS = 20_000

# Trees grow until their leaves are pure, up to MLlib's maximum supported depth.
_MAX_DEPTH = 30
_TASK_OVERHEAD_ROWS = 2_000


class Forest(Model):
    """A fitted random forest. ``transform`` adds the predicted class code as ``prediction``.

    A forest fitted on empty input has no trees and predicts null.
    """

    def __init__(self, trees: RandomForestClassificationModel | None):
        super().__init__()
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.trees is None:
            return dataset.withColumn(PREDICTION, F.lit(None).cast("int"))
        scored = self.trees.transform(
            dataset.withColumn("_vector", array_to_vector(FEATURES))
        )
        return scored.select(
            *dataset.columns, F.col("_class").cast("int").alias(PREDICTION)
        )

    def importances(self) -> list[float]:
        """Return feature importances as normalized impurity decrease."""
        return self.trees.featureImportances.toArray().tolist() if self.trees else []

    def save(self, path: str) -> None:
        """Save the forest to a new directory."""
        if self.trees is None:
            raise ValueError("a forest that was fitted on no rows cannot be saved")
        self.trees.save(path)

    @classmethod
    def load(cls, path: str) -> "Forest | ShardedForest":
        """Load a saved MLlib or sharded forest."""
        spark = SparkSession.active()
        if filesystem.exists(spark, f"{path}/{CROWNS}"):
            return ShardedForest.load(spark, path)
        return cls(RandomForestClassificationModel.load(path))


@dataclass(frozen=True)
class ForestInput:
    """Training data in MLlib format, reusable across multiple forest fits."""

    rows: DataFrame
    is_empty: bool
    seeds_per_batch = 1

    def reweighted(self, weight: Column) -> "ForestInput":
        """Return a copy with new sample weights, keeping only rows with a positive weight."""
        rows = self.rows.withColumn("_weight", weight.cast("double"))
        return ForestInput(rows.filter("_weight > 0"), self.is_empty)

    def grow(self, trees: int, seed: int, bootstrap: bool = True) -> Forest:
        """Fit unpruned trees, considering sqrt(n_features) candidate features at each node."""
        classifier = RandomForestClassifier(
            featuresCol="_vector",
            labelCol="_label",
            weightCol="_weight",
            predictionCol="_class",
            probabilityCol="_votes",
            rawPredictionCol="_raw_votes",
            numTrees=trees,
            seed=seed,
            bootstrap=bootstrap,
            featureSubsetStrategy="sqrt",
            maxDepth=_MAX_DEPTH,
            # Cache node IDs to avoid resending the partial trees to executors at every level.
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
        return Forest(None if self.is_empty else classifier.fit(self.rows))

    @contextmanager
    def examiner(self, validation_df: DataFrame, label: str) -> Iterator[Examine]:
        """Cache ``validation_df`` and yield a function that scores it with a new forest per seed."""
        with cached(validation_df.select(FEATURES, label)) as holdout:
            yield lambda trees, seeds: [
                self.grow(trees, seed).transform(holdout) for seed in seeds
            ]


@contextmanager
def forest_input(
    df: DataFrame,
    label: str,
    id_cols: Sequence[str] = (),
    draws: str | None = None,
    max_rows: int | None = None,
) -> Iterator[ForestInput | ShardedTrainingData]:
    """Prepare and cache the training data for the duration of the context.

    ``draws`` optionally names a column of per-tree bootstrap counts to include.

    MLlib samples by partition and row position. Partitioning and sorting by ``id_cols``, or by the
    row values if there are none, makes a seed produce the same forest regardless of input order.
    """
    classes = class_totals(df, label)
    key_cols = list(id_cols) or [FEATURES, label]
    n_rows = sum(total.rows for total in classes)
    if max_rows and n_rows > max_rows:
        df = df.filter(random_fraction("forest", 0, *key_cols) < max_rows / n_rows)
        n_rows = max_rows
    n_classes = max([2, *(total.code + 1 for total in classes)])
    if n_rows > IN_MEMORY_ROWS:
        with sharded_input(df, label, n_classes, draws) as examples:
            yield examples
        return
    n_tasks = task_count(n_rows, _TASK_OVERHEAD_ROWS)
    partitioned = df.repartition(n_tasks, *key_cols).sortWithinPartitions(key_cols)
    # Providing the class and feature counts as metadata saves MLlib two scans per fit.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    vector_metadata = {"ml_attr": {"num_attrs": len(feature_names(df))}}
    rows = partitioned.select(
        *([draws] if draws else []),
        array_to_vector(F.col(FEATURES)).alias("_vector", metadata=vector_metadata),
        F.col(label).cast("double").alias("_label", metadata=label_metadata),
        F.lit(1.0).alias("_weight"),
    )
    with cached(rows):
        yield ForestInput(rows, is_empty=not classes)


def train_random_forest(
    df: DataFrame,
    label: str,
    trees: int = TREES,
    seed: int = SEED,
    id_cols: Sequence[str] = (),
    max_rows: int | None = None,
) -> Forest | ShardedForest:
    """Fit a forest on the assembled ``features`` of ``df`` and the class codes in ``label``.

    Bootstrap sampling is per row, so pass duplicate records as separate rows. ``max_rows`` limits
    training to a deterministic sample of about that many labelled rows. By default all are used.
    """
    with forest_input(df, label, id_cols, max_rows=max_rows) as examples:
        return examples.grow(trees, seed)


def out_of_bag_votes(
    df: DataFrame,
    label: str,
    id_cols: Sequence[str],
    trees: int = TREES,
    seed: int = SEED,
) -> DataFrame:
    """Score each row using only the trees whose bootstrap samples exclude it.

    Adds the number of such trees as ``oob_trees`` and their majority vote as ``prediction``, which
    is null if there are none. Ties go to the smallest class code. The bootstrap samples are drawn
    here and passed to MLlib as weights, because it does not expose its own.
    """
    rows = materialize(add_bootstrap_counts(df, id_cols, trees, seed), "bootstrap")

    with forest_input(rows, label, id_cols=id_cols, draws="draws") as examples:
        if isinstance(examples, ShardedTrainingData):
            rows = examples.grow(trees, seed).with_votes(rows)
        else:
            rows = _add_per_tree_votes(rows, examples, trees, seed)

    masked_votes = F.zip_with(
        "draws", "_votes", lambda draws, vote: F.when(draws == 0, vote)
    )
    oob_votes = F.array_compact(masked_votes)
    return rows.select(*df.columns, evaluate_once(oob_votes).alias("_cast")).select(
        *df.columns,
        F.size("_cast").alias("oob_trees"),
        _majority_vote(F.col("_cast")).alias(PREDICTION),
    )


def oob_accuracy(
    df: DataFrame,
    label: str,
    id_cols: Sequence[str],
    trees: int = TREES,
    seed: int = SEED,
) -> DataFrame:
    """Estimate accuracy without a holdout, using rows that are out-of-bag for at least one tree."""
    votes = out_of_bag_votes(df, label, id_cols, trees, seed)
    return accuracy(votes.filter(F.col("oob_trees") > 0), label, PREDICTION)


def _add_per_tree_votes(
    rows: DataFrame, examples: ForestInput, trees: int, seed: int
) -> DataFrame:
    def fit_tree(tree: int) -> Forest:
        sample = examples.reweighted(F.col("draws")[tree])
        return sample.grow(1, seed * trees + tree, bootstrap=False)

    for tree, model in enumerate(
        run_concurrently(rows.sparkSession, fit_tree, range(trees))
    ):
        rows = model.transform(rows).withColumnRenamed(PREDICTION, f"_vote_{tree}")
    return rows.withColumn(
        "_votes", F.array(*(f"_vote_{tree}" for tree in range(trees)))
    )


def _majority_vote(votes: Column) -> Column:
    def sort_key(vote: Column) -> Column:
        n_other_votes = F.size(F.array_remove(votes, vote))
        return F.struct(n_other_votes.alias("dissenters"), vote.alias("vote"))

    return F.array_min(F.transform(votes, sort_key))["vote"]
