"""Random forests too large for one process, trained and stored as a DataFrame of subtrees.

An unpruned tree has a node for every few rows. Only its top tree (the nodes with more than
``PART_ROWS`` rows, stored in ``crowns``) is built in passes over all row blocks and held on the
driver. Rows are then shuffled by tree and top-tree leaf, and each subtree is built within a task.
Scoring follows the same path: rows are routed through the top tree, then shuffled to their subtree.
"""

import json
import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tabwright import filesystem
from tabwright.models import forest_arrays, tree_arrays
from tabwright.models.binning import find_bins
from tabwright.models.forest_arrays import (
    TreeBuilder,
    predict_leaves,
    downcast_unsigned,
    packed,
    rows_by_leaf,
    sample,
    unpack_column,
)
from tabwright.models.training import PREDICTION, Examine
from tabwright.models.tree_arrays import Binning
from tabwright.operators.encoding import FEATURES, feature_names
from tabwright.workspace import cached, materialize

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(forest_arrays)
cloudpickle.register_pickle_by_value(tree_arrays)

PART_ROWS = 100_000
CROWNS = "crowns.json"

_MAX_BINS = 32
_BLOCK_ROWS = 50_000
_BLOCKS_PER_TASK = 16
_PARTS_PER_TASK = 16
# A subtree scores rows from at most this many blocks at once, however many are routed to it.
_BLOCKS_PER_VISIT = 80
# Forests are batched into the same Spark jobs, up to this many training blocks in total.
_BLOCKS_PER_BATCH = 32
_NODE_TYPES = {"feature": "<u2", "edge": "u1", "left": "<i4", "vote": "<i2"}


@dataclass(frozen=True)
class Blocks:
    """Binned rows as a DataFrame of ``block`` IDs (below ``count``) and pickled ``arrays``."""

    table: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, binning: Binning, key: Column) -> "Blocks":
        """Bin ``features`` and pack the rows into blocks.

        All other columns must hold non-negative integers or arrays of them. A row's block and its
        position in it depend on the hash of ``key``, not on how ``df`` is partitioned or ordered.
        """
        n_blocks = max(1, math.ceil(df.count() / _BLOCK_ROWS))
        other_columns = df.drop(FEATURES).columns

        def pack_block(table: pa.Table) -> pa.Table:
            (batch,) = table.sort_by("key").combine_chunks().to_batches()
            block = {"number": batch["block"][0].as_py()}
            block["bins"] = np.ascontiguousarray(binning.apply(batch[FEATURES]).T)
            for name in other_columns:
                if pa.types.is_list(batch[name].type):
                    block[name] = downcast_unsigned(
                        batch[name].flatten().to_numpy()
                    ).reshape(len(batch), -1)
                else:
                    block[name] = downcast_unsigned(batch[name].to_numpy())
            return pa.table({"block": [block["number"]], "arrays": packed([block])})

        hashed_df = df.withColumn("key", F.xxhash64(key)).withColumn(
            "block", F.pmod("key", n_blocks)
        )
        partitioned_df = hashed_df.repartitionByRange(
            _task_count(df, n_blocks, _BLOCKS_PER_TASK), "block"
        )
        return cls(
            partitioned_df.groupBy("block").applyInArrow(
                pack_block, "block long, arrays binary"
            ),
            n_blocks,
        )


class ShardedForest(Model):
    """A fitted forest. ``transform`` adds the class code with the most votes as ``prediction``.

    Ties go to the smallest code. An unsaved model has the lifetime of a materialized table.
    """

    def __init__(self, binning: Binning, crowns: list[dict], subtrees: DataFrame):
        super().__init__()
        self.binning = binning
        self.crowns = crowns
        self.subtrees = subtrees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_answers(
            dataset, len(self.crowns), F.col("_votes")[0].alias(PREDICTION)
        )

    def with_votes(self, dataset: DataFrame) -> DataFrame:
        """Add ``_votes``, the class code that each tree predicts for the row."""
        return self._with_answers(dataset, 1, F.col("_votes"))

    def _with_answers(
        self, dataset: DataFrame, trees_per_vote: int, output_col: Column
    ) -> DataFrame:
        input_df = materialize(
            dataset.withColumn("_tag", F.monotonically_increasing_id()), "questions"
        )
        blocks = Blocks.of(
            input_df.select(FEATURES, "_tag"), self.binning, F.col("_tag")
        )
        with cached(blocks.table):
            votes_df = materialize(self.answers(blocks, trees_per_vote), "answers")
        return input_df.join(
            votes_df.select("_tag", output_col).hint("merge"), "_tag"
        ).drop("_tag")

    def answers(self, blocks: Blocks, trees_per_vote: int) -> DataFrame:
        """Score ``blocks`` and return each row's ``_tag`` and ``_votes``.

        ``_votes`` holds the majority vote of each group of ``trees_per_vote`` consecutive trees.
        """
        n_trees = len(self.crowns)

        def aggregate_votes(block_table: pa.Table, vote_table: pa.Table) -> pa.Table:
            (block,) = unpack_column(block_table["arrays"])
            tags = block["_tag"].astype(np.int64)
            votes = np.empty((n_trees, len(tags)), np.int32)
            for tree_id, rows, codes in unpack_column(vote_table["ballot"]):
                votes[tree_id, rows] = codes
            votes = np.sort(
                votes.reshape(-1, trees_per_vote, len(tags)).swapaxes(0, 1), axis=0
            )
            majority_idx = sum(votes == other for other in votes).argmax(
                axis=0, keepdims=True
            )
            (majority_votes,) = np.take_along_axis(votes, majority_idx, axis=0)
            offsets = np.arange(len(tags) + 1) * len(majority_votes)
            vote_lists = pa.ListArray.from_arrays(offsets, majority_votes.T.ravel())
            return pa.table({"_tag": tags, "_votes": vote_lists})

        n_tasks = _task_count(blocks.table, blocks.count, _BLOCKS_PER_TASK)
        grouped_blocks, grouped_votes = (
            _repartition_and_group(df, n_tasks, "block")
            for df in (blocks.table, self._ballots(blocks))
        )
        return grouped_blocks.cogroup(grouped_votes).applyInArrow(
            aggregate_votes, "_tag long, _votes array<int>"
        )

    def _ballots(self, blocks: Blocks) -> DataFrame:
        """Return the row indices and their votes for each block, tree and top-tree leaf."""
        top_trees = self.crowns

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                item for batch in batches for item in unpack_column(batch["arrays"])
            ):
                for tree_id, top_tree in enumerate(top_trees):
                    keys, chunks, bins = [], [], block["bins"]
                    for leaf_id, rows in rows_by_leaf(top_tree, bins):
                        keys.append(
                            (tree_id, leaf_id, block["number"] // _BLOCKS_PER_VISIT)
                        )
                        chunks.append(
                            (
                                block["number"],
                                downcast_unsigned(rows),
                                bins.take(rows, axis=0),
                            )
                        )
                    columns = [*map(pa.array, zip(*keys)), packed(chunks)]
                    yield pa.record_batch(columns, ["tree", "leaf", "visit", "piece"])

        def score_subtree(
            key: tuple, chunks: pa.Table, subtree_table: pa.Table
        ) -> pa.Table:
            tree_id = key[0].as_py()
            leaf_id = key[1].as_py()
            block_ids = []
            block_votes = []
            subtree = {
                name: top_trees[tree_id][name][leaf_id : leaf_id + 1]
                for name in _NODE_TYPES
            }
            for row in subtree_table.to_pylist():
                subtree = {
                    name: np.frombuffer(row[name], dtype)
                    for name, dtype in _NODE_TYPES.items()
                }
            if len(chunks):
                block_ids, rows, bins = zip(*unpack_column(chunks["piece"]))
                votes = subtree["vote"].take(
                    predict_leaves(subtree, np.concatenate(bins))
                )
                votes = np.split(votes, np.cumsum(list(map(len, rows)))[:-1])
                block_votes = [(tree_id, *pair) for pair in zip(rows, votes)]
            return pa.table(
                {
                    "block": pa.array(block_ids, pa.int64()),
                    "ballot": packed(block_votes),
                }
            )

        n_block_groups = math.ceil(blocks.count / _BLOCKS_PER_VISIT)
        block_group = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(n_block_groups - 1))
        )
        cogroup_inputs = (
            blocks.table.mapInArrow(
                route_rows, "tree long, leaf long, visit long, piece binary"
            ),
            self.subtrees.drop("gains").withColumn("visit", block_group),
        )
        n_keys = n_block_groups * sum(
            int((top_tree["left"] == 0).sum()) for top_tree in top_trees
        )
        n_tasks = _task_count(blocks.table, n_keys, _PARTS_PER_TASK)
        grouped_chunks, grouped_subtrees = (
            _repartition_and_group(df, n_tasks, "tree", "leaf", "visit")
            for df in cogroup_inputs
        )
        return grouped_chunks.cogroup(grouped_subtrees).applyInArrow(
            score_subtree, "block long, ballot binary"
        )

    def importances(self) -> list[float]:
        """Return each feature's share of the impurity decrease, averaged over the trees."""
        gains = np.array([top_tree["gains"] for top_tree in self.crowns])
        gains_df = self.subtrees.select(
            "tree", F.posexplode("gains").alias("feature", "gain")
        )
        # Sum as decimals so the result does not depend on the order of addition.
        totals_df = gains_df.groupBy("tree", "feature").agg(
            F.sum(F.col("gain").cast("decimal(28, 9)"))
        )
        for tree_id, feature, gain in totals_df.collect():
            gains[tree_id, feature] += float(gain)
        importances = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
        return (importances / (importances.sum() or 1)).tolist()

    def save(self, path: str) -> None:
        """Write the forest to a new directory."""
        self.subtrees.write.parquet(f"{path}/subtrees")
        state = {"edges": self.binning.edges, "crowns": self.crowns}
        state_json = json.dumps(state, default=np.ndarray.tolist)
        filesystem.write_text(
            self.subtrees.sparkSession, f"{path}/{CROWNS}", state_json
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardedForest":
        """Load a forest written by :meth:`save`. Subtrees are read lazily from Parquet."""
        state = json.loads(filesystem.read_text(spark, f"{path}/{CROWNS}"))
        binning = Binning(
            list(map(np.array, state["edges"])), [False] * len(state["edges"])
        )
        top_trees = [
            {name: np.array(values) for name, values in tree.items()}
            for tree in state["crowns"]
        ]
        return cls(binning, top_trees, spark.read.parquet(f"{path}/subtrees"))


@dataclass(frozen=True)
class ShardedTrainingData:
    """Binned training data that can be reused to fit multiple forests."""

    blocks: Blocks
    binning: Binning
    n_classes: int

    @property
    def seeds_per_batch(self) -> int:
        """The preferred number of forests to train in the same Spark jobs."""
        return max(1, _BLOCKS_PER_BATCH // self.blocks.count)

    def grow(self, trees: int, seed: int) -> ShardedForest:
        """Fit unpruned trees, sampling ``sqrt(n_features)`` candidate features at each node."""
        return self._grow_together(trees, [seed])

    def _grow_together(self, trees: int, seeds: Sequence[int]) -> ShardedForest:
        """Fit one forest per seed and return all their trees as one model, in seed order."""
        bin_counts = np.diff(self.binning.first_bins)
        n_classes = self.n_classes
        tree_seeds = [
            (seed % 2**64, tree_id) for seed in seeds for tree_id in range(trees)
        ]
        builders = [
            TreeBuilder(bin_counts, n_classes, [*tree_seed, 0, 1])
            for tree_seed in tree_seeds
        ]
        while active_builders := {
            tree_id: builder
            for tree_id, builder in enumerate(builders)
            if len(builder.open)
        }:
            self._add_level(active_builders, tree_seeds)
        top_trees = [{**builder.tree(), "gains": builder.gains} for builder in builders]
        deferred_leaves = [set(builder.handed_over) for builder in builders]

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                item for batch in batches for item in unpack_column(batch["arrays"])
            ):
                for tree_id, top_tree in enumerate(top_trees):
                    keys, chunks, bootstrap = (
                        [],
                        [],
                        sample(block, *tree_seeds[tree_id]),
                    )
                    for leaf_id, rows in rows_by_leaf(top_tree, bootstrap[0]):
                        if leaf_id in deferred_leaves[tree_id]:
                            keys.append((tree_id, leaf_id))
                            chunks.append(
                                [array.take(rows, axis=0) for array in bootstrap]
                            )
                    if keys:
                        columns = [*map(pa.array, zip(*keys)), packed(chunks)]
                        yield pa.record_batch(columns, ["tree", "leaf", "piece"])

        def build_subtree(key: tuple, chunks: pa.Table) -> pa.Table:
            tree_id, leaf_id = (scalar.as_py() for scalar in key)
            builder = TreeBuilder(
                bin_counts, n_classes, [*tree_seeds[tree_id], leaf_id, 2]
            )
            builder.finish(*map(np.concatenate, zip(*unpack_column(chunks["piece"]))))
            node_columns = {
                name: [array.astype(_NODE_TYPES[name]).tobytes()]
                for name, array in builder.tree().items()
            }
            return pa.table(
                {
                    "tree": [tree_id],
                    "leaf": [leaf_id],
                    "gains": [builder.gains],
                    **node_columns,
                }
            )

        chunks_df = self.blocks.table.mapInArrow(
            route_rows, "tree long, leaf long, piece binary"
        )
        n_tasks = _task_count(
            chunks_df, sum(map(len, deferred_leaves)), _PARTS_PER_TASK
        )
        node_schema = ", ".join(f"`{name}` binary" for name in _NODE_TYPES)
        subtrees_df = _repartition_and_group(
            chunks_df, n_tasks, "tree", "leaf"
        ).applyInArrow(
            build_subtree, f"tree long, leaf long, gains array<double>, {node_schema}"
        )
        return ShardedForest(
            self.binning, top_trees, materialize(subtrees_df, "subtrees")
        )

    def _add_level(
        self, active_builders: dict[int, TreeBuilder], tree_seeds: list[tuple[int, int]]
    ) -> None:
        """Grow each active top tree by one level in a single pass over the data.

        Each tree's histograms are merged in one task, which returns only the updated builder state.
        """
        max_subtree_rows = PART_ROWS

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = [
                block for batch in batches for block in unpack_column(batch["arrays"])
            ]
            for tree_id, builder in active_builders.items():
                sums = np.zeros((2, builder.starts[-1]))
                for bins, labels, weights in (
                    sample(block, *tree_seeds[tree_id]) for block in blocks
                ):
                    groups = builder.groups(bins, labels)
                    rows = np.flatnonzero(groups >= 0)
                    sums += builder.histograms(
                        bins, rows, groups[rows], 1.0 * weights[rows], 1.0
                    )
                if len(cells := np.flatnonzero(sums[1])):
                    sparse_sums = packed([(cells, sums[:, cells])])
                    yield pa.record_batch({"tree": [tree_id], "sums": sparse_sums})

        def split_nodes(key: tuple, partial_histograms: pa.Table) -> pa.Table:
            builder = active_builders[key[0].as_py()]
            total = np.zeros((2, builder.starts[-1]))
            for cells, sums in unpack_column(partial_histograms["sums"]):
                total[:, cells] += sums
            builder.advance(*total, max_subtree_rows)
            return pa.table(
                {"tree": [key[0].as_py()], "state": packed([vars(builder)])}
            )

        histograms_df = self.blocks.table.mapInArrow(
            compute_histograms, "tree long, sums binary"
        )
        by_tree = _repartition_and_group(
            histograms_df, math.ceil(self.blocks.count / _BLOCKS_PER_TASK), "tree"
        )
        states = dict(
            by_tree.applyInArrow(split_nodes, "tree long, state binary").collect()
        )
        for tree_id, builder in active_builders.items():
            # A tree with an empty bootstrap sample remains a single leaf.
            vars(builder).update(
                pickle.loads(states[tree_id]) if tree_id in states else {"open": []}
            )

    @contextmanager
    def examiner(self, validation_df: DataFrame, label: str) -> Iterator[Examine]:
        """Bin ``validation_df`` once and yield a function that fits forests and predicts on it.

        Forests fitted in the same call share all their Spark jobs.
        """
        is_known = F.col(label).isin(*range(self.n_classes))
        tag = (
            F.when(is_known, F.col(label).cast("long"))
            .otherwise(self.n_classes)
            .alias("_tag")
        )
        indexed_df = validation_df.select(
            FEATURES, tag, F.monotonically_increasing_id().alias("row")
        )
        blocks = Blocks.of(
            materialize(indexed_df, "questions"), self.binning, F.col("row")
        )

        def fit_and_predict(trees: int, seeds: Sequence[int]) -> list[DataFrame]:
            votes_df = self._grow_together(trees, seeds).answers(blocks, trees)
            votes_df = materialize(votes_df, "answers").withColumnRenamed("_tag", label)
            return [
                votes_df.withColumn(PREDICTION, F.col("_votes")[i])
                for i in range(len(seeds))
            ]

        with cached(blocks.table):
            yield fit_and_predict


@contextmanager
def sharded_input(
    df: DataFrame, label: str, n_classes: int, draws: str | None = None
) -> Iterator[ShardedTrainingData]:
    """Bin the training data and cache it for the duration of the context.

    ``draws`` names an array column of the row's bootstrap count for each tree. Without it, each
    tree draws its own sample, and duplicate rows are collapsed into one row with a count.
    """
    numeric_metadata = {"names": feature_names(df), "categorical": []}
    columns = [F.col(FEATURES).alias(FEATURES, metadata=numeric_metadata)]
    columns.append(F.col(label).cast("int").alias("label"))
    if draws:
        train_df = df.select(*columns, F.col(draws).alias("draws"))
        train_df = train_df.withColumn("row", F.monotonically_increasing_id())
    else:
        train_df = (
            df.select(*columns)
            .groupBy(FEATURES, "label")
            .agg(F.count("*").alias("copies"))
        )
    train_df = materialize(train_df, "examples")
    binning = find_bins(train_df, _MAX_BINS)
    blocks = Blocks.of(
        train_df, binning, F.col("row") if draws else F.struct(FEATURES, "label")
    )
    with cached(blocks.table):
        yield ShardedTrainingData(blocks, binning, n_classes)


def _task_count(df: DataFrame, n_units: int, max_per_task: int) -> int:
    """Return enough tasks to use all cores, unless each would get fewer than two units of work.

    More tasks are added as needed to average at most ``max_per_task`` units each.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n_cores, n_units // 2), math.ceil(n_units / max_per_task))


def _repartition_and_group(df: DataFrame, n_partitions: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, as groups are CPU-heavy for their size."""
    return df.repartition(n_partitions, *keys).groupBy(*keys)
