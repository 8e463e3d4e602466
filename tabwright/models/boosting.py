"""Binary and multiclass gradient-boosted trees, trained by distributed histogram aggregation.

MLlib's boosting is binary only, cannot cap a tree's leaves and scans the data once per tree
level, so 1,000 rounds over 11 classes would take 55,000 scans. Here the rows stay binned and
cached on the executors. In each pass, tasks build gradient histograms by tree node and bin, and
Spark aggregates them. Small histograms are collected to the driver; for larger ones, only the best
splits are collected.

Each tree is fitted to the gradients after all previous rounds. One pass grows one level of every
tree in a round, so a fit takes ``rounds * depth`` passes.
"""

import json
import logging
import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.randomness import random_bits
from tabwright.models import tree_arrays
from tabwright.models.binning import find_bins
from tabwright.models.training import PREDICTION, ClassTotal, class_totals, row_weight
from tabwright.models.tree_arrays import (
    Binning,
    BoostingSettings,
    BlockPacking,
    Round,
    Splits,
    sum_compressed,
    begin_round,
    find_best_splits,
    boost,
    boost_alone,
    compressed,
    histograms,
    merge_blocks,
    create_block,
    add_sibling_histograms,
)
from tabwright.models.workers import pickled_once, reassemble_blocks, sliced
from tabwright.operators.encoding import FEATURES, feature_names
from tabwright.workspace import discard_checkpoint, materialize, scratch_scope

logger = logging.getLogger(__name__)

# Pickle tree_arrays by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_arrays)

# The cost of a pass is measured in cells: rows x features x outputs.
_CELLS_PER_BLOCK = 2_000_000
_MIN_CELLS_PER_TASK = 5_000_000
_MOST_CELLS_PER_TASK = 100_000_000
_MIN_CHUNKS_PER_TASK = 32
_SUMS_PER_REDUCER = 32
_MOST_UNREDUCED_SUMS = 2**15
_MOST_RETURNED_SUMS = 2**12
_CHECKPOINT_INTERVAL = 8


class BoostedTrees(Model):
    """A fitted ensemble. ``transform`` adds the most probable class code as ``prediction``."""

    def __init__(
        self, names: list[str], binning: Binning, prior: np.ndarray, rounds: list[Round]
    ):
        super().__init__()
        self.names = names
        self.binning = binning
        self.prior = prior
        self.rounds = rounds

    def margins(self, df: DataFrame, by_round: bool = False) -> Column:
        """Return each row's log odds per output, after every round if ``by_round`` is set."""
        if feature_names(df) != self.names:
            raise ValueError(
                f"the model needs these features, in this order: {self.names}"
            )
        binning = self.binning
        prior = self.prior
        rounds = self.rounds

        @F.arrow_udf("array<double>")
        def boosted_margins(features: pa.Array) -> pa.Array:
            bins = binning.apply(features)
            margins = np.repeat(prior[:, None], len(features), axis=1)
            staged_margins = []
            for round_ in rounds:
                margins = margins + round_.predict(bins)
                if by_round:
                    staged_margins.append(margins)
            margin_matrix = np.concatenate(staged_margins or [margins])
            offsets = np.arange(len(features) + 1) * len(margin_matrix)
            return pa.ListArray.from_arrays(offsets, margin_matrix.T.ravel())

        return boosted_margins(FEATURES)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margins = F.col("_margins")
        if len(self.prior) == 1:
            prediction = margins[0] > 0
        else:
            prediction = F.array_position(margins, F.array_max(margins)) - 1
        scored = dataset.withColumn("_margins", self.margins(dataset))
        return scored.withColumn(PREDICTION, prediction.cast("int")).drop("_margins")

    def importances(self) -> list[float]:
        """Return feature importances as fractions of the total split gain."""
        gains = np.zeros(len(self.names))
        for round_ in self.rounds:
            np.add.at(gains, round_.feature, round_.gain)
        return (gains / (gains.sum() or 1)).tolist()

    def to_json(self) -> str:
        """Serialize the model so that :meth:`from_json` reproduces its predictions exactly."""
        state = {
            "names": self.names,
            "edges": self.binning.edges,
            "is_categorical": self.binning.is_categorical,
            "prior": self.prior,
            "rounds": [asdict(round_) for round_ in self.rounds],
        }
        return json.dumps(state, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        """Deserialize a model produced by :meth:`to_json`."""
        state = json.loads(text)
        rounds = [
            Round(
                **{
                    key: np.array(v) if isinstance(v, list) else v
                    for key, v in fields.items()
                }
            )
            for fields in state["rounds"]
        ]
        binning = Binning(
            [np.array(edges) for edges in state["edges"]], state["is_categorical"]
        )
        return cls(state["names"], binning, np.array(state["prior"]), rounds)


def to_probability(margin: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


def score_probability(
    model: BoostedTrees, df: DataFrame, name: str = "probability"
) -> DataFrame:
    """Add the probability of class 1 predicted by a binary model."""
    if len(model.prior) != 1:
        raise ValueError("only a two-class model has one probability per row")
    return df.withColumn(name, to_probability(model.margins(df)[0]))


def train_binary_gbt(
    df: DataFrame,
    label: str,
    trees: int = 80,
    depth: int = 7,
    max_leaves: int = 63,
    side_by_side: int = 1,
    **columns,
) -> BoostedTrees:
    """Train a binary classifier on 0/1 labels, using deep trees with a capped leaf count."""
    settings = BoostingSettings(
        trees, depth, max_leaves=max_leaves, side_by_side=side_by_side
    )
    return train_boosted_trees(df, label, settings, **columns)


def train_multiclass_gbt(
    df: DataFrame,
    label: str,
    trees: int = 100,
    depth: int = 3,
    seed: int = 36,
    **columns,
) -> BoostedTrees:
    """Train a multiclass classifier with softmax loss, using ``trees`` shallow trees per class."""
    return train_boosted_trees(
        df, label, BoostingSettings(trees, depth, seed=seed), **columns
    )


def train_stochastic_gbt(
    df: DataFrame,
    label: str,
    trees: int = 1000,
    depth: int = 5,
    seed: int = 27,
    **columns,
) -> BoostedTrees:
    """Train for many rounds, subsampling 80% of the rows and 80% of the features per tree."""
    settings = BoostingSettings(
        trees, depth, row_share=0.8, column_share=0.8, seed=seed
    )
    return train_boosted_trees(df, label, settings, **columns)


def train_boosted_trees(
    df: DataFrame,
    label: str,
    settings: BoostingSettings,
    weight: str | None = None,
    id_cols: Sequence[str] = (),
) -> BoostedTrees:
    """Fit boosted trees on the assembled ``features`` of ``df`` and the class codes in ``label``.

    ``id_cols`` lets subsampling distinguish rows with identical features. The model does not
    depend on row order or partitioning.
    """
    names = feature_names(df)
    sampling_cols = () if settings.row_share == 1 else (*id_cols, FEATURES, label)
    key = random_bits("boosting", settings.seed, *sampling_cols)
    examples = df.select(
        FEATURES,
        F.col(label).alias("label"),
        row_weight(weight).alias("weight"),
        key.alias("key"),
    )
    with scratch_scope():
        examples = materialize(examples, "examples")
        classes = class_totals(examples, "label", "weight")
        prior = _log_class_priors(classes)
        n_rows = sum(total.rows for total in classes)
        binning = find_bins(examples, settings.max_bins)
        if not n_rows:
            logger.warning(
                "There are no training rows, so the model will give even odds"
            )
            return BoostedTrees(names, binning, prior, [])
        n_tasks = _task_count(
            df.sparkSession, n_rows * len(names) * len(prior), settings
        )
        blocks = _pack_blocks(examples, n_rows, n_tasks, binning, prior, settings)
        boost_kwargs = {"binning": binning, "outputs": len(prior), "settings": settings}
        if n_tasks == 1:
            rounds = blocks.mapPartitions(
                partial(boost_alone, **boost_kwargs)
            ).collect()
        else:
            with closing(
                _CachedBlocks(df.sparkSession, blocks, binning, settings)
            ) as cache:
                rounds = boost(cache.splits_of, **boost_kwargs)
    return BoostedTrees(names, binning, prior, rounds)


def _log_class_priors(classes: list[ClassTotal]) -> np.ndarray:
    """Return the initial margins: log class priors, or the log odds for two classes."""
    weights = np.full(max([2, *(total.code + 1 for total in classes)]), 1e-9)
    for total in classes:
        weights[total.code] += total.weight
    log_priors = np.log(weights / weights.sum())
    return np.diff(log_priors) if len(weights) == 2 else log_priors


def _task_count(spark: SparkSession, cells: int, settings: BoostingSettings) -> int:
    if cells <= settings.one_task_cells:
        return 1
    cores = math.ceil(spark.sparkContext.defaultParallelism / settings.side_by_side)
    min_tasks = math.ceil(cells / _MOST_CELLS_PER_TASK)
    if min_tasks > cores:
        # A pass waits for its last wave of tasks, so round up to keep every core busy.
        return cores * math.ceil(min_tasks / cores)
    return max(2, min_tasks, min(cores, cells // _MIN_CELLS_PER_TASK))


def _pack_blocks(
    examples: DataFrame,
    n_rows: int,
    n_tasks: int,
    binning: Binning,
    prior: np.ndarray,
    settings: BoostingSettings,
) -> RDD:
    """Bin the rows map-side, repartition them evenly in chunks, and merge the chunks into blocks.

    The blocks are an RDD because they are opaque to the optimizer and are scanned thousands of
    times, and query planning would double the cost of each scan.
    """
    block_rows = max(1000, _CELLS_PER_BLOCK // (len(binning.edges) * len(prior)))
    chunk_rows = min(block_rows, math.ceil(n_rows / n_tasks / _MIN_CHUNKS_PER_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                rows = batch.slice(start, chunk_rows)
                block = create_block(rows, binning.apply(rows[FEATURES]), settings)
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    packed = examples.mapInArrow(pack, "block binary").repartition(n_tasks)
    chunks = packed.rdd.map(lambda row: pickle.loads(row.block))
    return chunks.mapPartitions(
        lambda partition: merge_blocks(partition, block_rows, prior)
    )


def _total(sums: RDD, shape: tuple[int, int]) -> np.ndarray:
    """Sum the per-task arrays, reducing them on the executors first unless they are very small.

    ``treeReduce`` would always run its final reduction on the driver.
    """
    if sums.getNumPartitions() * math.prod(shape) > _MOST_UNREDUCED_SUMS:
        sums = _sum_within_partitions(_gather_partial_sums(sums))
    return sum_compressed(sums.map(compressed).collect(), shape)


def _gather_partial_sums(sums: RDD, key: int = 0) -> RDD:
    """Reduce the per-task arrays to a few partial sums and shuffle them into one partition."""
    n_tasks = sums.getNumPartitions()
    while n_tasks > _SUMS_PER_REDUCER:
        n_tasks = math.ceil(n_tasks / _SUMS_PER_REDUCER)
        keyed = sums.mapPartitionsWithIndex(
            lambda idx, arrays: ((idx, arr) for arr in arrays)
        )
        sums = _sum_within_partitions(keyed.partitionBy(n_tasks, int))
    return sums.mapPartitions(
        lambda arrays: ((key, arr) for arr in arrays)
    ).partitionBy(1, int)


def _sum_within_partitions(keyed: RDD) -> RDD:
    return keyed.mapPartitions(lambda partition: [sum(arr for _, arr in partition)])


class _CachedBlocks:
    """Training blocks cached on the executors once per round, along with that round's margins.

    The blocks are checkpointed periodically to limit recomputation after an executor is lost.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        binning: Binning,
        settings: BoostingSettings,
    ):
        self.spark = spark
        self.binning = binning
        self.settings = settings
        first_bins = binning.first_bins
        packing = BlockPacking(binning.first_bins)
        self.blocks = blocks.map(packing.shrunk).mapPartitions(sliced)
        self.checkpointed: RDD | None = None
        # For the current round: the histograms of the last level collected to the driver, and the
        # nodes and partial sums of each deeper level.
        self.returned: np.ndarray | None = None
        self.later: list[tuple[np.ndarray, RDD]] = []

        def unpack_blocks(records: Iterator) -> Iterator[dict]:
            return map(packing.restored, reassemble_blocks(records))

        def start_round(
            prev_states: list[dict], round_idx: int, records: Iterator
        ) -> Iterator[dict | bytes]:
            rounds = [Round(**fields) for fields in prev_states]
            updated = (
                begin_round(block, rounds, round_idx, settings)
                for block in unpack_blocks(records)
            )
            return sliced(map(packing.shrunk, updated))

        def build_histograms(
            state: dict, nodes: np.ndarray, records: Iterator
        ) -> list[np.ndarray]:
            return [
                histograms(unpack_blocks(records), Round(**state), nodes, first_bins)
            ]

        def choose_splits(
            state: dict,
            level_hist: np.ndarray | None,
            nodes: list,
            partial_sums: Iterator,
        ) -> list:
            totals = [0] * len(nodes)
            for level_idx, partial_sum in partial_sums:
                totals[level_idx] += partial_sum
            for level_nodes, total in zip(nodes, totals):
                level_hist = add_sibling_histograms(level_hist, level_nodes, total)
            return [
                tuple(find_best_splits(Round(**state), level_hist, binning, settings))
            ]

        self.begin, self.add, self.choose = map(
            pickled_once, (start_round, build_histograms, choose_splits)
        )

    def splits_of(
        self, completed_rounds: list[Round], round_: Round, nodes: np.ndarray
    ) -> Splits:
        """Run one pass over the blocks and return the best splits for the current level."""
        prev_blocks = self.blocks
        shape = (len(nodes), self.binning.first_bins[-1])
        sums = self.sums_of(completed_rounds, round_, nodes)
        if self._may_return(math.prod(shape), sums.getNumPartitions()):
            self.returned = add_sibling_histograms(
                self.returned, nodes, _total(sums, shape)
            )
            splits = find_best_splits(
                round_, self.returned, self.binning, self.settings
            )
        else:
            splits = self._splits_from_task(
                round_, nodes, _gather_partial_sums(sums, len(self.later))
            )

        if self.blocks is not prev_blocks:
            prev_blocks.unpersist()
            if self.blocks.isCheckpointed():
                self._discard_checkpoint()
                self.checkpointed = self.blocks
        return splits

    def sums_of(
        self, completed_rounds: list[Round], round_: Round, nodes: np.ndarray
    ) -> RDD:
        """Return an RDD of per-partition histograms for ``nodes``."""
        if not round_.levels:
            self.returned, self.later = None, []
            prev_states = [vars(prev_round) for prev_round in completed_rounds[-1:]]
            self.blocks = self.blocks.mapPartitions(
                partial(self.begin, prev_states, round_.number)
            )
            # With a serialized storage level, every pass would have to decompress the blocks.
            self.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if round_.number % _CHECKPOINT_INTERVAL == 0:
                self.blocks.checkpoint()
        return self.blocks.mapPartitions(partial(self.add, vars(round_), nodes))

    def _may_return(self, n_sums: int, n_tasks: int) -> bool:
        """Return whether to collect the histograms to the driver.

        Collecting can avoid waiting for an extra stage, but concurrent fits make use of that wait.
        """
        is_small = n_sums <= max(_MOST_RETURNED_SUMS, _MOST_UNREDUCED_SUMS / n_tasks)
        return is_small and self.settings.side_by_side == 1

    def _splits_from_task(
        self, round_: Round, nodes: np.ndarray, partial_sums: RDD
    ) -> Splits:
        """Find splits in the reducer task, rereading parent histograms from their shuffle output."""
        if self.later:
            partial_sums = self.later[-1][1].union(partial_sums)
        self.later.append((nodes, partial_sums))
        choose_splits = partial(
            self.choose,
            vars(round_),
            self.returned,
            [level_nodes for level_nodes, _ in self.later],
        )
        (splits,) = partial_sums.mapPartitions(choose_splits).collect()
        return Splits(*splits)

    def close(self) -> None:
        """Release the cache and the checkpoint."""
        self.blocks.unpersist()
        self._discard_checkpoint()

    def _discard_checkpoint(self) -> None:
        if self.checkpointed is not None:
            discard_checkpoint(self.spark, self.checkpointed)
