"""NumPy kernels for gradient boosting: per-block histograms, split finding and tree growth.

Features are binned to bytes and laid out as ``(feature, row)``. Margins and gradients are laid
out as ``(output, row)``, with one output for binary classification and otherwise one per class.
A gradient and its hessian are always summed together, so they are packed into one complex number.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Gradients are quantized to this step. Their sums are then exact in any order, so the model does
# not depend on how the rows are partitioned.
_QUANTIZATION_STEP = 2.0**-20
_MIN_SPLIT_GAIN = 1e-9
_MAX_JOINT_BINS = 1024
# With few nodes, each can use more joint bins, as long as all histograms fit in the CPU cache.
_MAX_JOINT_SUMS = 2**15


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters and execution settings for gradient boosting.

    ``min_leaf_weight`` is the minimum hessian sum per leaf, and ``max_bins`` applies to
    high-cardinality features.

    Two settings affect the execution plan but never the model. Training data of up to
    ``one_task_cells`` cells (rows x features x outputs) is boosted in a single task; at the default
    size, a pass over it is faster than starting a Spark job. ``side_by_side`` is the number of
    concurrent fits sharing the cluster, each of which then uses fewer tasks.
    """

    rounds: int
    depth: int
    rate: float = 0.1
    max_leaves: int | None = None
    row_share: float = 1.0
    column_share: float = 1.0
    l2: float = 1.0
    min_leaf_weight: float = 1.0
    max_bins: int = 64
    seed: int = 0
    one_task_cells: int = 2_500_000
    side_by_side: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.depth <= 8 and 2 <= self.max_bins <= 255):
            raise ValueError("depth must be from 1 to 8, and max_bins from 2 to 255")


class Binning:
    """Sorted bin edges or categories per feature. Unknown categories share the last bin."""

    def __init__(self, edges: list[np.ndarray], is_categorical: list[bool]):
        self.edges = edges
        self.is_categorical = is_categorical
        # Each feature's offset in the concatenated bins, followed by the total bin count.
        self.first_bins = np.cumsum(
            [0, *(len(feature_edges) + 1 for feature_edges in edges)]
        )
        # Candidate splits as (feature, low, high): all bins above an edge, or a single category.
        self.candidate_splits = np.transpose(
            [
                (
                    (feature, edge, edge)
                    if is_categorical[feature]
                    else (feature, edge + 1, last_bin)
                )
                for feature, last_bin in enumerate(map(len, edges))
                for edge in range(last_bin)
            ]
        )

    def apply(self, features: pa.ListArray) -> np.ndarray:
        """Bin a column of feature arrays."""
        values = features.flatten().to_numpy().reshape(len(features), len(self.edges)).T
        bins = np.empty(values.shape, np.min_scalar_type(max(map(len, self.edges))))
        for feature, edges in enumerate(self.edges):
            bins[feature] = np.searchsorted(edges, values[feature])
            if self.is_categorical[feature]:
                bins[feature, ~np.isin(values[feature], edges)] = len(edges)
        return bins


@dataclass
class Round:
    """A boosting round: one tree per output, stored as ``(output, node)`` arrays.

    The root is node 1. A row whose ``feature`` bin is in ``[low, high]`` goes from node i to
    2i + 1, and any other row to 2i. The range is a single bin or extends to the last bin, and is
    empty for an unsplit node. ``value`` holds the leaf values below the last level.
    """

    number: int
    levels: int
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def start(cls, number: int, outputs: int, depth: int) -> "Round":
        """Create a round whose trees have only a root node."""
        shape = (outputs, 2**depth)
        low = np.ones(shape, np.uint16)
        high = np.zeros(shape, np.uint16)
        return cls(
            number,
            0,
            np.zeros(shape, np.intp),
            low,
            high,
            np.zeros(shape),
            np.zeros(shape),
        )

    def members(
        self, bins: np.ndarray, output: int, root: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Route the rows in the ``root`` mask and return a row mask per current leaf position.

        A vectorized comparison of a whole feature per node is far cheaper than a lookup per row.
        """
        splits = list(
            zip(*(arr[output].tolist() for arr in (self.feature, self.low, self.high)))
        )
        masks, first_leaf = {1: root}, 2**self.levels
        for node in range(1, first_leaf):
            if node in masks:
                (feature, low, high), mask = splits[node], masks.pop(node)
                if low <= high:
                    bin_ids = bins[feature]
                    masks[2 * node + 1] = mask & (
                        bin_ids == low if low == high else bin_ids >= low
                    )
                    mask = mask ^ masks[2 * node + 1]
                masks[2 * node] = mask
        return {node - first_leaf: mask for node, mask in masks.items()}

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return this completed round's contribution to the margins."""
        deltas = np.empty((len(self.value), bins.shape[1]))
        all_rows = np.full(bins.shape[1], True)
        for output, values in enumerate(self.value):
            leaf_indices = np.zeros(bins.shape[1], np.uint8)
            for leaf_index, mask in self.members(bins, output, all_rows).items():
                leaf_indices += mask.view(np.uint8) * leaf_index
            deltas[output] = values.take(leaf_indices)
        return deltas


class BlockPacking:
    """Compact block encoding, since sending a block to a task takes longer than aggregating it.

    Features with few bins share a byte, and constant weights or counts are stored once.
    """

    _OFTEN_UNIFORM = ("weights", "copies", "drawn")

    def __init__(self, bin_offsets: np.ndarray):
        self.widths = np.diff(bin_offsets).tolist()
        self.kind = np.min_scalar_type(max(self.widths) - 1)
        self.bundles = _bundle_features(self.widths, np.iinfo(self.kind).max + 1)

    def shrunk(self, block: dict) -> dict:
        """Pack a block for caching."""
        packed = {name: array for name, array in block.items() if name != "bins"}
        if "codes" not in block:
            codes = [
                _joint_bins(block["bins"], bundle, self.widths)
                for bundle in self.bundles
            ]
            packed["codes"] = np.array(codes, self.kind)
        return packed | {
            n: block[n][:1] for n in self._OFTEN_UNIFORM if _is_constant(block[n])
        }

    def restored(self, packed: dict) -> dict:
        """Unpack a block packed by :meth:`shrunk`."""
        n_rows = len(packed["labels"])
        bins = np.empty((len(self.widths), n_rows), self.kind)
        for code, (first, *others) in zip(packed["codes"], self.bundles):
            for feature in reversed(others):
                quotient = code // self.widths[feature]
                np.subtract(code, quotient * self.widths[feature], out=bins[feature])
                code = quotient
            bins[first] = code
        return (
            packed
            | {n: np.full(n_rows, packed[n]) for n in self._OFTEN_UNIFORM}
            | {"bins": bins}
        )


class Splits(NamedTuple):
    """The best candidate split, its gain and the derivative sums per ``(output, frontier node)``."""

    candidate: np.ndarray
    gain: np.ndarray
    whole: np.ndarray
    right: np.ndarray


def create_block(
    batch: pa.RecordBatch, bins: np.ndarray, settings: BoostingSettings
) -> dict:
    """Build a block from binned rows, run-length encoding adjacent duplicates in ``copies``."""
    labels = batch["label"].to_numpy().astype(np.int16)
    weights = batch["weight"].to_numpy()
    is_new_run = (bins[:, 1:] != bins[:, :-1]).any(axis=0)
    is_new_run |= (labels[1:] != labels[:-1]) | (weights[1:] != weights[:-1])
    run_starts = np.flatnonzero(np.append(True, is_new_run))
    run_lengths = np.diff(run_starts, append=len(batch))
    return {
        "bins": bins.take(run_starts, axis=1),
        "labels": labels[run_starts].astype(np.min_scalar_type(labels.max())),
        "weights": _downcast_weights(weights[run_starts]),
        "copies": run_lengths.astype(np.min_scalar_type(run_lengths.max())),
        "keys": batch["key"]
        .to_numpy()
        .view(np.uint64)[: 0 if settings.row_share == 1 else None],
    }


def _downcast_weights(weights: np.ndarray) -> np.ndarray:
    """Downcast weights to uint8 or float32 if the conversion is lossless."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = [weights.astype(dtype) for dtype in (np.uint8, np.float32)]
    return next(
        (candidate for candidate in candidates if (candidate == weights).all()), weights
    )


def merge_blocks(
    blocks: Iterable[dict], block_rows: int, prior: np.ndarray
) -> Iterator[dict]:
    """Merge new blocks to about ``block_rows`` rows each and initialize margins from ``prior``."""

    def concat_blocks(parts: list[dict]) -> dict:
        block = {
            name: np.concatenate([part[name] for part in parts], axis=-1)
            for name in parts[0]
        }
        margins = np.repeat(prior[:, None], len(block["labels"]), axis=1)
        return {**block, "margins": margins, "drawn": block["copies"]}

    buffer, n_rows = [], 0
    for block in blocks:
        buffer.append(block)
        n_rows += len(block["labels"])
        if n_rows >= block_rows:
            yield concat_blocks(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield concat_blocks(buffer)


def boost(
    find_splits: Callable[[list[Round], Round, np.ndarray], Splits],
    binning: Binning,
    outputs: int,
    settings: BoostingSettings,
) -> list[Round]:
    """Train the rounds sequentially, growing one tree level per call to ``find_splits``.

    The callback takes the completed rounds, the current round and the nodes to aggregate, and
    returns the level's :func:`find_best_splits` result over all rows. Of two siblings, only the
    one with the smaller hessian sum is aggregated.
    """
    completed = []
    for number in range(settings.rounds):
        round_ = Round.start(number, outputs, settings.depth)
        nodes = np.arange(outputs)
        while round_.levels < settings.depth:
            nodes = grow_level(
                round_, find_splits(completed, round_, nodes), binning, settings
            )
        completed.append(round_)
    return completed


def boost_alone(
    blocks: Iterable[dict], binning: Binning, outputs: int, settings: BoostingSettings
) -> list[Round]:
    """Run :func:`boost` in a single task that holds all blocks, with no cross-task aggregation."""
    blocks, level_sums = list(blocks), None

    def find_splits(completed: list[Round], round_: Round, nodes: np.ndarray) -> Splits:
        nonlocal level_sums
        if not round_.levels:
            blocks[:] = [
                begin_round(b, completed[-1:], round_.number, settings) for b in blocks
            ]
            for block in blocks:
                # These blocks are never serialized, so caching their derivatives is cheap.
                block["derivatives"] = list(
                    map(_make_derivative_fn(block), range(outputs))
                )
            level_sums = None
        level_sums = add_sibling_histograms(
            level_sums, nodes, histograms(blocks, round_, nodes, binning.first_bins)
        )
        return find_best_splits(round_, level_sums, binning, settings)

    return boost(find_splits, binning, outputs, settings)


def begin_round(
    block: dict, new_rounds: list[Round], number: int, settings: BoostingSettings
) -> dict:
    """Update a block's margins and count how many copies of each row this round samples."""
    margins = sum(
        (round_.predict(block["bins"]) for round_ in new_rounds), block["margins"]
    )
    block, run_lengths = {**block, "margins": margins}, block["copies"]
    block.pop("derivatives", None)
    if settings.row_share != 1:
        cumulative_counts = _subsample_rows(block["keys"], number, settings).cumsum()
        sample_counts = np.diff(
            cumulative_counts[run_lengths.cumsum(dtype=np.intp) - 1], prepend=0
        )
        block["drawn"] = sample_counts.astype(run_lengths.dtype)
    if len(margins) > 1:
        block["all_odds"] = np.exp(margins - margins.max(axis=0)).sum(axis=0)
    return block


def histograms(
    blocks: Iterable[dict], round_: Round, nodes: np.ndarray, bin_offsets: np.ndarray
) -> np.ndarray:
    """Sum the gradients and hessians of ``blocks`` by ``(node, bin)``.

    ``nodes`` are positions on the round's frontier, numbered consecutively across trees, with the
    same count for each tree. The bins of all features are concatenated at ``bin_offsets``.
    """
    widths = np.diff(bin_offsets).tolist()
    positions = nodes.reshape(len(round_.feature), -1)
    blocks = iter(blocks)
    head = list(itertools.islice(blocks, 1))
    n_rows = sum(len(block["labels"]) for block in head)
    bin_budget = min(n_rows // 4, _MAX_JOINT_SUMS) // positions.shape[1]
    bundles = _bundle_features(widths, max(bin_budget, _MAX_JOINT_BINS))
    joint_sums = [
        np.zeros((*positions.shape, math.prod(widths[f] for f in b)), complex)
        for b in bundles
    ]
    for block in itertools.chain(head, blocks):
        codes = [_joint_bins(block["bins"], bundle, widths) for bundle in bundles]
        derivative_fn = _make_derivative_fn(block)
        is_sampled = block["drawn"] > 0
        if not round_.levels:
            # No mask is needed: every root holds all rows, and unsampled rows contribute zero.
            codes = [code.astype(np.intp) for code in codes]
            for output in range(len(positions)):
                derivatives = derivative_fn(output)
                for code, sums in zip(codes, joint_sums):
                    np.add.at(sums[output, 0], code, derivatives)
            continue
        for output, tree_positions in enumerate(
            (positions % 2**round_.levels).tolist()
        ):
            masks = round_.members(block["bins"], output, is_sampled)
            rows, mask_indices = _masks_to_row_indices(
                [masks.get(p) for p in tree_positions], len(is_sampled)
            )
            derivatives = derivative_fn(output, rows)
            flat_indices = np.empty_like(rows)
            for code, sums in zip(codes, joint_sums):
                stride = np.min_scalar_type(sums[output].size).type(sums.shape[-1])
                flat_indices[:] = code.take(rows, mode="wrap") + mask_indices * stride
                np.add.at(sums[output].ravel(), flat_indices, derivatives)

    total = np.empty((len(nodes), bin_offsets[-1]), complex)
    for bundle, sums in zip(bundles, joint_sums):
        for feature in bundle:
            sums = sums.reshape(len(nodes), widths[feature], -1)
            total[:, bin_offsets[feature] : bin_offsets[feature + 1]] = sums.sum(axis=2)
            sums = sums.sum(axis=1)
    return total * _QUANTIZATION_STEP


def add_sibling_histograms(
    parents: np.ndarray | None, nodes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Complete a level by histogram subtraction: each sibling is the parent minus the node."""
    if parents is None:
        return sums
    level_sums = np.empty((2 * len(parents), parents.shape[1]), complex)
    level_sums[nodes], level_sums[nodes ^ 1] = sums, parents - sums
    return level_sums


def compressed(sums: np.ndarray) -> bytes:
    """Compress histograms losslessly, grouping bytes by significance for a better ratio."""
    byte_planes = sums.view(np.uint8).reshape(-1, sums.itemsize).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def sum_compressed(payloads: Iterable[bytes], shape: tuple[int, int]) -> np.ndarray:
    """Decompress and sum histograms encoded by :func:`compressed`."""
    total = np.zeros(shape, complex)
    for payload in payloads:
        byte_planes = np.frombuffer(
            pa.decompress(payload, total.nbytes, "zstd"), np.uint8
        )
        total += (
            byte_planes.reshape(total.itemsize, -1)
            .T.copy()
            .view(complex)
            .reshape(shape)
        )
    return total


def _masks_to_row_indices(
    masks: list[np.ndarray | None], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices selected by disjoint masks, and the index of each row's mask."""
    mask_ids = np.zeros(n_rows, np.uint8)
    for mask_id, mask in enumerate(masks, 1):
        if mask is not None:
            mask_ids += mask.view(np.uint8) * mask_id
    rows = np.flatnonzero(mask_ids > 0)
    return rows, (mask_ids.take(rows) if len(masks) > 1 else 1) - np.uint16(1)


def _bundle_features(
    widths: list[int], max_bins: int = _MAX_JOINT_BINS
) -> list[list[int]]:
    """Bundle features with few bins so that one histogram update per row covers a whole bundle."""
    bundles = []
    for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for bundle in bundles:
            if math.prod(widths[f] for f in (feature, *bundle)) <= max_bins:
                bundle.insert(0, feature)
                break
        else:
            bundles.append([feature])
    return bundles


def _joint_bins(bins: np.ndarray, bundle: list[int], widths: list[int]) -> np.ndarray:
    code = bins[bundle[0]]
    for feature in bundle[1:]:
        code = code * np.uint16(widths[feature]) + bins[feature]
    return code


def _is_constant(array: np.ndarray) -> bool:
    return array.min() == array.max()


def _make_derivative_fn(block: dict) -> Callable[..., np.ndarray]:
    """Return a function that computes an output's derivatives for given rows (default: all).

    These are the gradient and hessian of the weighted log loss with respect to the margin, in
    quantization steps. Recomputing them for the rows that a pass aggregates is cheaper than
    reading them for all rows from the cache.
    """
    margins = block["margins"]
    outputs = len(block["margins"])
    max_margin = margins.max(axis=0) if outputs > 1 else None
    weights, sample_counts = (
        float(array[0]) if _is_constant(array) else array.astype(float)
        for array in (block["weights"], block["drawn"])
    )
    scales = weights / _QUANTIZATION_STEP

    def compute_derivatives(output: int, rows: np.ndarray | None = None) -> np.ndarray:
        def gather(values: np.ndarray | float) -> np.ndarray | float:
            skip_indexing = rows is None or isinstance(values, float)
            return values if skip_indexing else values.take(rows, mode="wrap")

        if "derivatives" in block:
            return gather(block["derivatives"][output])
        margin = gather(margins[output])
        target = gather(block["labels"])
        if outputs == 1:
            scaled_prob = prob = 0.5 + 0.5 * np.tanh(margin * 0.5)
        else:
            prob = np.exp(margin - gather(max_margin)) / gather(block["all_odds"])
            target = target == output
            # Damp the step: all K classes update at once, but softmax has K - 1 degrees of freedom.
            scaled_prob = outputs / (outputs - 1) * prob
        grad_hess = np.empty(len(prob), complex)
        scale = gather(scales)
        counts = gather(sample_counts)
        for part, derivative in (
            (grad_hess.real, prob - target),
            (grad_hess.imag, scaled_prob * (1 - prob)),
        ):
            derivative *= scale
            np.multiply(np.rint(derivative, out=derivative), counts, out=part)
        return grad_hess

    return compute_derivatives


def _subsample_rows(
    keys: np.ndarray, number: int, settings: BoostingSettings
) -> np.ndarray:
    """Sample a round's rows by multiply-shift hashing of their random keys."""
    multiplier = np.random.default_rng([settings.seed, number]).integers(
        2**64, dtype=np.uint64
    )
    return keys * (multiplier | 1) < np.uint64(settings.row_share * 2.0**64)


def find_best_splits(
    round_: Round, sums: np.ndarray, binning: Binning, settings: BoostingSettings
) -> Splits:
    """Find the best split for each frontier node of a round, given the whole level's histograms."""
    (feature, low, high), offsets = binning.candidate_splits, binning.first_bins
    outputs = len(round_.feature)
    cumulative = np.zeros((outputs, 2**round_.levels, offsets[-1] + 1), complex)
    np.cumsum(
        sums.reshape(outputs, 2**round_.levels, -1), axis=-1, out=cumulative[..., 1:]
    )
    parent = cumulative[..., offsets[1], None]
    right = (
        cumulative[..., offsets[feature] + high + 1]
        - cumulative[..., offsets[feature] + low]
    )
    left = parent - right

    def score_node(node_sums: np.ndarray) -> np.ndarray:
        return node_sums.real * _newton_step(node_sums, settings)

    is_valid = np.minimum(left.imag, right.imag) >= settings.min_leaf_weight
    is_valid &= _subsample_features(round_, len(binning.edges), settings)[
        :, None, feature
    ]
    gains = (score_node(left) + score_node(right) - score_node(parent)) * is_valid
    best = gains.argmax(axis=-1)
    right = np.take_along_axis(right, best[..., None], axis=-1)
    return Splits(best, gains.max(axis=-1), parent, right)


def grow_level(
    round_: Round, splits: Splits, binning: Binning, settings: BoostingSettings
) -> np.ndarray:
    """Apply the best split to each frontier node, and set the leaf values after the last level.

    Returns, for each node, the next-level position of the child with the smaller hessian sum.
    """
    (feature, low, high), (best, gain, parent, right) = binning.candidate_splits, splits
    outputs = len(round_.feature)
    nodes = slice(2**round_.levels, 2 ** (round_.levels + 1))
    is_split = gain > _MIN_SPLIT_GAIN
    round_.feature[:, nodes] = feature[best] * is_split
    round_.low[:, nodes] = np.where(is_split, low[best], 1)
    round_.high[:, nodes] = np.where(is_split, high[best], 0)
    round_.gain[:, nodes] = gain * is_split
    round_.levels += 1

    right_sums = right * is_split[..., None]
    if round_.levels == settings.depth:
        leaf_sums = np.concatenate([parent - right_sums, right_sums], axis=-1).reshape(
            outputs, -1
        )
        if settings.max_leaves:
            leaf_sums = _prune(round_, leaf_sums, settings.max_leaves)
        round_.value = -settings.rate * _newton_step(leaf_sums, settings)
    return 2 * np.arange(best.size) + (2 * right_sums.imag <= parent.imag).ravel()


def _newton_step(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return sums.real / (sums.imag + max(settings.l2, _QUANTIZATION_STEP))


def _subsample_features(
    round_: Round, n_features: int, settings: BoostingSettings
) -> np.ndarray:
    """Return the feature mask for each tree of a round. The mask is the same at every level."""
    rng = np.random.default_rng([settings.seed, round_.number, n_features])
    permutation = rng.random((len(round_.feature), n_features)).argsort()
    return permutation < max(1, round(settings.column_share * n_features))


def _prune(round_: Round, leaf_sums: np.ndarray, max_leaves: int) -> np.ndarray:
    """Keep the splits that best-first growth would make, and merge the leaves of pruned splits."""
    # Best-first growth splits ancestors first, so priority is the minimum gain along the path.
    priority = np.where(round_.gain > 0, round_.gain, np.inf)
    for node in range(2, priority.shape[1]):
        priority[:, node] = np.minimum(priority[:, node], priority[:, node // 2])
    priority[round_.gain == 0] = 0
    is_pruned = (-priority).argsort(kind="stable").argsort() >= max_leaves - 1
    round_.low[is_pruned], round_.high[is_pruned], round_.gain[is_pruned] = 1, 0, 0

    tree, old_leaf = np.indices(round_.gain.shape)
    position = np.zeros_like(old_leaf)
    for level in range(round_.levels):
        is_right = old_leaf >> (round_.levels - 1 - level) & 1
        position = 2 * position + is_right * (
            round_.gain[tree, 2**level + position] > 0
        )
    merged = np.zeros_like(leaf_sums)
    np.add.at(merged, (tree, position), leaf_sums)
    return merged
