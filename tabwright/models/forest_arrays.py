"""NumPy routines for random forest tasks: class histograms and split finding.

Features are binned to bytes and laid out as ``(row, feature)``. A group is the rows of one class
in one open node. Histograms skip empty groups, so the cost grows slowly with the number of classes.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tabwright.models.workers import tune_worker_memory

_LAST_BIN = 255


class TreeBuilder:
    """Builds an unpruned tree level by level from histograms of its open nodes.

    ``bin_counts`` holds the number of bins per feature. Each node samples ``sqrt(n_features)``
    candidate features and resamples if they are constant within the node. A node stays open until
    it is pure or all its features are constant.
    """

    def __init__(self, bin_counts: np.ndarray, n_classes: int, seed: Sequence[int]):
        self.widths = bin_counts
        self.n_classes = n_classes
        self.random = np.random.default_rng(seed)
        self.n_nodes = 1
        self.splits = []
        self.votes = []
        self.handed_over = []
        self.gains = np.zeros(len(bin_counts))
        self.open = np.zeros(1, np.intp)
        self.is_constant = np.zeros((1, len(bin_counts)), bool)
        self.group_node = np.zeros(n_classes, np.intp)
        self.group_class = np.arange(n_classes)
        self._draw_features()

    def _draw_features(self) -> None:
        order = (
            self.random.random(self.is_constant.shape) + self.is_constant
        ).argsort()
        self.tried = np.ascontiguousarray(
            order[:, : math.ceil(math.sqrt(len(self.widths)))].T
        )
        self.starts = _offsets_from_sizes(
            self.widths.take(self.tried).take(self.group_node, axis=1)
        )

    def tree(self) -> dict[str, np.ndarray]:
        """Return the current tree as arrays indexed by node.

        Bins above ``edge`` go to the right child, ``left + 1``. Leaves have ``left == 0``.
        """
        dtypes = {
            "feature": np.uint16,
            "edge": np.uint8,
            "left": np.int32,
            "vote": np.int16,
        }
        tree = {name: np.zeros(self.n_nodes, dtype) for name, dtype in dtypes.items()}
        for nodes, *split in self.splits:
            tree["feature"][nodes], tree["edge"][nodes], tree["left"][nodes] = split
        for nodes, votes in self.votes:
            tree["vote"][nodes] = votes
        return tree

    def groups(self, bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each row's group index, or -1 if its node is not open."""
        group_ids = np.full((self.n_nodes, self.n_classes), -1)
        group_ids[self.open[self.group_node], self.group_class] = np.arange(
            len(self.group_node)
        )
        return group_ids.take(
            predict_leaves(self.tree(), bins) * self.n_classes + labels
        )

    def histograms(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        groups: np.ndarray,
        *values: np.ndarray | float,
    ) -> np.ndarray:
        """Sum each of ``values`` over ``rows`` by candidate feature, group and bin."""
        sums = np.zeros((len(values), self.starts[-1]))
        row_offsets = rows * bins.shape[1]
        for features, offsets in zip(
            self.tried, self.starts[:-1].reshape(len(self.tried), -1)
        ):
            cells = offsets.take(groups)
            cells += bins.take(
                features.take(self.group_node).take(groups) + row_offsets
            )
            for histogram, value in zip(sums, values):
                np.add.at(histogram, cells, value)
        return sums

    def advance(
        self,
        weights: np.ndarray,
        row_counts: np.ndarray | None = None,
        max_subtree_rows: int = 0,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the open nodes using the ``weights`` histogram.

        If the ``row_counts`` histogram is given, children with at most ``max_subtree_rows`` rows
        are deferred to be built as separate subtrees. Returns each group's split feature and
        threshold, and its left and right child groups (-1 if closed).
        """
        nonzero = np.flatnonzero(weights > 0)
        candidate, threshold, gain = self._best_splits(nonzero, weights[nonzero])
        feature = self.tried[candidate, np.arange(len(candidate))]
        is_split = threshold < _LAST_BIN
        np.add.at(self.gains, feature, gain)
        left = np.where(is_split, self.n_nodes + 2 * is_split.cumsum() - 2, self.open)
        self.splits.append(
            [array[is_split] for array in (self.open, feature, threshold, left)]
        )
        self.n_nodes += 2 * int(is_split.sum())

        node = self.group_node
        children = _interleave(left, left + 1)
        segment = candidate[node] * len(node) + np.arange(len(node))
        start = self.starts[segment]
        end = self.starts[segment + 1]
        bounds = nonzero.searchsorted(
            [start, np.minimum(start + threshold[node] + 1, end), end]
        )

        def sum_by_side(histogram: np.ndarray) -> np.ndarray:
            return _interleave(
                *np.diff(_offsets_from_sizes(histogram[nonzero])[bounds], axis=0)
            )

        side_weights = sum_by_side(weights).astype(np.int64)
        child = _interleave(2 * node, 2 * node + 1)
        class_code = self.group_class.repeat(2)
        vote_keys = np.zeros(len(children), np.int64)
        np.maximum.at(vote_keys, child, side_weights * self.n_classes - class_code)
        self.votes.append(
            (children[vote_keys > 0], -vote_keys[vote_keys > 0] % self.n_classes)
        )

        is_open = (np.bincount(child, side_weights > 0) > 1) & ~self.is_constant.all(
            axis=1
        ).repeat(2)
        if row_counts is not None:
            is_small = np.bincount(child, sum_by_side(row_counts)) <= max_subtree_rows
            self.handed_over += children[is_open & is_small].tolist()
            is_open &= ~is_small
        is_active = is_open[child] & (side_weights > 0)
        self.open, self.is_constant = (
            children[is_open],
            self.is_constant[np.flatnonzero(is_open) // 2],
        )
        self.group_node, self.group_class = (is_open.cumsum() - 1)[
            child[is_active]
        ], class_code[is_active]
        self._draw_features()
        return (
            feature[node],
            threshold[node],
            np.where(is_active, is_active.cumsum() - 1, -1),
        )

    def _best_splits(
        self, nonzero: np.ndarray, weight: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each open node's best candidate feature, threshold and Gini impurity decrease.

        This needs each side's sum of squared class weights, which is accumulated bin by bin.
        """
        bounds = nonzero.searchsorted(self.starts)
        cum_weight = _offsets_from_sizes(weight)
        sizes, base_weight = np.diff(bounds), cum_weight[bounds]
        class_cumsum = cum_weight[1:] - base_weight[:-1].repeat(sizes)
        deltas = (
            weight,
            weight * (2 * class_cumsum - weight),
            weight * np.diff(base_weight).repeat(sizes),
        )

        offsets = _offsets_from_sizes(self.widths.take(self.tried))
        node_offsets = (
            offsets[:-1].reshape(self.tried.shape).take(self.group_node, axis=1)
        )
        cells = nonzero + (node_offsets.ravel() - self.starts[:-1]).repeat(sizes)
        deltas = [np.bincount(cells, delta) for delta in deltas]
        cells = np.flatnonzero(deltas[0] > 0)
        bounds = cells.searchsorted(offsets)
        first_idx, last_idx, sizes = bounds[:-1], bounds[1:] - 1, np.diff(bounds)
        prefix_sums = (_offsets_from_sizes(delta[cells]) for delta in deltas)
        left, left_squares, products = (
            sums[1:] - sums[first_idx].repeat(sizes) for sums in prefix_sums
        )
        right = left[last_idx].repeat(sizes) - left
        right_squares = (
            left_squares[last_idx].repeat(sizes) - 2 * products + left_squares
        )
        score = left_squares / left + right_squares / np.maximum(right, 1)
        score[last_idx] = -1

        nodes = np.arange(len(self.open))
        best_score = np.maximum.reduceat(score, first_idx)
        self.is_constant[nodes, self.tried] = sizes.reshape(self.tried.shape) == 1
        candidate = best_score.reshape(self.tried.shape).argmax(axis=0)
        segment = candidate * len(nodes) + nodes
        max_idx = np.flatnonzero(score == best_score.repeat(sizes))
        split_idx = max_idx[max_idx.searchsorted(first_idx[segment])]
        midpoint = (
            cells[split_idx] + cells.take(split_idx + 1, mode="clip")
        ) // 2 - offsets[segment]
        gain = np.maximum(
            best_score[segment]
            - left_squares[last_idx[segment]] / left[last_idx[segment]],
            0,
        )
        return (
            candidate,
            np.where(best_score[segment] > 0, midpoint, _LAST_BIN).astype(np.uint8),
            gain,
        )

    def finish(self, bins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Grow a new tree to full depth from in-memory rows."""
        rows = np.arange(len(bins))
        groups = labels.astype(np.intp)
        weights = weights.astype(float)
        while len(rows):
            feature, threshold, child_groups = self.advance(
                *self.histograms(bins, rows, groups, weights)
            )
            goes_right = bins.take(
                feature.take(groups) + rows * bins.shape[1]
            ) > threshold.take(groups)
            groups = child_groups.take(2 * groups + goes_right)
            active = np.flatnonzero(groups >= 0)
            rows = rows.take(active)
            groups = groups.take(active)
            weights = weights.take(active)


def predict_leaves(tree: dict[str, np.ndarray], bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in a tree from :meth:`TreeBuilder.tree`."""
    leaf_ids = np.zeros(len(bins), np.intp)
    rows = np.arange(len(bins))
    nodes = np.zeros_like(leaf_ids)
    while len(internal := np.flatnonzero(tree["left"].take(nodes) > 0)):
        rows = rows.take(internal)
        nodes = nodes.take(internal)
        bin_values = bins.take(rows * bins.shape[1] + tree["feature"].take(nodes))
        nodes = (
            tree["left"].take(nodes) + (bin_values > tree["edge"].take(nodes))
        ).astype(np.intp)
        leaf_ids[rows] = nodes
    return leaf_ids


def rows_by_leaf(
    tree: dict[str, np.ndarray], bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Return ``(leaf, row indices)`` pairs for the non-empty leaves."""
    leaf_ids = predict_leaves(tree, bins)
    sizes = np.bincount(leaf_ids)
    leaves = np.flatnonzero(sizes)
    order = downcast_unsigned(leaf_ids).argsort(kind="stable")
    return zip(leaves.tolist(), np.split(order, sizes[leaves].cumsum()[:-1]))


def sample(
    block: dict, seed: int, tree: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bins, labels and weights of a tree's bootstrap sample from a block.

    Uses the block's ``draws`` if present. Otherwise each copy of a row gets a Poisson sample count.
    """
    if "draws" in block:
        counts = block["draws"][:, tree]
    else:
        counts = np.random.default_rng([seed, tree, block["number"]]).poisson(
            block["copies"]
        )
    rows = np.flatnonzero(counts > 0)
    return (
        block["bins"].take(rows, axis=0),
        block["label"].take(rows),
        downcast_unsigned(counts.take(rows)),
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def packed(values: Iterable) -> pa.Array:
    """Pickle arrays, or plain containers of arrays, into a binary column."""
    return pa.array([pickle.dumps(value) for value in values], pa.binary())


def unpack_column(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Unpickle a :func:`packed` column, first tuning worker memory for many short tasks."""
    tune_worker_memory()
    return (pickle.loads(cell.as_buffer()) for cell in column)


def _offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each start offset, followed by the total."""
    offsets = np.zeros(sizes.size + 1, sizes.dtype)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
