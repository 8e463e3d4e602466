"""Test the input blocks and histogram aggregation of a boosting pass."""

import numpy as np
import pyarrow as pa
import pytest

from tabwright.models import tree_arrays
from tabwright.models.tree_arrays import Binning, BoostingSettings

BIN_COUNTS = [3, 300, 5, 40, 5]
BINNING = Binning(
    [np.arange(num_bins - 1.0) for num_bins in BIN_COUNTS], [False] * len(BIN_COUNTS)
)


def make_duplicated_rows(copies, weight=1.0):
    """Return 150 random rows across three classes, each repeated ``copies`` times, and their bins."""
    rng = np.random.default_rng(0)
    bins = rng.integers(0, BIN_COUNTS, (150, len(BIN_COUNTS))).T.astype(np.uint16)
    labels = rng.integers(0, 3, 150).repeat(copies)
    keys = rng.integers(-(2**63), 2**63, len(labels))
    rows = pa.record_batch(
        {"label": labels, "weight": np.full(len(labels), weight), "key": keys}
    )
    return rows, bins.repeat(copies, axis=1)


def build_blocks(rows, bins, settings, piece_rows):
    slices = (
        slice(start, start + piece_rows) for start in range(0, len(rows), piece_rows)
    )
    blocks = (tree_arrays.create_block(rows[s], bins[:, s], settings) for s in slices)
    return list(tree_arrays.merge_blocks(blocks, 100, np.zeros(3)))


@pytest.mark.parametrize("weight", [1.0, 0.1, 1e5])
def test_bundled_features_produce_per_feature_histograms(weight):
    settings = BoostingSettings(rounds=1, depth=2, min_leaf_weight=0)
    rows, bins = make_duplicated_rows(1, weight)
    (block,) = build_blocks(rows, bins, settings, piece_rows=150)
    (round_,) = tree_arrays.boost_alone([block], BINNING, 3, settings)
    block = tree_arrays.begin_round(block, [], 0, settings)
    histograms = tree_arrays.histograms(
        [block], round_, np.arange(12), BINNING.first_bins
    )

    expected = np.zeros_like(histograms)
    for row_bins, label in zip(bins.T, rows["label"].to_pylist()):
        for output in range(3):
            node = 1
            while node < 4:
                bin_id = row_bins[round_.feature[output, node]]
                node = 2 * node + (
                    round_.low[output, node] <= bin_id <= round_.high[output, node]
                )
            derivatives = weight * (1 / 3 - (label == output) + 1j / 3)
            expected[
                4 * output + node - 4, BINNING.first_bins[:-1] + row_bins
            ] += derivatives
    assert histograms == pytest.approx(expected, abs=1e-4)
    assert len(tree_arrays._bundle_features(BIN_COUNTS)) == 2


def test_duplicate_rows_are_stored_once_but_sampled_independently():
    settings = BoostingSettings(rounds=5, depth=3, row_share=0.5, seed=3)
    deduped, duplicated = (
        build_blocks(*make_duplicated_rows(4), settings, size) for size in (200, 1)
    )
    assert [
        sum(len(b["labels"]) for b in blocks) for blocks in (deduped, duplicated)
    ] == [150, 600]
    fits = (
        tree_arrays.boost_alone(blocks, BINNING, 3, settings)
        for blocks in (deduped, duplicated)
    )
    for left, right in zip(*fits):
        assert (left.value == right.value).all() and (left.gain == right.gain).all()


@pytest.mark.parametrize(
    "widths, bytes_of_bins",
    [(BIN_COUNTS, 4), ([16, 256, 2, 16, 128], 3), ([2**16, 256, 256], 4)],
)
def test_block_packing_is_compact_and_lossless(widths, bytes_of_bins):
    settings = BoostingSettings(rounds=1, depth=2)
    bins = np.random.default_rng(0).integers(0, widths, (150, len(widths))).T
    bins[:, 0] = np.subtract(widths, 1)
    bins = bins.astype(np.min_scalar_type(bins.max()))
    (block,) = build_blocks(make_duplicated_rows(1)[0], bins, settings, piece_rows=150)
    block = tree_arrays.begin_round(block, [], 0, settings)
    packing = tree_arrays.BlockPacking(np.cumsum([0, *widths]))
    packed = packing.shrunk(block)
    label_bytes = 1
    margin_bytes = 3 * 8
    odds_bytes = 8
    bytes_per_row = sum(array.nbytes for array in packed.values()) // 150
    assert bytes_per_row == bytes_of_bins + label_bytes + margin_bytes + odds_bytes
    restored = packing.restored(packed)
    for name, array in block.items():
        np.testing.assert_array_equal(restored[name], array, strict=True)
