"""Test the tree learners' per-task computations against row-by-row references, using synthetic data."""

import numpy as np
import pytest

from kerbwatch.models import binning, gradients

BIN_COUNTS = [24, 4, 2, 256, 1, 7, 32]
BIN_EDGES = [list(map(float, range(size - 1))) for size in BIN_COUNTS]


def random_block(n_rows: int) -> binning.Block:
    """Generate a random block whose second and third features are derived from the first."""
    rng = np.random.default_rng(n_rows)
    bins = rng.integers(BIN_COUNTS, size=(n_rows, len(BIN_COUNTS))).T.astype(
        np.uint8, order="C"
    )
    bins[1], bins[2] = bins[0] // 6, bins[0] % 2
    return binning.Block(
        bins,
        *rng.integers(3, size=(2, n_rows), dtype=np.uint8),
        rng.integers(0, 2**32, n_rows, "u4"),
    )


@pytest.mark.parametrize(("n_rows", "n_bytes"), [(1, 7), (60_000, 3)])
def test_correlated_features_are_packed_into_one_byte(n_rows, n_bytes):
    block = random_block(n_rows)
    packed, bundles = binning.pack_block(block)
    assert len(packed.bins) == n_bytes
    assert (binning.unpack_block(packed, bundles).bins == block.bins).all()


@pytest.mark.parametrize(("n_rows", "n_sweeps"), [(300, 1), (30_000, 2)])
def test_shared_sweep_computes_per_tree_sums(n_rows, n_sweeps):
    rng = np.random.default_rng(0)
    block = random_block(n_rows)
    candidates = gradients.SplitCandidates(BIN_EDGES)
    slot_counts = [9, 4, 2, 1]
    slots = [
        rng.integers(-3, count + 1, n_rows).clip(0).astype(np.uint16)
        for count in slot_counts
    ]
    grad_stats = rng.integers(-99, 99, (2, 2 * n_rows)).astype(float).view(complex)
    sums = np.zeros((2, len(candidates.inputs), sum(slot_counts)), complex)
    gradients.Scan(*binning.pack_block(block), candidates).sum_left(
        slots, slot_counts, grad_stats, sums
    )

    goes_left = block.bins[candidates.inputs] <= candidates.thresholds[:, None]
    goes_left[-1] = True
    slot_masks = [
        tree_slots == slot + 1
        for tree_slots, count in zip(slots, slot_counts)
        for slot in range(count)
    ]
    for slot, mask in enumerate(slot_masks):
        assert (sums[..., slot] == grad_stats[:, mask] @ goes_left[:, mask].T).all()
    assert len(list(gradients._plan_sweeps(slots, slot_counts))) == n_sweeps


@pytest.mark.parametrize("needed_share", [1, 0.6])
@pytest.mark.parametrize("scale", [1, 2**28])
def test_largest_leaf_sums_are_derived_without_scanning_its_rows(needed_share, scale):
    rng = np.random.default_rng(1)
    block = random_block(30_000)
    candidates = gradients.SplitCandidates(BIN_EDGES)
    slot_counts = [3, 4, 30, 2]
    active_mask = rng.random(30_000) < needed_share
    slots = [
        (rng.integers(4 * count, size=30_000).clip(0, count) * active_mask).astype(
            np.uint8
        )
        for count in slot_counts
    ]
    grad_stats = (
        rng.integers(-99, 99, (2, 60_000)) * scale * gradients.GRADIENT_UNIT
    ).view(complex)
    grad_stats[1].imag = 1
    sums = np.zeros((2, len(candidates.inputs), sum(slot_counts)), complex)
    gradients.Scan(*binning.pack_block(block), candidates).sum_left(
        slots, slot_counts, grad_stats, sums
    )

    goes_left = block.bins[candidates.inputs] <= candidates.thresholds[:, None]
    goes_left[-1] = True
    slot_masks = [
        tree_slots == slot + 1
        for tree_slots, count in zip(slots, slot_counts)
        for slot in range(count)
    ]
    for slot, mask in enumerate(slot_masks):
        assert (sums[..., slot] == grad_stats[:, mask] @ goes_left[:, mask].T).all()
    _, *later_sweeps = gradients._plan_sweeps(slots, slot_counts)
    assert len(later_sweeps) == 2 and all(
        len(sweep[1]) < active_mask.sum() / 2 for sweep in later_sweeps
    )
    assert gradients._pack_gradient_pair(grad_stats[1])[0].dtype == (
        np.int64 if scale == 1 else complex
    )


@pytest.mark.parametrize("n_leaves", [2, 31, 256])
def test_prediction_with_shared_bitsets_matches_tree_traversal(n_leaves, monkeypatch):
    monkeypatch.setattr(gradients, "ROUTED_ROWS", 100)
    monkeypatch.setattr(binning, "KEPT_CUTS", 20)
    rng = np.random.default_rng(2)
    bins = random_block(333).bins
    trees = np.zeros((30, n_leaves), gradients.LEAF_DTYPE)
    trees["input"], trees["value"] = rng.integers(
        len(BIN_COUNTS), size=trees.shape
    ), rng.integers(9, size=(*trees.shape, 3))
    trees["threshold"] = rng.integers(np.take(BIN_COUNTS, trees["input"]))
    expected = np.zeros((333, 3))
    for tree, n_used_leaves in zip(trees, np.linspace(1, n_leaves, 30).astype(int)):
        leaf_ids = np.zeros(333, int)
        for new_leaf in range(1, n_used_leaves):
            tree["source"][new_leaf], tree["gain"][new_leaf] = rng.integers(new_leaf), 1
            leaf_ids[
                (leaf_ids == tree["source"][new_leaf])
                & (bins[tree["input"][new_leaf]] > tree["threshold"][new_leaf])
            ] = new_leaf
        expected += tree["value"][leaf_ids]
    assert (gradients.predict_margins(trees, bins) == expected.T).all()
    bitsets = binning.RowBitsets(bins)
    assert bitsets.above(3, 100) is bitsets.above(3, 100)


def test_digit_sets_match_row_bitsets_at_every_threshold():
    bins = random_block(333).bins
    digit_sets = binning.DigitSets(bins)
    row_bitsets = binning.RowBitsets(bins)
    for feature, threshold in np.ndindex(len(BIN_COUNTS), 256):
        assert (
            digit_sets.above(feature, threshold)
            == row_bitsets.above(feature, threshold)
        ).all()


@pytest.mark.parametrize("needed_share", [0, 0.8])
def test_rows_with_same_slot_across_trees_are_summed_once(needed_share):
    rng = np.random.default_rng(3)
    block = random_block(40_000)
    candidates = gradients.SplitCandidates(BIN_EDGES)
    slot_counts = [20] * 5
    shared_slots = rng.integers(1, 21, 40_000)
    active_mask = rng.random(40_000) < needed_share
    slots = [
        np.where(rng.random(40_000) < 0.05, rng.integers(21, size=40_000), shared_slots)
        * active_mask
        for _ in slot_counts
    ]
    grad_stats = (
        rng.integers(-(2**20), 2**20, (2, 80_000)) * gradients.GRADIENT_UNIT
    ).view(complex)
    grad_stats[1].imag = 1
    sums = np.zeros((2, len(candidates.inputs), sum(slot_counts)), complex)
    gradients.Scan(*binning.pack_block(block), candidates).sum_left(
        slots, slot_counts, grad_stats, sums
    )

    goes_left = block.bins[candidates.inputs] <= candidates.thresholds[:, None]
    goes_left[-1] = True
    for slot, mask in enumerate(
        tree_slots == slot + 1 for tree_slots in slots for slot in range(20)
    ):
        assert (sums[..., slot] == grad_stats[:, mask] @ goes_left[:, mask].T).all()
    summed_rows, *_ = gradients._build_cohorts(
        list(gradients._plan_sweeps(slots, slot_counts)), 40_000
    )
    assert len(summed_rows) <= 2 * active_mask.sum()


@pytest.mark.parametrize("fold", [0, 1, 2])
def test_dropping_held_out_fold_preserves_gradient_sums(fold):
    block = random_block(1003)
    candidates = gradients.SplitCandidates(BIN_EDGES)
    assert gradients.Scan(*binning.pack_block(block), candidates).without_fold(fold)[
        1
    ] == slice(0, 0)
    full_scan = gradients.Scan(
        *binning.pack_block(block.take(block.folds.argsort())), candidates
    )
    training_scan, dropped_slice = full_scan.without_fold(fold)
    assert (training_scan.packed.folds == fold).sum() <= 14

    splits = np.zeros(4, gradients.SPLIT_DTYPE)
    splits["input"][1], splits["threshold"][1], splits["gain"][1] = 3, 100, 1
    trees = [
        gradients.PartialTree(splits, requested_nodes, None, np.uint32(7))
        for requested_nodes in ({}, {2: 0, 3: 1})
    ]
    step = gradients.BoostingStep(
        [], trees, np.ones(3), fold, {"max_leaves": 4, "row_fraction": 0.8}
    )
    margins = np.random.default_rng(4).random((3, 1003), np.float32)
    sums = gradients.compute_gradient_sums(
        training_scan, np.delete(margins, dropped_slice, axis=1), step, candidates
    )
    assert (
        sums.any()
        and (
            sums
            == gradients.compute_gradient_sums(full_scan, margins, step, candidates)
        ).all()
    )
