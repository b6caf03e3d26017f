"""Forest tree traversal, checked against a row-by-row reference. All test data is synthetic."""

import numpy as np

from kerbwatch.models import forest
from tests.test_tree_scans import BIN_COUNTS, random_block

BLOCK = random_block(900)


def grow_sample_tree() -> np.ndarray:
    root = np.zeros(1, forest.NODE_DTYPE)
    sample = forest._NodeSample(BLOCK.bins.T.copy(), BLOCK.labels, BLOCK.folds + 1)
    return forest._grow_branch(
        root,
        sample,
        forest._TreeParams(9, 5, len(BIN_COUNTS), 256, np.ones(3), 42),
        (0, 0),
    )


def traverse_tree(nodes: np.ndarray, row: np.ndarray) -> int:
    node_id = 0
    while nodes["left"][node_id]:
        node_id = nodes["left"][node_id] + (
            row[nodes["input"][node_id]] > nodes["threshold"][node_id]
        )
    return node_id


def test_trees_and_leaves_are_independent_of_chunk_size(monkeypatch):
    nodes = grow_sample_tree()
    monkeypatch.setattr(forest, "CACHED_ROWS", 64)
    assert len(nodes) > 20 and (grow_sample_tree() == nodes).all()
    assert forest._find_leaves(nodes, BLOCK.bins.T.copy()).tolist() == [
        traverse_tree(nodes, row) for row in BLOCK.bins.T
    ]


def test_bootstrap_returns_sampled_rows_for_active_nodes_only():
    nodes, salt = grow_sample_tree(), np.uint32(12345)
    leaf_ids = np.array([traverse_tree(nodes, row) for row in BLOCK.bins.T])
    active_nodes = np.flatnonzero(nodes["left"] == 0)[::2]
    sample_counts, rows_by_slot = forest._bootstrap(BLOCK, salt, nodes, active_nodes)
    assert (
        sample_counts == forest.POISSON_THRESHOLDS.searchsorted(BLOCK.uniforms(salt))
    ).all()
    for slot, node in enumerate(active_nodes):
        assert list(rows_by_slot.get(slot, [])) == list(
            np.flatnonzero((leaf_ids == node) & (sample_counts > 0))
        )


def test_split_search_skips_empty_bins(monkeypatch):
    bin_row_counts = []
    best_splits = forest._best_splits

    def spy_best_splits(*args):
        bin_row_counts.append(args[-3][-1])
        return best_splits(*args)

    monkeypatch.setattr(forest, "_best_splits", spy_best_splits)
    nodes = grow_sample_tree()
    assert bin_row_counts and all(counts.min() > 0 for counts in bin_row_counts)
    leaf_row_counts = np.bincount(
        [traverse_tree(nodes, row) for row in BLOCK.bins.T], minlength=len(nodes)
    )
    assert (leaf_row_counts == nodes["rows"] * (nodes["left"] == 0)).all()


def test_node_without_sampled_rows_is_not_split():
    params = forest._TreeParams(9, 1, len(BIN_COUNTS), 256, np.ones(3), 42)
    empty_histograms = forest._to_sparse_histograms(np.zeros((4, 1, 2, 256), np.int64))
    assert not any(
        map(len, forest._best_splits(*empty_histograms, params.candidates(1), params))
    )


def test_trees_with_hundreds_of_active_nodes_share_block_bitsets():
    block = random_block(5001)
    params = forest._TreeParams(20, 2, len(BIN_COUNTS), 256, np.ones(3), 42)
    sample = forest._NodeSample(block.bins.T, block.labels, block.folds + 1)
    bitsets = forest.RowBitsets(block.bins)
    for tree in range(2):
        nodes = forest._grow_branch(
            np.zeros(1, forest.NODE_DTYPE), sample, params, (tree, 0)
        )
        leaf_ids = np.array([traverse_tree(nodes, row) for row in block.bins.T])
        active_nodes = np.flatnonzero(nodes["left"] == 0)
        sample_counts, rows_by_slot = forest._bootstrap(
            block, np.uint32(2 * tree + 1), nodes, active_nodes, bitsets
        )
        assert len(active_nodes) > 256
        for slot, node in enumerate(active_nodes):
            assert list(rows_by_slot.get(slot, [])) == list(
                np.flatnonzero((leaf_ids == node) & (sample_counts > 0))
            )
    assert (
        forest._bootstrap(block, np.uint32(1), nodes, active_nodes[:0], bitsets)[1]
        == {}
    )
