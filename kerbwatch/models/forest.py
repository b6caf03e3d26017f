"""Distributed training of a class-weighted random forest.

MLlib's forest shuffles a histogram for every node, and deep trees have millions of nodes with only
a few rows each. This implementation follows PLANET (Panda et al., 2009) instead. Large nodes are
split using histograms aggregated over all partitions. Once a node is small, its rows are shuffled
to a single task, which grows the rest of that subtree. Shuffled rows pack several features per byte.
A *slot* is a node's index among the active nodes, i.e. those being evaluated for a split.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get

from kerbwatch.functions.severity import N_CLASSES
from kerbwatch.models.binning import (
    BinnedRows,
    Block,
    FeatureBundles,
    RowBitsets,
    generate_odd_salts,
    sum_and_decide,
)
from kerbwatch.models.ensemble import TREE_SCHEMA, TreeEnsemble
from kerbwatch.operators.ordering import union_all
from kerbwatch.session import materialize, register_pickle_by_value
from kerbwatch.settings import ForestSettings

register_pickle_by_value(__name__)

# A node's children are at indices `left` and `left + 1`; `left == 0` marks a leaf.
NODE_DTYPE = np.dtype(
    [
        ("left", "<i4"),
        ("input", "<u2"),
        ("threshold", "u1"),
        ("depth", "u1"),
        ("rows", "<f4"),
        ("gain", "<f4"),
        ("shares", "<f4", N_CLASSES),
    ]
)

# A node is grown in a single task once it is within both this row count and this fraction of all rows.
BRANCH_ROWS = 100_000
BRANCH_FRACTION = 1 / 3
# Limits on the nodes aggregated per pass and the rows moved per shuffle.
NODES_PER_PASS = 10_000
SHUFFLE_ROWS = 2_000_000_000
ROWS_PER_SHUFFLE_TASK = 1_000_000
# Rows per batch, small enough to fit in the CPU cache.
CACHED_ROWS = 6000

# Poisson(1) CDF scaled to 32 bits, used to draw each row's bootstrap count.
POISSON_THRESHOLDS = np.cumsum([2**32 / math.e / math.factorial(k) for k in range(12)])
# ROW_UNIT is added to each row's bootstrap count, so one sum tracks both samples and distinct rows.
ROW_BITS = 26
ROW_UNIT = 2.0**ROW_BITS
MIN_GAIN = 1e-9


class _NodeSample(NamedTuple):
    """Training rows of a small node: ``bins`` has shape (rows, features) and ``copies`` holds bootstrap counts."""

    bins: np.ndarray
    labels: np.ndarray
    copies: np.ndarray


class _TreeParams(NamedTuple):
    """Hyperparameters and dataset metadata needed by tasks."""

    max_depth: int
    min_leaf_rows: int
    n_inputs: int
    n_bins: int
    class_weights: np.ndarray
    seed: int

    def can_split(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["depth"] < self.max_depth) & (
            nodes["rows"] >= 2 * self.min_leaf_rows
        )

    def candidates(self, n_nodes: int, *seed_keys: int) -> np.ndarray:
        """Sample ``sqrt(n_inputs)`` candidate features for each node."""
        sort_keys = np.random.default_rng([self.seed, *seed_keys]).random(
            (n_nodes, self.n_inputs)
        )
        return sort_keys.argsort(axis=1)[:, : math.isqrt(self.n_inputs)]


def _find_leaves(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf each row reaches; ``bins`` has shape (rows, features)."""
    # Leaves point to themselves, so finished rows need not be filtered out during traversal.
    is_leaf = nodes["left"] == 0
    features = nodes["input"].astype(np.intp)
    left = np.where(is_leaf, np.arange(len(nodes)), nodes["left"])
    thresholds = np.where(is_leaf, 255, nodes["threshold"])
    depth = nodes["depth"].max()
    leaf_ids = np.empty(len(bins), np.intp)
    for start in range(0, len(bins), CACHED_ROWS):
        batch = bins[start : start + CACHED_ROWS]
        offsets = np.arange(len(batch)) * batch.shape[1]
        node_ids = np.zeros(len(batch), np.intp)
        for _ in range(depth):
            values = batch.take(
                features.take(node_ids, mode="wrap") + offsets, mode="wrap"
            )
            node_ids = left.take(node_ids, mode="wrap") + (
                values > thresholds.take(node_ids, mode="wrap")
            )
        leaf_ids[start : start + CACHED_ROWS] = node_ids
    return leaf_ids


def _bootstrap(
    block: Block,
    salt: np.uint32,
    nodes: np.ndarray,
    active_ids: np.ndarray,
    bitsets: RowBitsets | None = None,
) -> tuple:
    """Return one tree's bootstrap counts for a block, and each active node's sampled rows keyed by slot.

    Only paths leading to an active node are traversed. The block's ``bitsets`` can be reused across trees.
    """
    uniforms = block.uniforms(salt)
    sample_counts = np.zeros(len(block.labels), np.uint8)
    for cutoff in POISSON_THRESHOLDS.astype(np.uint32):
        sample_counts += (uniforms > cutoff).view(np.uint8)
    left, features, thresholds = (nodes[name].tolist() for name in NODE_DTYPE.names[:3])
    slots = {node: slot for slot, node in enumerate(active_ids.tolist())}
    on_path = set(slots)
    for node in reversed(range(len(nodes))):
        if left[node] and not on_path.isdisjoint((left[node], left[node] + 1)):
            on_path.add(node)
    bitsets = bitsets or RowBitsets(block.bins)
    slot_bitsets = np.zeros((len(slots), len(bitsets.everything)), np.uint8)
    stack = [(0, np.packbits(sample_counts > 0))] if slots else []
    while stack:
        node, rows = stack.pop()
        if node in slots:
            slot_bitsets[slots[node]] = rows
        else:
            right = rows & bitsets.above(features[node], thresholds[node])
            children = enumerate((rows ^ right, right), start=left[node])
            stack += [
                (child, child_rows)
                for child, child_rows in children
                if child in on_path
            ]
    row_slots = bitsets.numbered(slot_bitsets)
    rows = np.flatnonzero(row_slots > 0)
    rows = rows.take(
        row_slots.take(rows, mode="wrap").argsort(kind="stable"), mode="wrap"
    )
    ends = row_slots.take(rows, mode="wrap").searchsorted(
        np.arange(len(slots) + 1, dtype=row_slots.dtype), "right"
    )
    return sample_counts, {
        slot: rows[start:end]
        for slot, (start, end) in enumerate(pairwise(ends.tolist()))
        if start < end
    }


def _large_node_sums(
    block: Block,
    sample_counts: np.ndarray,
    rows_by_slot: dict,
    candidates: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Build packed histograms, indexed by (class, node, candidate feature, bin), from :func:`_bootstrap` output.

    Each row contributes its bootstrap count plus ``ROW_UNIT``.
    """
    sums = np.zeros((*candidates.shape, N_CLASSES * n_bins))
    class_offsets = block.labels * np.uint16(n_bins)
    for slot, rows in rows_by_slot.items():
        offsets = class_offsets.take(rows, mode="wrap")
        weights = sample_counts.take(rows, mode="wrap") + ROW_UNIT
        for feature, hist in zip(candidates[slot].tolist(), sums[slot]):
            hist[:] = np.bincount(
                offsets + block.bins[feature].take(rows, mode="wrap"),
                weights,
                len(hist),
            )
    return np.moveaxis(sums.reshape(*candidates.shape, N_CLASSES, n_bins), 2, 0)


def _small_node_sums(
    sample: _NodeSample,
    rows: np.ndarray,
    slots: np.ndarray,
    candidates: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Build the same histograms as :func:`_large_node_sums`, vectorized over nodes."""
    feature_offsets = candidates.T.copy() * len(sample.bins)
    bins = np.empty((len(feature_offsets), len(rows)), np.uint8)
    for start in range(0, len(rows), CACHED_ROWS):
        batch = slice(start, start + CACHED_ROWS)
        flat_indices = feature_offsets.take(slots[batch], axis=1, mode="wrap")
        flat_indices += rows[batch]
        bins[:, batch] = sample.bins.T.take(flat_indices, mode="wrap")
    sums = np.empty((N_CLASSES, *candidates.shape, n_bins))
    cell_offsets = (
        sample.labels.take(rows, mode="wrap") * np.intp(len(candidates)) + slots
    ) * n_bins
    weights = sample.copies.take(rows, mode="wrap") + ROW_UNIT
    cells = np.empty_like(cell_offsets)
    for feature_bins, hist in zip(bins, np.moveaxis(sums, 2, 0)):
        hist[:] = np.bincount(
            np.add(cell_offsets, feature_bins, out=cells), weights, hist.size
        ).reshape(hist.shape)
    return sums


def _unpack_histograms(sums: np.ndarray) -> np.ndarray:
    """Unpack histogram sums into per-class sample counts followed by the distinct row count."""
    histograms = np.empty((N_CLASSES + 1, *sums.shape[1:]), np.int64)
    histograms[:-1] = sums
    histograms[-1] = (histograms[:-1] >> ROW_BITS).sum(axis=0)
    histograms[:-1] &= 2**ROW_BITS - 1
    return histograms


def _to_sparse_histograms(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty (node, candidate feature, bin) cells and their counts. Small nodes have few of them."""
    counts = counts.reshape(len(counts), -1)
    cells = np.flatnonzero((counts > 0).any(axis=0))
    return cells, counts.take(cells, axis=1, mode="wrap")


def _best_splits(
    cells: np.ndarray,
    histograms: np.ndarray,
    candidates: np.ndarray,
    rules: _TreeParams,
) -> tuple:
    """Find each node's best split by Gini gain, from :func:`_to_sparse_histograms` output.

    Returns ``(slots, features, thresholds, gains, children)``, omitting nodes that no valid split improves.
    """

    def apply_class_weights(counts: np.ndarray) -> np.ndarray:
        return counts[:N_CLASSES] * rules.class_weights[:, None]

    def gini_purity(counts: np.ndarray) -> np.ndarray:
        weights = apply_class_weights(counts)
        return (weights * weights).sum(axis=0) / weights.sum(axis=0)

    # A run is the contiguous cells of one (node, candidate feature) pair.
    pair_ids = cells // rules.n_bins
    starts = np.flatnonzero(np.diff(pair_ids, prepend=-1) > 0)
    runs = np.arange(len(starts)).repeat(np.diff(starts, append=len(cells)))
    cumulative = histograms.cumsum(axis=1)
    run_offsets = cumulative.take(starts, axis=1) - histograms.take(starts, axis=1)
    totals = np.diff(run_offsets, append=cumulative[:, -1:])
    n_left = cumulative[-1] - run_offsets[-1].take(runs, mode="wrap")
    valid = np.flatnonzero(
        np.minimum(n_left, totals[-1].take(runs, mode="wrap") - n_left)
        >= rules.min_leaf_rows
    )
    run = runs[valid]
    slot = pair_ids[valid] // candidates.shape[1]
    left = cumulative.take(valid, axis=1, mode="wrap") - run_offsets.take(
        run, axis=1, mode="wrap"
    )
    right = totals.take(run, axis=1, mode="wrap") - left
    gain = gini_purity(left) + gini_purity(right) - gini_purity(totals)[run]

    max_gain = np.full(len(candidates), MIN_GAIN)
    np.maximum.at(max_gain, slot, gain)
    tied_best = np.flatnonzero(gain == max_gain[slot])
    best = tied_best[np.unique(slot[tied_best], return_index=True)[1]]

    child_counts = np.stack([left[:, best], right[:, best]], axis=-1)
    child_counts = child_counts.reshape(N_CLASSES + 1, -1)
    children = np.zeros(child_counts.shape[1], NODE_DTYPE)
    children["rows"] = child_counts[-1]
    children["shares"] = (
        apply_class_weights(child_counts)
        / apply_class_weights(child_counts).sum(axis=0)
    ).T
    pair_id, threshold = np.divmod(cells[valid[best]], rules.n_bins)
    return slot[best], candidates.take(pair_id), threshold, gain[best], children


def _apply_splits(
    nodes: np.ndarray, active_ids: np.ndarray, splits: tuple
) -> np.ndarray:
    """Return a copy of the tree with the active nodes split and their children appended."""
    slots, features, thresholds, gains, children = splits
    updated = np.concatenate([nodes, children])
    parents = active_ids[slots]
    updated["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    updated["input"][parents] = features
    updated["threshold"][parents] = thresholds
    updated["gain"][parents] = gains
    updated["depth"][len(nodes) :] = nodes["depth"][parents].repeat(2) + 1
    return updated


def _assign_node_slots(
    node_ids: np.ndarray, active_ids: np.ndarray, n_nodes: int
) -> tuple:
    """Return the indices of the rows that belong to an active node, and the slot of each."""
    node_to_slot = np.full(n_nodes, -1)
    node_to_slot[active_ids] = np.arange(len(active_ids))
    slots = node_to_slot.take(node_ids, mode="wrap")
    rows = np.flatnonzero(slots >= 0)
    return rows, slots[rows]


def _grow_branch(
    root: np.ndarray, sample: _NodeSample, rules: _TreeParams, seed_keys: tuple
) -> np.ndarray:
    """Grow a small node's subtree to full depth, level by level, from all of its rows."""
    nodes, active_ids, sample = (
        root,
        np.array([0]),
        sample._replace(bins=np.asfortranarray(sample.bins)),
    )
    rows = np.arange(len(sample.bins))
    slots = np.zeros(len(sample.bins), np.intp)
    while active_ids.size:
        first_child = len(nodes)
        candidates = rules.candidates(len(active_ids), *seed_keys, first_child)
        cells, sums = _to_sparse_histograms(
            _small_node_sums(sample, rows, slots, candidates, rules.n_bins)
        )
        nodes = _apply_splits(
            nodes,
            active_ids,
            _best_splits(cells, _unpack_histograms(sums), candidates, rules),
        )
        left, features, thresholds = (
            nodes[name][active_ids] for name in NODE_DTYPE.names[:3]
        )
        feature_offsets = features * np.intp(len(sample.bins))
        values = sample.bins.T.take(
            feature_offsets.take(slots, mode="wrap") + rows, mode="wrap"
        )
        child_positions = 2 * slots + (values > thresholds.take(slots, mode="wrap"))
        active_ids = first_child + np.flatnonzero(rules.can_split(nodes[first_child:]))
        # Children are appended in the order of their parents' slots.
        active_positions = np.flatnonzero(left.repeat(2))[active_ids - first_child]
        active_rows, slots = _assign_node_slots(
            child_positions, active_positions, 2 * len(left)
        )
        rows = rows.take(active_rows, mode="wrap")
    return nodes


def _attach_branches(
    top_nodes: np.ndarray, branches: Iterable[tuple[int, np.ndarray]]
) -> bytes:
    """Attach the subtrees grown from small nodes to a tree's top levels, and serialize the result."""
    parts = [top_nodes.copy()]
    n_nodes = len(top_nodes)
    for node, branch in sorted(branches, key=lambda kv: kv[0]):
        reindexed = branch.copy()
        reindexed["left"][branch["left"] > 0] += n_nodes - 1
        parts[0][node] = reindexed[0]
        parts.append(reindexed[1:])
        n_nodes += len(branch) - 1
    return np.concatenate(parts).tobytes()


def _split_large_nodes(
    blocks: RDD, frontiers: dict[int, tuple], salts: np.ndarray, rules: _TreeParams
) -> dict:
    """Find the best splits for each tree's ``(nodes, active_ids, candidates)`` in one pass over the data."""

    def aggregate_partition(
        partition_id: int, partition: Iterator[Block]
    ) -> Iterator[tuple]:
        sums = {}
        for block in partition:
            bitsets = RowBitsets(block.bins)
            for tree, (nodes, active_ids, candidates) in frontiers.items():
                sample = _bootstrap(block, salts[tree], nodes, active_ids, bitsets)
                sums[tree] = sums.get(tree, 0) + _unpack_histograms(
                    _large_node_sums(block, *sample, candidates, rules.n_bins)
                )
        return (((tree, partition_id), histograms) for tree, histograms in sums.items())

    return sum_and_decide(
        blocks.mapPartitionsWithIndex(aggregate_partition),
        len(frontiers),
        blocks.getNumPartitions(),
        lambda tree, histograms: _best_splits(
            *_to_sparse_histograms(histograms), frontiers[tree][2], rules
        ),
    )


def _grow_top_levels(
    data: BinnedRows, trees: range, salts: np.ndarray, rules: _TreeParams
) -> dict[int, tuple]:
    """Split all large nodes. Return each tree's top levels and the indices of its splittable small nodes."""
    max_branch_rows = min(BRANCH_ROWS, data.size * BRANCH_FRACTION)
    root = np.zeros(1, NODE_DTYPE)
    root["rows"], root["shares"] = data.size, np.sign(rules.class_weights) / N_CLASSES
    top_levels = dict.fromkeys(trees, root)
    next_node = dict.fromkeys(trees, 0)
    while True:
        frontiers, node_budget = {}, NODES_PER_PASS
        for tree, nodes in top_levels.items():
            large_ids = np.flatnonzero(
                rules.can_split(nodes) & (nodes["rows"] > max_branch_rows)
            )
            active_ids = large_ids[large_ids >= next_node[tree]][:node_budget]
            if active_ids.size:
                frontiers[tree] = (
                    nodes,
                    active_ids,
                    rules.candidates(len(active_ids), tree, active_ids[0]),
                )
                next_node[tree], node_budget = active_ids[-1] + 1, node_budget - len(
                    active_ids
                )
        if not frontiers:
            break
        for tree, splits in _split_large_nodes(
            data.blocks, frontiers, salts, rules
        ).items():
            top_levels[tree] = _apply_splits(*frontiers[tree][:2], splits)
    return {
        tree: (
            nodes,
            np.flatnonzero(rules.can_split(nodes) & (nodes["rows"] <= max_branch_rows)),
        )
        for tree, nodes in top_levels.items()
    }


def _grow_trees(
    data: BinnedRows, trees: range, salts: np.ndarray, rules: _TreeParams
) -> DataFrame:
    sc = data.spark.sparkContext
    top_levels = _grow_top_levels(data, trees, salts, rules)
    bundles = FeatureBundles(data.edges, 256)

    def key_rows_by_node(block: Block) -> Iterator[tuple]:
        packed = np.vstack([bundles.pack(block.bins), block.labels]).T.copy()
        bitsets = RowBitsets(block.bins)
        for tree, (nodes, small_ids) in top_levels.items():
            sample_counts, rows_by_slot = _bootstrap(
                block, salts[tree], nodes, small_ids, bitsets
            )
            packed[:, -1] = block.labels + N_CLASSES * sample_counts
            for slot, rows in rows_by_slot.items():
                yield (tree, int(small_ids[slot])), packed.take(
                    rows, axis=0, mode="wrap"
                ).T.tobytes()

    def grow_branches(partition: Iterator[tuple]) -> Iterator[tuple]:
        chunks_by_node = {}
        for key, chunk in partition:
            chunks_by_node.setdefault(key, []).append(
                np.frombuffer(chunk, np.uint8).reshape(len(bundles.members) + 1, -1)
            )
        for (tree, node), chunks in chunks_by_node.items():
            root = top_levels[tree][0][node : node + 1]
            packed = np.hstack(chunks)
            sample = _NodeSample(
                bundles.unpack(packed[:-1]).T,
                packed[-1] % N_CLASSES,
                packed[-1] // N_CLASSES,
            )
            yield tree, (node, _grow_branch(root, sample, rules, (tree, node)))

    n_partitions = max(
        sc.defaultParallelism, len(trees) * data.size // ROWS_PER_SHUFFLE_TASK
    )
    # Unlike groupByKey, partitionBy does not buffer and spill a task's entire output before the shuffle.
    branches_rdd = (
        data.blocks.flatMap(key_rows_by_node)
        .partitionBy(n_partitions)
        .mapPartitions(grow_branches)
    )
    placeholders_rdd = sc.parallelize([(tree, None) for tree in trees], 1)
    grouped_rdd = branches_rdd.union(placeholders_rdd).groupByKey(
        min(n_partitions, len(trees))
    )
    trees_rdd = grouped_rdd.map(
        lambda kv: (kv[0], _attach_branches(top_levels[kv[0]][0], filter(None, kv[1])))
    )
    return materialize(data.spark.createDataFrame(trees_rdd, TREE_SCHEMA))


def _sum_class_probabilities(trees: list[np.ndarray], bins: np.ndarray) -> np.ndarray:
    probability_sums = np.zeros((bins.shape[1], N_CLASSES))
    row_major_bins = np.ascontiguousarray(bins.T)
    for nodes in trees:
        probability_sums += nodes["shares"].take(
            _find_leaves(nodes, row_major_bins), axis=0, mode="wrap"
        )
    return probability_sums.T


class Forest(TreeEnsemble):
    """Random forest that predicts by averaging the weighted class proportions of the leaves a row reaches."""

    node_type = NODE_DTYPE
    score = staticmethod(_sum_class_probabilities)

    def odds(self, scores: Column, label: int) -> Column:
        return get(scores, label)


def fit_forest(data: BinnedRows, settings: ForestSettings) -> Forest:
    """Grow each tree on its own bootstrap sample, with balanced class weights."""
    n_bins = max(map(len, data.edges), default=0) + 1
    rules = _TreeParams(
        settings.max_depth,
        settings.min_leaf_rows,
        len(data.edges),
        n_bins,
        data.class_weights(),
        data.seed,
    )
    salts = generate_odd_salts(data.seed, settings.n_trees)
    trees = range(settings.n_trees)
    trees_per_batch = max(1, SHUFFLE_ROWS // max(data.size, 1))
    data.blocks.persist()
    try:
        batches = [
            _grow_trees(data, trees[start : start + trees_per_batch], salts, rules)
            for start in trees[::trees_per_batch]
        ]
    finally:
        data.blocks.unpersist()
    return Forest(union_all(batches), data.edges)
