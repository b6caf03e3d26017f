"""A single boosting pass: aggregate gradients per block, then update the trees from the totals.

A row's *margins* are its current log-odds. Its *gradient* and *hessian* are the first and second
derivatives of its weighted loss, per class. A *slot* is a leaf's index among those being evaluated.

Gradients, hessians and leaf values are quantized to fixed-point precision. This makes their sums
exact, so the model does not depend on how rows are partitioned across blocks and tasks.
"""

import copy
import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np

from kerbwatch.functions.severity import N_CLASSES
from kerbwatch.models.binning import (
    Block,
    FeatureBundles,
    DigitSets,
    RowBitsets,
    unpack_block,
)
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A tree is stored as a list of leaves. All rows start in leaf 0, and each later leaf takes the rows of
# its `source` leaf whose `input` feature exceeds `threshold`. Later entries with zero gain are unused.
SPLIT_FIELDS = [
    ("source", "u1"),
    ("threshold", "u1"),
    ("input", "<u2"),
    ("gain", "<f4"),
]
LEAF_DTYPE = np.dtype([*SPLIT_FIELDS, ("value", "<f4", N_CLASSES)])

# During training, each leaf also records the `node` whose split created it (the root is 1, and node n
# has children 2n and 2n + 1), and whether each side of that split has enough rows to split again.
SPLIT_DTYPE = np.dtype([*SPLIT_FIELDS, ("node", "<i8"), ("can_go_on", "?", 2)])

BUNDLE_BINS = 64
# Batch sizes for routing, split evaluation, gradients and aggregation, small enough to fit in the CPU cache.
ROUTING_BATCH_TREES = 24
ROUTED_ROWS = 16_384
WEIGHTING_BATCH_SLOTS = 32
WEIGHTING_BATCH_ROWS = 4096
SUM_BATCH_ROWS = 16_000

# In blocks with at least this many rows, trees share a sweep as long as their slots have few combinations.
SHARED_SWEEP_ROWS = 20_000
SWEEP_COMBINATIONS = 32
# Approximate minimum cohort size that justifies a separate histogram.
COHORT_ROWS = 512
SAMPLING_STRIDE = 32

GRADIENT_UNIT = 2.0**-20
VALUE_UNIT = 2.0**-16
MIN_HESSIAN = 1e-6
MIN_GAIN = 1e-6


class PartialTree(NamedTuple):
    """The tree of an open round: its leaves as ``SPLIT_DTYPE``, and the leaves to evaluate next, keyed by node."""

    splits: np.ndarray
    wanted: dict[int, int]
    allowed_inputs: np.ndarray
    salt: np.uint32


class BoostingStep(NamedTuple):
    """State for one pass of one fit, with ``open_rounds`` ordered oldest first.

    ``finished`` holds the completed trees not yet included in the stored margins.
    """

    finished: np.ndarray
    open_rounds: list[PartialTree]
    class_weights: np.ndarray
    held_out: int
    settings: dict


class Sweep(NamedTuple):
    """The ``rows`` to aggregate for a group of trees, with slot ``combinations`` as flat indices into ``shape``.

    Rows in the ``left_out`` combination are skipped; their sums are derived by subtraction from the totals.
    """

    rows: np.ndarray
    combinations: np.ndarray
    shape: list[int]
    left_out: int = 0

    def slots_held(self) -> np.ndarray:
        """Return a (combinations, slots) indicator matrix: 1 where the combination includes the slot, else 0."""
        by_tree = zip(
            np.indices(self.shape).reshape(len(self.shape), -1, 1), self.shape
        )
        return np.hstack(
            [tree_slots == np.arange(1, size) for tree_slots, size in by_tree],
            dtype=np.int8,
        )


class SplitCandidates:
    """All splits that the bins allow, as parallel ``inputs`` and ``thresholds`` arrays.

    Their order breaks ties. The last candidate is a sentinel that sends every row left, so it holds the totals.
    """

    def __init__(self, edges: list[list[float]]):
        features = [
            feature
            for members in FeatureBundles(edges, BUNDLE_BINS).members
            for feature in members
        ]
        pairs = [
            (feature, threshold)
            for feature in features
            for threshold in range(len(edges[feature]))
        ]
        self.inputs, self.thresholds = np.array([*pairs, (0, 0)]).T


class Scan:
    """A packed block with per-feature threshold bitsets and row-major bundled bins, reused across passes and fits."""

    def __init__(
        self,
        packed: Block,
        bundles: list[dict[int, np.ndarray]],
        candidates: SplitCandidates,
    ):
        self.sets = DigitSets(unpack_block(packed, bundles).bins)
        self.packed = packed._replace(bins=np.asfortranarray(packed.bins))
        self._goes_left = []
        ids_by_bundle = []
        for members in bundles:
            member_ids, candidate_ids = np.nonzero(
                np.equal.outer(list(members), candidates.inputs)
            )
            goes_left = (
                np.array(list(members.values()))[member_ids].T
                <= candidates.thresholds[candidate_ids]
            )
            self._goes_left.append(
                np.ascontiguousarray(
                    goes_left | (candidate_ids == len(candidates.inputs) - 1)
                )
            )
            ids_by_bundle.append(candidate_ids)
        self._places = np.concatenate(ids_by_bundle).argsort()

    def without_fold(self, fold: int) -> tuple["Scan", slice]:
        """Return the scan with a fold's rows removed, if they are contiguous, and the removed slice.

        Up to seven rows remain at either end because bitsets are sliced on byte boundaries.
        """
        rows = np.flatnonzero(self.packed.folds == fold)
        if len(rows) < 8 or rows[-1] - rows[0] >= len(rows):
            return self, slice(0, 0)
        filtered = copy.copy(self)
        removed = slice(int(rows[0] + 7) // 8 * 8, int(rows[-1] + 1) // 8 * 8)
        filtered.packed = self.packed._make(
            np.delete(array, removed, axis=-1) for array in self.packed
        )
        filtered.sets = self.sets.without(removed)
        return filtered, removed

    def margins(self, trees) -> np.ndarray:
        """Compute :func:`predict_margins` for this block's rows."""
        return _sum_leaf_values(trees, self.sets)

    def sum_left(
        self,
        slots: list[np.ndarray],
        slot_counts: list[int],
        stats: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Write left-child sums to ``out``, indexed by (complex statistic, candidate, slot).

        Each tree assigns every row a slot from 1 to its entry in ``slot_counts``, or 0 for none. The second
        statistic must have a real part that is a multiple of ``GRADIENT_UNIT`` and an integer imaginary part.
        """
        if slots:
            rows, cohorts, weights = _build_cohorts(
                list(_plan_sweeps(slots, slot_counts)), self.sets.n_rows
            )
            starts, run_sums = self._sum_runs(
                rows, cohorts, np.ascontiguousarray(stats.T)
            )
            slot_sums = run_sums.transpose(0, 2, 1) @ weights[cohorts[starts]].astype(
                float
            )
            out.real, out.imag = (
                slot_sums[::2, self._places],
                slot_sums[1::2, self._places],
            )

    def _sum_runs(
        self, rows: np.ndarray, cohorts: np.ndarray, stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each run of same-cohort rows, and sums by (statistic component, run, candidate)."""
        starts = np.union1d(
            np.flatnonzero(cohorts[1:] != cohorts[:-1]) + 1,
            np.arange(0, len(rows), SUM_BATCH_ROWS),
        )
        lengths = np.diff(starts, append=len(rows))
        sums = np.empty((4, len(starts), len(self._places)))
        left_masks = [goes_left.astype(float) for goes_left in self._goes_left]
        for start in range(0, len(rows), SUM_BATCH_ROWS):
            batch = rows[start : start + SUM_BATCH_ROWS]
            runs = slice(*starts.searchsorted([start, start + SUM_BATCH_ROWS]))
            gradients, hessians_and_counts = stats.take(batch, axis=0, mode="wrap").T
            packed, unpack = _pack_gradient_pair(hessians_and_counts)
            parts = [packed.real, packed.imag] if packed.dtype == complex else [packed]
            weights = np.array([gradients.real, gradients.imag, *parts], float)
            size = 256 * len(lengths[runs])
            offset = 0
            cells = np.arange(0, size, 256, dtype="<i8").repeat(lengths[runs])
            for bundle_bins, goes_left in zip(
                self.packed.bins.T.take(batch, axis=0, mode="wrap").T, left_masks
            ):
                cells.view(np.uint8)[::8], (n_bins, n_candidates) = (
                    bundle_bins,
                    goes_left.shape,
                )
                for weight, left_sums in zip(
                    weights, sums[:, runs, offset : offset + n_candidates]
                ):
                    np.matmul(
                        np.bincount(cells, weight, size).reshape(-1, 256)[:, :n_bins],
                        goes_left,
                        out=left_sums,
                    )
                offset += n_candidates
            unpack(sums[2:, runs])
        return starts, sums


def _pack_gradient_pair(
    amount: np.ndarray,
) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
    """Pack the real and imaginary parts of ``amount`` into one integer, if floats can hold all its sums exactly.

    Returns the values and a function that unpacks their sums in place (a no-op if they were not packed).
    """
    units = amount.real * (1 / GRADIENT_UNIT)
    counts = amount.imag.copy()
    factor = 2 ** (int(np.abs(counts).sum()).bit_length() + 1)
    if not np.abs(units).sum() < 2**53 / factor:
        return amount, lambda sums: None

    def unpack(sums: np.ndarray) -> None:
        high = _quantize(sums[0], factor)
        sums[1], sums[0] = sums[0] - high, high * (GRADIENT_UNIT / factor)

    return (units * factor + counts).astype(np.int64), unpack


def _plan_sweeps(slots: list[np.ndarray], slot_counts: list[int]) -> Iterator[Sweep]:
    """Yield sweeps covering all trees, in reverse tree order.

    A row is aggregated once for all trees that share a sweep. For small blocks, the trees' rows are concatenated.
    The first sweep includes every row that any tree needs, so each later one can skip its most frequent combination.
    """
    if not slots:
        return
    if len(slots[0]) < SHARED_SWEEP_ROWS:
        rows = [np.flatnonzero(tree_slots > 0) for tree_slots in slots]
        global_slots = [
            tree_slots[tree_rows] + offset
            for tree_slots, tree_rows, offset in zip(
                slots, rows, np.cumsum([0, *slot_counts])
            )
        ]
        yield Sweep(
            np.concatenate(rows), np.concatenate(global_slots), [sum(slot_counts) + 1]
        )
        return
    sweeps = []
    for tree_slots, n_slots in zip(slots[::-1], slot_counts[::-1]):
        if sweeps and math.prod(sweeps[-1][1]) * (n_slots + 1) <= SWEEP_COMBINATIONS:
            combinations, shape = sweeps.pop()
            sweeps.append(
                (
                    tree_slots * np.uint16(math.prod(shape)) + combinations,
                    [n_slots + 1, *shape],
                )
            )
        else:
            sweeps.append((tree_slots, [n_slots + 1]))
    is_active = np.logical_or.reduce([combinations > 0 for combinations, _ in sweeps])
    rows, (combinations, shape) = np.flatnonzero(is_active), sweeps[0]
    yield Sweep(rows, combinations.take(rows, mode="wrap"), shape)
    for combinations, shape in sweeps[1:]:
        # The sums are the same whichever combination is skipped, so a sample is enough to pick one.
        skipped = int(
            np.bincount(combinations[rows[::SAMPLING_STRIDE]], minlength=1).argmax()
        )
        remaining = np.flatnonzero(is_active & (combinations != skipped))
        yield Sweep(
            remaining, combinations.take(remaining, mode="wrap"), shape, skipped
        )


def _compute_sweep_weights(sweeps: list[Sweep]) -> list[np.ndarray]:
    """Return a (combinations, all slots) weight matrix per sweep, mapping combination sums to slot sums.

    The first sweep adds all rows to the slots that later sweeps skip; those sweeps then subtract their own rows.
    """
    indicators = [sweep.slots_held() for sweep in sweeps]
    end = sum(indicator.shape[1] for indicator in indicators)
    weights = [np.zeros((len(indicator), end), np.int8) for indicator in indicators]
    for sweep, indicator, sweep_weights in zip(sweeps, indicators, weights):
        columns = slice(end - indicator.shape[1], end)
        sweep_weights[:, columns] = indicator - indicator[sweep.left_out]
        weights[0][:, columns] += indicator[sweep.left_out]
        end = columns.start
    return weights


def _build_cohorts(
    sweeps: list[Sweep], n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rows sorted by cohort, their cohort IDs, and each cohort's weights (see :func:`_compute_sweep_weights`).

    A cohort's rows have the same combinations across a set of sweeps, and are aggregated once for that set.
    A row belongs to at most one cohort per layer. Each sweep splits a layer's cohorts where the resulting
    cohorts are large enough, and passes its remaining rows to the next layer.
    """
    first_weights, *later_weights = _compute_sweep_weights(sweeps)
    weights = np.vstack([np.zeros_like(first_weights[0]), first_weights])
    if not later_weights:
        return (
            *_sort_by_cohort(sweeps[0].rows, sweeps[0].combinations + np.int32(1)),
            weights,
        )
    layers = defaultdict(partial(np.zeros, n_rows, np.int32))
    layers[0][sweeps[0].rows] = sweeps[0].combinations + np.int32(1)
    for (rows, combinations, *_), sweep_weights in zip(sweeps[1:], later_weights):
        # Rows with no cohort in a layer yet are assigned one based only on their combination.
        depth = 0
        size = len(sweep_weights)
        base_id = len(weights)
        weights = np.vstack([weights, sweep_weights])
        while len(rows):
            pairs = layers[depth].take(rows, mode="wrap") * size + combinations
            large_pairs = (
                np.flatnonzero(
                    np.bincount(pairs[::SAMPLING_STRIDE])[size:] * SAMPLING_STRIDE
                    >= COHORT_ROWS
                )
                + size
            )
            pair_to_cohort = np.arange(len(weights), dtype=np.int32).repeat(size)
            pair_to_cohort[:size], pair_to_cohort[large_pairs] = base_id + np.arange(
                size
            ), len(weights) + np.arange(len(large_pairs))
            weights = np.vstack(
                [
                    weights,
                    weights[large_pairs // size] + sweep_weights[large_pairs % size],
                ]
            )
            layers[depth][rows] = cohorts = pair_to_cohort.take(pairs, mode="wrap")
            remaining = np.flatnonzero(cohorts < base_id)
            rows = rows.take(remaining, mode="wrap")
            combinations = combinations.take(remaining, mode="wrap")
            depth += 1
    rows_by_layer = [np.flatnonzero(layer > 0) for layer in layers.values()]
    cohorts = [
        layer.take(layer_rows, mode="wrap")
        for layer, layer_rows in zip(layers.values(), rows_by_layer)
    ]
    return (
        *_sort_by_cohort(np.concatenate(rows_by_layer), np.concatenate(cohorts)),
        weights,
    )


def _sort_by_cohort(
    rows: np.ndarray, cohorts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Sorting a packed (cohort, row) key is much faster than argsort followed by indexing.
    shift = int(rows.max(initial=0)).bit_length()
    dtype = (
        np.uint32
        if int(cohorts.max(initial=0)).bit_length() + shift <= 32
        else np.int64
    )
    keys = cohorts.astype(dtype) << shift | rows.astype(dtype)
    keys.sort()
    return keys & 2**shift - 1, keys >> shift


def _route_rows_to_leaves(tree: np.ndarray, bitsets: RowBitsets) -> np.ndarray:
    """Return a bitset of the rows in each leaf."""
    leaf_ids = np.flatnonzero(tree["gain"] > 0)
    leaves = np.zeros((leaf_ids.max(initial=0) + 1, len(bitsets.everything)), np.uint8)
    leaves[0], leaf_views = bitsets.everything, list(leaves)
    split_fields = (
        tree[name][leaf_ids].tolist() for name in ("source", "input", "threshold")
    )
    for leaf, source, feature, threshold in zip(leaf_ids.tolist(), *split_fields):
        leaf_views[source] ^= np.bitwise_and(
            leaf_views[source], bitsets.above(feature, threshold), leaf_views[leaf]
        )
    return leaves


def _sum_leaf_values(trees, bitsets: RowBitsets) -> np.ndarray:
    # Pad to four columns: NumPy gathers four values at a time much faster than three.
    margins = np.zeros((bitsets.n_rows, 4), np.float32)
    for tree_batch in batched(trees, ROUTING_BATCH_TREES):
        values = np.zeros((len(tree_batch), 256, 4), np.float32)
        leaves = []
        for tree, tree_values in zip(tree_batch, values):
            tree_values[: len(tree), :N_CLASSES] = tree["value"]
            leaves.append(bitsets.numbered(_route_rows_to_leaves(tree, bitsets)[1:]))
        for start in range(0, bitsets.n_rows, ROUTED_ROWS):
            batch_margins = margins[start : start + ROUTED_ROWS]
            buffer = np.empty_like(batch_margins)
            for tree_values, leaf_ids in zip(values, leaves):
                batch_margins += tree_values.take(
                    leaf_ids[start : start + ROUTED_ROWS],
                    axis=0,
                    mode="wrap",
                    out=buffer,
                )
    return margins.T[:N_CLASSES].copy()


def predict_margins(trees, bins: np.ndarray) -> np.ndarray:
    """Return the trees' contribution to each row's log-odds, with shape (classes, rows)."""
    return _sum_leaf_values(trees, RowBitsets(bins))


def _quantize(values: np.ndarray, unit: float) -> np.ndarray:
    units = values * (1 / unit)
    return np.multiply(np.rint(units, out=units), unit, out=units)


def _parts(
    sums: np.ndarray, step: BoostingStep, candidates: SplitCandidates
) -> tuple[np.ndarray, np.ndarray]:
    """Split a pass's flat sums into two views: by leaf of the oldest tree, and by candidate and slot."""
    leaf_sums, slot_sums = np.split(sums, [2 * N_CLASSES * step.settings["max_leaves"]])
    return leaf_sums.reshape(2 * N_CLASSES, -1), slot_sums.view(complex).reshape(
        2, len(candidates.inputs), -1
    )


def _compute_gradients_and_hessians(
    margins: np.ndarray, labels: np.ndarray, class_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return quantized gradients and hessians of the weighted softmax loss, each with shape (classes, rows)."""
    logits = margins.astype(float)
    logits -= logits.max(axis=0)
    probs = np.exp(logits, out=logits)
    weight = class_weights.take(labels, mode="wrap")
    probs /= probs.sum(axis=0)
    gradient = (
        probs - (labels == np.arange(N_CLASSES, dtype=np.uint8)[:, None])
    ) * weight
    hessian = probs * (1 - probs) * (weight * N_CLASSES / (N_CLASSES - 1))
    return _quantize(gradient, GRADIENT_UNIT), _quantize(hessian, GRADIENT_UNIT)


def compute_gradient_sums(
    scan: Scan, margins: np.ndarray, step: BoostingStep, candidates: SplitCandidates
) -> np.ndarray:
    """Return one block's partial sums for :func:`advance_rounds`, as a flat array."""
    block = scan.packed
    bitsets = scan.sets
    n_leaves = step.settings["max_leaves"]
    oldest = step.open_rounds[0]
    sample_cutoff = int(step.settings["row_fraction"] * (2**32 - 1))
    is_train = block.folds != step.held_out

    def assign_slots(tree: PartialTree, leaves: list[int] | slice) -> np.ndarray:
        is_sampled = (block.uniforms(tree.salt) <= sample_cutoff) & is_train
        return bitsets.numbered(
            _route_rows_to_leaves(tree.splits, bitsets)[leaves]
        ) * is_sampled.view(np.uint8)

    active_trees = [tree for tree in step.open_rounds if tree.wanted]
    slots = [assign_slots(tree, list(tree.wanted.values())) for tree in active_trees]
    slot_counts = [len(tree.wanted) for tree in active_trees]
    final_slots = None if oldest.wanted else assign_slots(oldest, slice(None))
    sums = np.zeros(
        2 * N_CLASSES * n_leaves + 4 * len(candidates.inputs) * sum(slot_counts)
    )
    leaf_sums, slot_sums = _parts(sums, step, candidates)

    margins = margins + scan.margins(step.finished)
    stats = np.empty((bitsets.n_rows, 4))
    for start in range(0, bitsets.n_rows, WEIGHTING_BATCH_ROWS):
        batch = slice(start, start + WEIGHTING_BATCH_ROWS)
        gradient, hessian = _compute_gradients_and_hessians(
            margins[:, batch], block.labels[batch], step.class_weights
        )
        # A row's gradients sum to 0, so the last class does not need to be aggregated.
        for column, stat in zip(
            stats[batch].T, (*gradient[:2], hessian.sum(axis=0), 1)
        ):
            column[:] = stat
        if final_slots is not None:
            leaves = final_slots[batch].astype(np.intp)
            leaf_sums += [
                np.bincount(leaves, stat, n_leaves + 1)[1:]
                for stat in (*gradient, *hessian)
            ]
    scan.sum_left(slots, slot_counts, stats.view(complex).T, slot_sums)
    return sums


def _soft_threshold(gradient: np.ndarray, step: BoostingStep) -> np.ndarray:
    return gradient - gradient.clip(
        -step.settings["l1_penalty"], step.settings["l1_penalty"]
    )


def _regularize_hessian(hessian: np.ndarray, step: BoostingStep) -> np.ndarray:
    return hessian + max(step.settings["l2_penalty"], MIN_HESSIAN)


def _best_splits(
    sums: np.ndarray,
    allowed: np.ndarray,
    step: BoostingStep,
    candidates: SplitCandidates,
) -> np.ndarray:
    """Find each slot's best allowed split from its :meth:`Scan.sum_left` sums; ties go to the first candidate."""

    def score_node(node_sums: np.ndarray) -> np.ndarray:
        grad_0, grad_1, hessian, _ = node_sums
        squares = sum(
            _soft_threshold(gradient, step) ** 2
            for gradient in (grad_0, grad_1, grad_0 + grad_1)
        )
        return squares / _regularize_hessian(hessian / N_CLASSES, step)

    left = np.array([sums[0].real, sums[0].imag, sums[1].real, sums[1].imag])
    parent = left[:, -1:]
    min_rows = max(1, step.settings["min_leaf_rows"])
    right = parent - left
    gain = score_node(left) + score_node(right) - score_node(parent)
    gain *= allowed & (np.minimum(left[-1], right[-1]) >= min_rows)
    best = gain.argmax(axis=0), np.arange(gain.shape[1])
    splits = np.zeros(gain.shape[1], SPLIT_DTYPE)
    splits["input"], splits["threshold"] = (
        candidates.inputs[best[0]],
        candidates.thresholds[best[0]],
    )
    splits["gain"] = gain[best]
    splits["can_go_on"] = (
        np.column_stack([left[-1][best], right[-1][best]]) >= 2 * min_rows
    )
    return splits


def _grow_best_first(
    tree: PartialTree, new_splits: np.ndarray, max_depth: int
) -> PartialTree:
    """Rebuild a tree best-first from its existing splits and the ``new_splits`` of its ``wanted`` leaves.

    Deeper splits can only move a known split later in that order, so a discarded split is never selected
    again. Evaluating one level per pass therefore gives the same tree as evaluating each leaf on creation.
    """
    new_splits["node"] = list(tree.wanted)
    known_splits = np.concatenate((tree.splits, new_splits), dtype=SPLIT_DTYPE)
    gains, nodes, splittable = (
        known_splits[name].tolist() for name in ("gain", "node", "can_go_on")
    )
    node_to_index = {
        node: index for index, node in enumerate(nodes) if gains[index] > MIN_GAIN
    }
    queue = [(0.0, 1, 0)] if 1 in node_to_index else []
    selected = []
    sources = []
    pending = {}
    while queue and len(selected) + 1 < len(tree.splits):
        _, node, source = heapq.heappop(queue)
        selected.append(index := node_to_index[node])
        sources.append(source)
        for child, leaf, can_split in zip(
            (2 * node, 2 * node + 1), (source, len(selected)), splittable[index]
        ):
            if child in node_to_index:
                heapq.heappush(queue, (-gains[node_to_index[child]], child, leaf))
            elif can_split and node in tree.wanted and child < 2**max_depth:
                pending[child] = leaf
    splits = np.zeros_like(tree.splits)
    splits[1 : len(selected) + 1] = known_splits[selected]
    splits["source"][1 : len(selected) + 1] = sources
    return tree._replace(splits=splits, wanted=pending)


def advance_rounds(
    sums: np.ndarray, step: BoostingStep, candidates: SplitCandidates
) -> tuple[np.ndarray | None, list[PartialTree]]:
    """Grow the trees from the global sums. Return the oldest tree if complete (else None) and the open rounds."""
    n_leaves = step.settings["max_leaves"]
    oldest = step.open_rounds[0]
    leaf_sums, slot_sums = _parts(sums, step, candidates)
    slot_counts = [len(tree.wanted) for tree in step.open_rounds]
    allowed = np.array([tree.allowed_inputs for tree in step.open_rounds]).T[
        candidates.inputs
    ]
    allowed = allowed.repeat(slot_counts, axis=1)
    new_splits = np.zeros(sum(slot_counts), SPLIT_DTYPE)
    for start in range(0, len(new_splits), WEIGHTING_BATCH_SLOTS):
        batch = slice(start, start + WEIGHTING_BATCH_SLOTS)
        new_splits[batch] = _best_splits(
            slot_sums[..., batch], allowed[:, batch], step, candidates
        )
    open_rounds = [
        (
            _grow_best_first(tree, tree_splits, step.settings["max_depth"])
            if tree.wanted
            else tree
        )
        for tree, tree_splits in zip(
            step.open_rounds, np.split(new_splits, np.cumsum(slot_counts))
        )
    ]
    if oldest.wanted:
        return None, open_rounds
    finished_tree, (gradient, hessian) = np.zeros(
        n_leaves, LEAF_DTYPE
    ), leaf_sums.reshape(2, N_CLASSES, n_leaves)
    for name, _ in SPLIT_FIELDS:
        finished_tree[name] = oldest.splits[name]
    newton_step = -_soft_threshold(gradient, step) / _regularize_hessian(hessian, step)
    finished_tree["value"] = _quantize(
        step.settings["learning_rate"] * newton_step, VALUE_UNIT
    ).T
    return finished_tree, open_rounds[1:]
