"""Nearest-neighbour search over a kd-tree of Gaussian projections, with a chi-square stopping test.

Implements SRS (Sun et al., 2014). For two vectors at distance r, the squared distance between their
m projections divided by r squared follows a chi-square distribution with m degrees of freedom. Once
the search has k results within r, a point whose squared projected distance exceeds the quantile
times r squared is unlikely to be closer. The same holds for every point in a leaf that far away.
For unit vectors, r squared equals ``2 - 2 * cosine``.
"""

import math
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbwatch.llm.batches import list_view
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF_SIZE = 256
# Tolerance for distances and cosines, so that rounding error never drops an exact duplicate or a tie.
EPSILON = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile, rounded up to a thousandth, using the incomplete gamma series."""

    def cdf(thousandths: int) -> float:
        half_x = thousandths / 2000
        shapes = (dof / 2 + term for term in range(10 * dof + 400))
        return sum(
            math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
            for shape in shapes
        )

    grid = range(1, 1000 * (4 * dof + 100))
    return (grid.start + bisect_left(grid, probability, key=cdf)) / 1000


class Points(NamedTuple):
    """Double-precision vectors with their ids, L2 norms and the projections of their unit vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    projections: np.ndarray

    def take(self, indices: np.ndarray) -> "Points":
        """Return the points at the given indices."""
        return self._make(field[indices] for field in self)


def read_points(batch: pa.RecordBatch, projection_matrix: np.ndarray) -> Points:
    """Unpack ``vec_id`` and ``embedding``, padding short vectors with zeros."""
    values, offsets = list_view(batch["embedding"])
    vectors = np.zeros((len(batch), len(projection_matrix)))
    vectors[np.arange(len(projection_matrix)) < np.diff(offsets)[:, None]] = (
        values.to_numpy()
    )
    # Scaling by a power of two preserves cosines and keeps the squared norm from overflowing or underflowing.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return Points(
        batch["vec_id"].to_numpy(),
        vectors,
        norms,
        vectors @ projection_matrix / norms[:, None],
    )


class KdTree:
    """A balanced kd-tree, split at the median of the highest-variance axis until it has ``n_leaves`` or more.

    ``members`` holds the point indices of each leaf, padded with -1.
    """

    def __init__(self, points: np.ndarray, n_leaves: float):
        self.lows = np.full((1, points.shape[1]), -np.inf)
        self.highs = -self.lows
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        groups = [np.arange(len(points))]
        while len(groups) < n_leaves and 2 * len(groups) <= len(points):
            axes = np.array([points[group].var(axis=0).argmax() for group in groups])
            sorted_groups = [
                group[points[group, axis].argsort()]
                for group, axis in zip(groups, axes)
            ]
            groups = [
                half for group in sorted_groups for half in np.array_split(group, 2)
            ]
            split_values = points[[group[0] for group in groups[1::2]], axes]
            self.levels.append((axes, split_values))
            self.lows, self.highs = self.lows.repeat(2, axis=0), self.highs.repeat(
                2, axis=0
            )
            left_children = 2 * np.arange(len(axes))
            self.highs[left_children, axes] = self.lows[left_children + 1, axes] = (
                split_values
            )
        self.members = np.full((len(groups), len(groups[0])), -1)
        for row, group in zip(self.members, groups):
            row[: len(group)] = group

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose bounding box contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for axes, split_values in self.levels:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= split_values[nodes]
            )
        return nodes

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        per_axis = zip(points.T[:, :, None], self.lows.T, self.highs.T)
        return sum(
            (values - values.clip(lows, highs)) ** 2 for values, lows, highs in per_axis
        )


def squared_search_radius(cosines: np.ndarray, quantile: float) -> np.ndarray:
    """Return the squared projected distance beyond which the chi-square test rules out each cosine."""
    return quantile * (2 - 2 * cosines + EPSILON)


def _candidate_mask(
    points: Points, queries: Points, thresholds: np.ndarray, quantile: float
) -> np.ndarray:
    """Return a (queries, leaf points) mask of pairs that pass the chi-square test and the cosine threshold."""
    p_proj = points.projections
    q_proj = queries.projections
    sq_dists = (
        (q_proj * q_proj).sum(axis=1)[:, None]
        + (p_proj * p_proj).sum(axis=1)
        - 2 * q_proj @ p_proj.T
    )
    is_similar = (
        queries.vectors @ (points.vectors.T / points.norms)
        >= ((thresholds - EPSILON) * queries.norms)[:, None]
    )
    return (
        sq_dists <= squared_search_radius(thresholds, quantile)[:, None]
    ) & is_similar


def search(
    points: Points,
    tree: KdTree,
    queries: Points,
    min_scores: np.ndarray,
    k: int,
    quantile: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` cosines and neighbour ids, excluding itself; missing scores are -inf.

    Each query visits leaves nearest first until the stopping test holds, either for its current k-th
    cosine or for its ``min_scores`` bound from another search. All queries advance in lockstep.
    """
    scores = np.full((len(min_scores), k), -np.inf)
    ids = np.zeros((len(min_scores), k), np.int64)
    leaf_sq_dists = tree.gaps(queries.projections)
    active = np.arange(len(min_scores))
    for leaves in leaf_sq_dists.argsort(axis=1, kind="stable").T:
        thresholds = np.maximum(scores[:, -1], min_scores)
        sq_radii = squared_search_radius(thresholds, quantile)
        if not len(
            active := active[leaf_sq_dists[active, leaves[active]] <= sq_radii[active]]
        ):
            break
        members = tree.members[leaves[active]]
        is_candidate = (members >= 0) & (
            points.ids[members] != queries.ids[active, None]
        )
        for leaf in np.unique(leaves[active]):
            rows = np.flatnonzero(leaves[active] == leaf)
            leaf_points = points.take(tree.members[leaf])
            leaf_queries = active[rows]
            is_candidate[rows] &= _candidate_mask(
                leaf_points,
                queries.take(leaf_queries),
                thresholds[leaf_queries],
                quantile,
            )
        # A matrix product may round equal vectors differently, so rescore the few candidates pair by pair.
        query_idx = active[is_candidate.nonzero()[0]]
        point_idx = members[is_candidate]
        products = points.vectors.take(point_idx, axis=0)
        products *= queries.vectors.take(query_idx, axis=0)
        cosines = np.full(members.shape, -np.inf)
        cosines[is_candidate] = products.sum(axis=1) / (
            points.norms[point_idx] * queries.norms[query_idx]
        )

        has_candidates = is_candidate.any(axis=1)
        updated = active[has_candidates]
        all_scores = np.hstack((scores[updated], cosines[has_candidates]))
        all_ids = np.hstack((ids[updated], points.ids[members[has_candidates]]))
        top_k = np.lexsort((all_ids, -all_scores))[:, :k]
        scores[updated], ids[updated] = (
            np.take_along_axis(a, top_k, axis=1) for a in (all_scores, all_ids)
        )
    return scores, ids
