"""Partition sites into overlapping tiles and find the neighbour pairs within each tile.

Tile size is bounded because each tile has a fixed number of cells and callers exclude dense cells.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence

from kerbwatch.session import register_pickle_by_value
from kerbwatch.spatial.sites import AXES, SCALED_RADIUS_SQUARED, Sites

register_pickle_by_value(__name__)

TILE_CELLS = 48
# Cells within the radius are at most two apart on each axis. Tile-local cell indices are padded
# to allow for that offset plus a halo of up to two radii.
CELL_STEPS = 2
PADDING = 3 * CELL_STEPS

# Small tiles are batched into groups of about GROUP_SITES sites, with about GROUPS_PER_TASK groups per task.
GROUP_SITES = 50_000
GROUPS_PER_TASK = 20
# Approximate number of pairwise distances held in memory at once.
CHUNK_PAIRS = 1_000_000


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the given ranges into two parallel arrays: each element's range index and its value."""
    range_idx = np.arange(len(starts)).repeat(lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - lengths.cumsum() + lengths)[range_idx],
    )


class Tiles:
    """The ``sites`` in a batch of complete tiles, sorted by cell. Cell keys are scoped to their tile.

    ``inset`` is a site's distance from the tile boundary, and is negative in the halo. ``cell_of``
    maps each site to its cell index, and ``first`` maps each cell to the index of its first site.
    """

    def __init__(self, sites: pa.Table):
        positions = np.array([sites[axis].to_numpy() for axis in AXES])
        tile_coords = np.array([sites[f"tile_{axis}"].to_numpy() for axis in AXES])
        self._side = TILE_CELLS + 2 * PADDING
        local_coords = np.floor(positions).astype(np.int64) - tile_coords * TILE_CELLS
        tile_idx = np.unique(tile_coords, axis=1, return_inverse=True)[1].ravel()
        keys = np.ravel_multi_index(
            (tile_idx, *local_coords + PADDING), (len(sites), *[self._side] * 3)
        )

        order = keys.argsort()
        self.sites = sites.take(order)
        self._position = positions[:, order]
        self.owned = ((local_coords >= 0) & (local_coords < TILE_CELLS)).all(axis=0)[
            order
        ]
        centre_distance = np.abs(positions - (tile_coords + 0.5) * TILE_CELLS).max(
            axis=0
        )
        self.inset = TILE_CELLS / 2 - centre_distance[order]
        self._keys, self.first, self.cell_of, self._sizes = np.unique(
            keys[order], return_index=True, return_inverse=True, return_counts=True
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return self.sites[column].to_numpy()

    def squared_distance(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distances between the sites at indices ``u`` and ``v``."""
        x, y, z = (axis[u] - axis[v] for axis in self._position)
        return x * x + y * y + z * z

    def cell_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all ordered cell pairs, including self-pairs, that may have sites within the radius."""
        steps = np.arange(-CELL_STEPS, CELL_STEPS + 1)
        xy_offsets = (steps[:, None] * self._side + steps).ravel() * self._side
        centres = (self._keys[:, None] + xy_offsets).ravel()
        starts = self._keys.searchsorted(centres - CELL_STEPS)
        range_idx, neighbours = _expand_ranges(
            starts, self._keys.searchsorted(centres + CELL_STEPS + 1) - starts
        )
        return range_idx // len(xy_offsets), neighbours

    def site_pairs(
        self, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of in-range site index pairs from cells ``a`` and ``b``, with their squared distances."""
        cumulative_pairs = (self._sizes[a] * self._sizes[b]).cumsum()
        split_points = np.flatnonzero(np.diff(cumulative_pairs // CHUNK_PAIRS)) + 1
        for cells, neighbours in zip(
            np.split(a, split_points), np.split(b, split_points)
        ):
            pair_idx, u = _expand_ranges(self.first[cells], self._sizes[cells])
            u_idx, v = _expand_ranges(
                self.first[neighbours][pair_idx], self._sizes[neighbours][pair_idx]
            )
            sq_distances = self.squared_distance(u[u_idx], v)
            in_range = np.flatnonzero(sq_distances <= SCALED_RADIUS_SQUARED)
            yield u[u_idx[in_range]], v[in_range], sq_distances[in_range]


def search_tiles(
    sites: DataFrame,
    grid: Sites,
    margin: float,
    search: Callable[[Tiles], pa.Table],
    schema,
) -> DataFrame:
    """Apply ``search`` to every tile, replicating sites up to ``margin`` outside it into its halo."""
    for axis in AXES:
        first, last = (
            floor((col(axis) + offset) / TILE_CELLS) for offset in (-margin, margin)
        )
        sites = sites.withColumn(f"tile_{axis}", explode(sequence(first, last)))
    n_cores = sites.sparkSession.sparkContext.defaultParallelism
    n_groups = max(n_cores, grid.count // GROUP_SITES)
    group = pmod(F.hash(*(f"tile_{axis}" for axis in AXES)), lit(n_groups))
    partitioned = sites.withColumn("group", group).repartitionById(
        max(n_cores, n_groups // GROUPS_PER_TASK), "group"
    )
    # Recompute positions after repartitioning so that they do not need to be shuffled.
    return (
        grid.place(partitioned)
        .groupBy("group")
        .applyInArrow(lambda table: search(Tiles(table)), schema)
    )
