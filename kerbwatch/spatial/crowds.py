"""Neighbour search for dense cells that avoids an all-pairs comparison of their sites.

The search joins *blocks* of sites on their bounding boxes. A block is a whole cell or a subdivision
of a larger block. Block pairs are not expanded if they are out of range or if the caller can resolve
them from their aggregates. The remaining pairs are split recursively, down to blocks of bounded size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import StructType

from kerbwatch.functions.numbers import clip
from kerbwatch.operators.joins import left_join_skewed, shuffled
from kerbwatch.operators.ordering import union_all
from kerbwatch.session import materialize, register_pickle_by_value
from kerbwatch.sources.schemas import DOUBLE, LONG, build_schema
from kerbwatch.spatial.sites import (
    AXES,
    SCALED_RADIUS,
    SCALED_RADIUS_SQUARED,
    Sites,
    packed,
)

register_pickle_by_value(__name__)

# The join key for pairing nearby cells is a coarse grid cube with this many cells per side.
JOIN_CELLS = 8
# Blocks with more than BLOCK_SITES sites are split into at most MAX_SPLITS_PER_AXIS sub-blocks per axis.
BLOCK_SITES = 512
MAX_SPLITS_PER_AXIS = 6
MAX_SUB_BLOCKS = MAX_SPLITS_PER_AXIS**3
# Target number of dense block pairs to split per task.
PAIRS_PER_TASK = 1000

NEIGHBOUR_STATS_SCHEMA = build_schema(
    site=LONG, weight=LONG, marked=LONG, nearest=LONG, distance=DOUBLE
)


def _squared_length(template: str) -> Column:
    x, y, z = (expr(template.format(axis=axis)) for axis in AXES)
    return x * x + y * y + z * z


def squared_distance(left_col: str, right_col: str) -> Column:
    """Return the squared Euclidean distance between the positions in two struct columns."""
    return _squared_length(f"{left_col}.{{axis}} - {right_col}.{{axis}}")


def min_squared_distance() -> Column:
    """Return a lower bound on the squared distance between sites in blocks ``a`` and ``b``."""
    return _squared_length(
        "greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0D)"
    )


def max_squared_distance() -> Column:
    """Return an upper bound on the squared distance between sites in blocks ``a`` and ``b``."""
    return _squared_length(
        "greatest(a.high.{axis} - b.low.{axis}, b.high.{axis} - a.low.{axis})"
    )


def _unpack_site_lists(site_lists: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of IDs, positions and (``weight``, ``marked``) counts for each list of sites."""
    sites = site_lists.flatten()
    ids = sites.field("site").to_numpy()
    positions = np.column_stack([sites.field(axis) for axis in AXES])
    counts = np.column_stack([sites.field("weight"), sites.field("marked")]).astype(
        float
    )
    for start, stop in pairwise([0, *np.cumsum(site_lists.value_lengths())]):
        yield ids[start:stop], positions[start:stop], counts[start:stop]


def _compare_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for pair_idx, (a, b) in enumerate(
            zip(_unpack_site_lists(batch["a"]), _unpack_site_lists(batch["b"]))
        ):
            (ids_a, positions_a, counts_a), (ids_b, positions_b, counts_b) = a, b
            # Move the origin to a site in the block to keep values small and limit floating-point error.
            u = positions_a - positions_a[0]
            v = positions_b - positions_a[0]
            augmented_u = np.column_stack([u, (u * u).sum(axis=1), np.ones(len(u))])
            augmented_v = np.column_stack(
                [-2 * v, np.ones(len(v)), (v * v).sum(axis=1)]
            )
            sq_distances = augmented_u @ augmented_v.T
            sums = (
                (sq_distances <= SCALED_RADIUS_SQUARED).astype(float) @ counts_b
            ).astype(np.int64)
            if ids_a[0] == ids_b[0]:
                # Within a block, a site is its own nearest neighbour only if it has multiple rows.
                np.fill_diagonal(
                    sq_distances,
                    np.where(counts_a[:, 0] > 1, -1, SCALED_RADIUS_SQUARED),
                )
            nearest = sq_distances.argmin(axis=1)
            nearest_sq_distance = ((u - v[nearest]) ** 2).sum(axis=1)
            nearest_sq_distance[(ids_b[nearest] == ids_a) & (counts_a[:, 0] == 1)] = (
                np.nan
            )
            columns = (
                np.full(len(u), pair_idx),
                ids_a,
                *sums.T,
                ids_b[nearest],
                nearest_sq_distance,
            )
            results.append([column[sums[:, 0] > 0] for column in columns])
        pair_idx, *columns = map(np.concatenate, zip(*results))
        arrays = [pa.array(column, from_pandas=True) for column in columns]
        extra = batch.drop_columns(["a", "b"]).take(pair_idx)
        yield pa.record_batch(
            [*arrays, *extra.columns],
            [*NEIGHBOUR_STATS_SCHEMA.names, *extra.column_names],
        )


def compare_block_pairs(pairs: DataFrame) -> DataFrame:
    """Compare the site lists ``a`` and ``b`` in each row, passing other columns through.

    Returns one row per ``site`` in ``a`` with a neighbour in ``b``: the ``weight`` and ``marked`` totals
    within the radius, the ``nearest`` site, and the squared ``distance`` to the nearest other row.
    """
    return pairs.mapInArrow(
        _compare_sites,
        StructType([*NEIGHBOUR_STATS_SCHEMA, *pairs.drop("a", "b").schema]),
    )


def _summarise_blocks(sites_df: DataFrame, with_members: bool) -> DataFrame:
    site = struct("site", *AXES, "weight", "marked")
    blocks = sites_df.groupBy("depth", "block", "cell").agg(
        F.min("site").alias("id"),
        count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.sum("marked").alias("marked"),
        coalesce(F.max("cell_weight"), F.sum("weight")).alias("cell_weight"),
        F.max("nearest_within").alias("nearest_within"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        min_by(site, "first_key").alias("anchor"),
        (collect_list(site) if with_members else lit(None)).alias("members"),
    )
    # A site's nearest-neighbour distance is bounded by the diagonal of its block or of the parent block.
    sq_diagonal = when(col("size") > 1, squared_distance("low", "high"))
    return blocks.withColumn("nearest_within", coalesce(sq_diagonal, "nearest_within"))


def _plan_block_splits(dense_blocks: DataFrame) -> DataFrame:
    """Compute a split grid for each dense block, targeting about ``BLOCK_SITES / 2`` sites per sub-block."""
    extent = greatest(*(expr(f"high.{axis} - low.{axis}") for axis in AXES))
    n_splits = clip(ceil(sqrt(col("size") * 2 / BLOCK_SITES)), 2, MAX_SPLITS_PER_AXIS)
    return dense_blocks.select(
        "block",
        *(
            col(name).alias(f"crowd_{name}")
            for name in ("id", "cell_weight", "nearest_within")
        ),
        *(col(f"low.{axis}").alias(f"crowd_{axis}") for axis in AXES),
        (extent / (n_splits - 0.001)).alias("step"),
    )


def _cut(sites_df: DataFrame) -> DataFrame:
    sub_block_idx = packed(
        lambda axis: expr(f"floor(({axis} - crowd_{axis}) / step)"), MAX_SPLITS_PER_AXIS
    )
    return sites_df.withColumns(
        {
            "depth": col("depth") + 1,
            "block": col("crowd_id") * MAX_SUB_BLOCKS + sub_block_idx,
            "cell_weight": col("crowd_cell_weight"),
            "nearest_within": col("crowd_nearest_within"),
        }
    )


def _split_dense_blocks(pairs: DataFrame, sub_blocks: DataFrame) -> DataFrame:
    """Replace the dense blocks in each pair with their sub-blocks."""
    # The input is small but the fan-out is large, so base the partition count on pairs, not bytes.
    n_partitions = max(
        2 * pairs.sparkSession.sparkContext.defaultParallelism,
        pairs.count() // PAIRS_PER_TASK,
    )
    for side, other in ("ab", "ba"):
        children = sub_blocks.selectExpr(
            f"block DIV {MAX_SUB_BLOCKS} AS parent", "struct(*) AS piece"
        )
        # A leaf block can pair with every block of a dense cell, so salt it with non-matching keys to avoid skew.
        join_key = expr(
            f"if({side}.members IS NULL, {side}.id, -1 - ({side}.id + {other}.id))"
        )
        keyed = pairs.withColumn("parent", join_key).repartition(n_partitions, "parent")
        pairs = keyed.join(shuffled(children), "parent", "left").withColumn(
            side, coalesce("piece", side)
        )
        pairs = pairs.select("a", "b").where(
            min_squared_distance() <= SCALED_RADIUS_SQUARED
        )
    return pairs


class BlockIndex:
    """A hierarchical spatial index for searching *heavy* cells, those with at least ``heavy_rows`` rows.

    Each block stores the ``weight`` and ``marked`` totals of its sites, the ``cell_weight`` of its
    whole cell, its bounding box from ``low`` to ``high``, and the ``anchor`` site with the smallest
    key. Leaf blocks also list their ``members``; dense blocks, which are split further, do not.
    """

    def __init__(self, sites: Sites, heavy_rows: int):
        self._heavy_rows = heavy_rows
        self._levels: list[DataFrame] = []
        self._placements: list[DataFrame] = []
        sites_df = sites.table.withColumns(
            {
                "depth": lit(0),
                "block": col("cell"),
                "cell_weight": lit(None).cast("bigint"),
                "nearest_within": lit(SCALED_RADIUS_SQUARED),
            }
        )
        is_dense = (col("size") > BLOCK_SITES) & (squared_distance("low", "high") > 0)
        while True:
            self._placements.append(sites_df.select("site", "depth", "block"))
            dense_blocks = materialize(
                _summarise_blocks(sites_df, with_members=False).where(is_dense)
            )
            if dense_blocks.isEmpty():
                break
            joined = left_join_skewed(
                sites_df, _plan_block_splits(dense_blocks), ["block"]
            )
            leaf_blocks = _summarise_blocks(
                joined.where(isnull("crowd_id")), with_members=True
            )
            self._levels.append(materialize(leaf_blocks.unionByName(dense_blocks)))
            sites_df = materialize(
                _cut(joined.where(isnotnull("crowd_id"))).select(sites_df.columns)
            )
        self._levels.append(materialize(_summarise_blocks(sites_df, with_members=True)))

    def is_heavy(self, side: str) -> Column:
        """Return whether the block on ``side`` (``a`` or ``b``) of a pair is in a heavy cell."""
        return col(f"{side}.cell_weight") >= self._heavy_rows

    def mark_heavy(self, sites: DataFrame) -> DataFrame:
        """Add a boolean ``heavy`` column that flags sites in heavy cells."""
        heavy_cells = self._levels[0].where(col("weight") >= self._heavy_rows)
        flagged = left_join_skewed(
            sites, heavy_cells.select("cell", lit(True).alias("heavy")), ["cell"]
        )
        return flagged.fillna({"heavy": False})

    def placements(self) -> DataFrame:
        """Return each ``site`` with the ``depth`` and ``block`` of every block that contains it."""
        return union_all(self._placements)

    def pairs(self, both_ways: bool, settled: Column, settles_cells: bool) -> DataFrame:
        """Return block pairs (``a``, ``b``) covering all in-range site pairs that involve a heavy cell.

        Pairs are disjoint, and each either satisfies ``settled`` or has members on both sides. Unless
        ``both_ways`` is set, two cells are paired in one direction only, with a heavy cell as ``b``.
        With ``settles_cells``, one settled pair stops further splitting for the same two cells.
        """
        is_terminal = settled | (isnotnull("a.members") & isnotnull("b.members"))
        cell_keys = {"cell_a": col("a.cell"), "cell_b": col("b.cell")}
        pairs = materialize(self._cell_pairs())
        results = []
        if both_ways:
            pairs = pairs.union(pairs.where("a.cell <> b.cell").select("b", "a"))
        for sub_blocks in self._levels[1:]:
            results.append(pairs.where(is_terminal))
            pending = pairs.where(~is_terminal)
            if settles_cells:
                done = (
                    pairs.where(settled)
                    .withColumns(cell_keys)
                    .selectExpr(*cell_keys, "true AS done")
                )
                joined = left_join_skewed(
                    pending.withColumns(cell_keys),
                    materialize(done.distinct()),
                    [*cell_keys],
                )
                pending = joined.where(isnull("done")).select("a", "b")
            pairs = materialize(pending)
            if pairs.isEmpty():
                break
            pairs = _split_dense_blocks(pairs, sub_blocks)
        return union_all([*results, pairs]).withColumn("settled", settled)

    def _cell_pairs(self) -> DataFrame:
        """Pair nearby cells by joining on a coarse grid, which bounds the cells per join key at any density."""
        cells, heavy_cells = (
            self._levels[0].selectExpr(f"struct(*) AS {side}") for side in "ab"
        )
        heavy_cells = heavy_cells.where(self.is_heavy("b"))
        for axis in AXES:
            first = floor((col(f"b.low.{axis}") - SCALED_RADIUS) / JOIN_CELLS)
            last = floor((col(f"b.high.{axis}") + SCALED_RADIUS) / JOIN_CELLS)
            heavy_cells = heavy_cells.withColumn(axis, explode(sequence(first, last)))
        join_keys = {axis: floor(col(f"a.low.{axis}") / JOIN_CELLS) for axis in AXES}
        is_canonical = ~self.is_heavy("a") | (col("a.cell") <= col("b.cell"))
        candidates = cells.withColumns(join_keys).join(
            shuffled(heavy_cells), list(AXES)
        )
        return candidates.where(
            is_canonical & (min_squared_distance() <= SCALED_RADIUS_SQUARED)
        ).select("a", "b")
