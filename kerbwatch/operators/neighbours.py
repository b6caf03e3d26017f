"""Exact neighbour counts and nearest-neighbour distances for collisions with valid coordinates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbwatch.functions.geo import has_valid_coordinates
from kerbwatch.functions.severity import FATAL
from kerbwatch.operators.joins import left_join_skewed
from kerbwatch.session import materialize, register_pickle_by_value
from kerbwatch.spatial import crowds
from kerbwatch.spatial.sites import COORDINATE_COLUMNS, SCALED_RADIUS, Sites
from kerbwatch.spatial.tiles import Tiles, search_tiles

register_pickle_by_value(__name__)

COUNT_SCHEMA = "site bigint, latitude double, longitude double, weight bigint, marked bigint, distance double"


def _count_in_tiles(tiles: Tiles) -> pa.Table:
    """Sum ``weight`` and ``marked`` over each owned site's neighbours and find the nearest ``distance``."""
    site_values = {name: tiles[name] for name in ("weight", "marked")}
    sums = {name: np.zeros_like(values) for name, values in site_values.items()}
    min_distance = np.where(site_values["weight"] > 1, 0, np.inf)
    for u, v, distance in tiles.site_pairs(*tiles.cell_pairs()):
        for name, values in site_values.items():
            np.add.at(sums[name], u, values[v])
        np.minimum.at(min_distance, u, np.where(u == v, np.inf, distance))
    id_columns = {name: tiles[name] for name in ("site", *COORDINATE_COLUMNS)}
    counts = pa.table(
        id_columns
        | sums
        | {"distance": pa.array(min_distance, mask=np.isinf(min_distance))}
    )
    return counts.filter(tiles.owned)


def _count_with_dense_cells(sites: Sites) -> DataFrame:
    """Count neighbours using a block index for pairs involving a dense cell, and tiles for the rest.

    A block entirely within the radius of another is counted in bulk, so pairwise site comparisons
    are only needed at the boundary of the search radius and near its centre.
    """
    block_index = crowds.BlockIndex(sites, sites.cell_limit)
    fully_within_radius = crowds.max_squared_distance() <= SCALED_RADIUS * SCALED_RADIUS
    cannot_be_nearest = crowds.min_squared_distance() > col("a.nearest_within")
    pairs = block_index.pairs(
        both_ways=True,
        settled=fully_within_radius & cannot_be_nearest,
        settles_cells=False,
    )

    pairwise_counts = crowds.compare_block_pairs(
        pairs.where("NOT settled").selectExpr("a.members a", "b.members b")
    )
    block_counts = (
        pairs.where("settled")
        .groupBy("a.depth", "a.block")
        .agg(F.sum("b.weight").alias("weight"), F.sum("b.marked").alias("marked"))
    )
    flagged_sites = block_index.mark_heavy(sites.table)
    counts = search_tiles(
        flagged_sites.where("NOT heavy"),
        sites,
        SCALED_RADIUS,
        _count_in_tiles,
        COUNT_SCHEMA,
    )
    for partial_counts in (
        flagged_sites.where("heavy").select("site", *COORDINATE_COLUMNS),
        pairwise_counts,
        left_join_skewed(
            block_index.placements(), materialize(block_counts), ["depth", "block"]
        ),
    ):
        counts = counts.unionByName(partial_counts, allowMissingColumns=True)
    return counts.groupBy("site").agg(
        *(F.min(name).alias(name) for name in (*COORDINATE_COLUMNS, "distance")),
        *(F.sum(name).alias(name) for name in ("weight", "marked")),
    )


def add_neighbour_counts(collisions: DataFrame, radius_km: float) -> DataFrame:
    """Add ``neighbours``, ``fatal_neighbours`` and ``nearest_km``, dropping rows without valid coordinates.

    Counts include the collision itself. ``nearest_km`` is the distance to the closest other
    collision: 0 if they share coordinates, null if none is within the radius.
    """
    sites = Sites(collisions, radius_km, lit(0), col("collision_severity") == FATAL)
    if sites.has_crowds:
        counts = _count_with_dense_cells(sites)
    else:
        counts = search_tiles(
            sites.table, sites, SCALED_RADIUS, _count_in_tiles, COUNT_SCHEMA
        )
    site_stats = counts.select(
        *COORDINATE_COLUMNS,
        col("weight").alias("neighbours"),
        col("marked").alias("fatal_neighbours"),
        sites.kilometres(col("distance")).alias("nearest_km"),
    )
    return left_join_skewed(
        collisions.where(has_valid_coordinates(*map(col, COORDINATE_COLUMNS))),
        materialize(site_stats),
        COORDINATE_COLUMNS,
    )
