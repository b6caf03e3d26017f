"""Exact density-based clustering (DBSCAN) of collision locations.

Tiles are clustered independently, then clusters that share a cell across a tile boundary are
merged. Each tile uses the grid method of Gan and Tao, "DBSCAN Revisited" (2015): core points in
a cell share a cluster, and a *full* cell (at least ``min_rows`` rows) contains only core points.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from kerbwatch.functions.geo import has_valid_coordinates
from kerbwatch.functions.numbers import percent
from kerbwatch.operators.joins import left_join_skewed, left_join_bucketed, shuffled
from kerbwatch.operators.ordering import add_row_index
from kerbwatch.session import materialize, register_pickle_by_value
from kerbwatch.settings import HotspotSettings
from kerbwatch.sources.schemas import BOOLEAN, KEY, LONG, build_schema
from kerbwatch.spatial import crowds
from kerbwatch.spatial.components import connected_components, find_component_roots
from kerbwatch.spatial.sites import (
    AXES,
    COORDINATE_COLUMNS,
    SCALED_RADIUS,
    SCALED_RADIUS_SQUARED,
    Sites,
)
from kerbwatch.spatial.tiles import Tiles, search_tiles

register_pickle_by_value(__name__)

CLUSTER = "hotspot_cluster"
NO_CLUSTER = -1

# Identifying core points up to one radius outside a tile requires a halo of two radii.
HALO_MARGIN = SCALED_RADIUS + 1e-6
SITE_COLUMNS = (*COORDINATE_COLUMNS, "first_key", "is_single", "cell")


def _cluster_tiles(tiles: Tiles, min_rows: int) -> pa.Table:
    """Return one row per (site, local cluster) pair, identifying each cluster by its ``root`` cell.

    Core sites near a tile boundary are ``shared``: other tiles also emit their cell, but each site
    is ``owned`` by only one tile. A site's ``bonus`` counts neighbours omitted from the tile.
    """
    weight = tiles["weight"]
    extra_weight = tiles["bonus"]
    cell = tiles.cell_of
    a, b = tiles.cell_pairs()
    is_full = np.bincount(cell, weight) >= min_rows
    u, v, _ = map(
        np.concatenate, zip(*tiles.site_pairs(a[~is_full[a]], b[~is_full[a]]))
    )
    is_core = is_full[cell] | (
        np.bincount(u, weight[v], len(cell)) + extra_weight >= min_rows
    )
    u, v = u[is_core[v]], v[is_core[v]]

    # Most full cells connect via their first sites; only the rest need pairwise distance checks.
    both_full = is_full[a] & is_full[b] & (a < b)
    a, b = a[both_full], b[both_full]
    within_radius = (
        tiles.squared_distance(tiles.first[a], tiles.first[b]) <= SCALED_RADIUS_SQUARED
    )
    edges = np.hstack(
        [cell[[u, v]][:, is_core[u]], [a[within_radius], b[within_radius]]]
    )
    root = find_component_roots(len(is_full), *edges)
    is_disconnected = root[a] != root[b]
    for src, dst, _ in tiles.site_pairs(a[is_disconnected], b[is_disconnected]):
        root = find_component_roots(len(root), root[cell[src]], root[cell[dst]])[root]

    core_sites = np.flatnonzero(is_core & (tiles.inset >= -HALO_MARGIN))
    border_pairs = np.array([u, root[cell[v]]])[:, ~is_core[u] & tiles.owned[u]]
    site, site_root = np.hstack(
        [[core_sites, root[cell[core_sites]]], np.unique(border_pairs, axis=1)]
    )
    cluster_cols = {
        "root": tiles["cell"][tiles.first[site_root]],
        "is_core": is_core[site],
        "owned": tiles.owned[site],
        "shared": is_core[site] & (tiles.inset[site] <= HALO_MARGIN),
    }
    return pa.table(
        {name: tiles.sites[name].take(site) for name in SITE_COLUMNS} | cluster_cols
    )


def _mark_required_sites(sites: Sites, min_rows: int) -> DataFrame:
    """Flag the sites ``needed`` for tile clustering so that heavy cells can be pruned.

    A heavy cell retains the site with its first key, plus one representative per neighbouring full
    cell and per other neighbouring site. Representatives have zero weight; the weight of a site's
    neighbours in heavy cells is stored in its ``bonus`` instead.
    """
    block_index = crowds.BlockIndex(sites, max(sites.cell_limit, min_rows))
    a_is_full = col("a.cell_weight") >= min_rows
    anchors_within_radius = (
        crowds.squared_distance("a.anchor", "b.anchor") <= SCALED_RADIUS_SQUARED
    )
    pairs_df = block_index.pairs(
        both_ways=False, settled=a_is_full & anchors_within_radius, settles_cells=True
    )
    member_cols = [
        expr(f"if(settled, array({side}.anchor), {side}.members) AS {side}")
        for side in "ab"
    ]
    cell_cols = [col(f"{side}.cell").alias(f"cell_{side}") for side in "ab"]
    neighbours_df = crowds.compare_block_pairs(
        pairs_df.select(*member_cols, *cell_cols, a_is_full.alias("is_full"))
    )
    edges_df = neighbours_df.groupBy(
        "cell_a", "cell_b", when(~col("is_full"), col("site"))
    ).agg(
        F.min(array("site", "nearest")).alias("witnesses"),
        F.sum("weight").alias("bonus"),
    )
    endpoints_df = edges_df.select(explode("witnesses").alias("site"), "bonus")
    extra_weights_df = endpoints_df.groupBy("site").agg(F.sum("bonus").alias("bonus"))
    return (
        block_index.mark_heavy(sites.table)
        .join(shuffled(extra_weights_df), "site", "left")
        .withColumns(
            {
                "needed": expr("NOT heavy OR bonus IS NOT NULL"),
                "weight": expr("if(heavy, 0, weight)"),
                "bonus": expr(f"if(heavy, {min_rows:d}, ifnull(bonus, 0))"),
            }
        )
    )


def _label_sites(sites_df: DataFrame, grid: Sites, min_rows: int) -> DataFrame:
    """Return the materialized ``SITE_COLUMNS``, cluster ID and ``is_core`` of each clustered site."""
    cluster_schema = build_schema(
        root=LONG, is_core=BOOLEAN, owned=BOOLEAN, shared=BOOLEAN
    )
    local_clusters_df = materialize(
        search_tiles(
            sites_df.select(*SITE_COLUMNS, *AXES, "weight", "bonus"),
            grid,
            HALO_MARGIN * 2,
            partial(_cluster_tiles, min_rows=min_rows),
            StructType([*sites_df.select(*SITE_COLUMNS).schema, *cluster_schema]),
        )
    )
    edges_df = materialize(
        local_clusters_df.where("shared")
        .selectExpr("cell AS source", "root AS target")
        .distinct()
    )
    components_df = connected_components(edges_df).toDF("root", "component")
    root_keys_df = (
        local_clusters_df.where("is_core")
        .groupBy("root")
        .agg(F.min("first_key").alias("key"))
    )
    roots_df = root_keys_df.join(shuffled(components_df), "root", "left")
    roots_df = materialize(
        roots_df.withColumn("component", coalesce("component", "root"))
    )
    min_keys_df = roots_df.groupBy("component").agg(F.min("key").alias("key"))
    cluster_ids_df = add_row_index(min_keys_df, ["key", "component"], CLUSTER).drop(
        "key"
    )
    root_clusters_df = left_join_skewed(roots_df, cluster_ids_df, ["component"]).select(
        "root", CLUSTER
    )
    owned_df = local_clusters_df.where("owned").join(shuffled(root_clusters_df), "root")
    owned_df = materialize(
        owned_df.select(
            *SITE_COLUMNS, col(CLUSTER).cast("int").alias(CLUSTER), "is_core"
        )
    )
    # Only border points can match multiple clusters, so only they need deduplicating.
    borders_df = (
        owned_df.where("NOT is_core")
        .groupBy(*SITE_COLUMNS, "is_core")
        .agg(F.min(CLUSTER).alias(CLUSTER))
    )
    return owned_df.where("is_core").unionByName(materialize(borders_df))


def _label_with_dense_cells(sites: Sites, min_rows: int) -> DataFrame:
    flagged_df = materialize(_mark_required_sites(sites, min_rows))
    labels_df = _label_sites(flagged_df.where("needed"), sites, min_rows)
    cell_labels_df = materialize(
        labels_df.where("is_core").select("cell", CLUSTER, "is_core").distinct()
    )
    pruned_sites_df = flagged_df.where("NOT needed").select(*SITE_COLUMNS)
    return labels_df.unionByName(
        materialize(left_join_skewed(pruned_sites_df, cell_labels_df, ["cell"]))
    )


def _get_labels_by_key(df: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Return labels by key and coordinates. Single-row sites use ``first_key`` and skip the join."""
    multi_row_df = labels.where("NOT is_single").select(
        *COORDINATE_COLUMNS, CLUSTER, "is_core"
    )
    single_row_df = labels.where("is_single").select(
        col("first_key").alias(key), *multi_row_df.columns
    )
    return single_row_df.unionByName(
        left_join_skewed(
            df.select(key, *COORDINATE_COLUMNS), multi_row_df, COORDINATE_COLUMNS
        )
        .dropna(subset=CLUSTER)
        .distinct()
    )


def add_clusters(
    df: DataFrame,
    settings: HotspotSettings = HotspotSettings(),
    key: str = KEY,
    bucketed: bool = False,
) -> DataFrame:
    """Add ``hotspot_cluster`` and ``point_role`` to every row.

    A 'core' point has at least ``min_collisions`` rows, including itself, within the radius.
    Connected core points form clusters, numbered from 0 by their smallest core ``key``. A 'border'
    point gets the lowest cluster ID among its core neighbours. 'noise' and 'unlocated' rows get -1.
    Input that is ``bucketed`` by ``key`` is not shuffled, but its keys must be non-null.
    """
    sites = Sites(df, settings.radius_km, col(key), lit(False))
    min_rows = settings.min_collisions
    if sites.has_crowds:
        labels_df = _label_with_dense_cells(sites, min_rows)
    else:
        labels_df = _label_sites(
            sites.table.withColumn("bonus", lit(0)), sites, min_rows
        )
    role = (
        when(col("is_core"), "core")
        .when(~col("is_core"), "border")
        .when(has_valid_coordinates(*map(col, COORDINATE_COLUMNS)), "noise")
        .otherwise("unlocated")
    )
    if bucketed:
        labelled_df = left_join_bucketed(
            df, _get_labels_by_key(df, labels_df, key), [key, *COORDINATE_COLUMNS]
        )
    else:
        labelled_df = left_join_skewed(
            df,
            labels_df.select(*COORDINATE_COLUMNS, CLUSTER, "is_core"),
            COORDINATE_COLUMNS,
        )
    return labelled_df.select(
        *df.columns,
        coalesce(CLUSTER, lit(NO_CLUSTER)).alias(CLUSTER),
        role.alias("point_role"),
    )


def in_hotspot() -> Column:
    """Return a predicate that matches rows assigned to a cluster."""
    return col(CLUSTER) != NO_CLUSTER


def coverage(clustered_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the cluster count and percentage of located rows clustered."""
    located_count = count_if(col("point_role") != "unlocated")
    clustered_count = count_if(in_hotspot())
    return clustered_df.agg(
        count("*").alias("total_collisions"),
        located_count.alias("located"),
        coalesce(F.max(CLUSTER) + 1, lit(0)).cast("bigint").alias("n_clusters"),
        clustered_count.alias("clustered"),
        (located_count - clustered_count).alias("noise"),
        percent(clustered_count, located_count).alias("clustered_pct"),
    )
