"""Tests for neighbour counts and clustering against a brute-force pairwise reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kerbwatch.operators import clustering
from kerbwatch.operators.clustering import add_clusters
from kerbwatch.operators.neighbours import add_neighbour_counts
from kerbwatch.settings import HotspotSettings
from kerbwatch.spatial import components, crowds, sites, tiles
from tests.support import assert_same_rows, column

SCHEMA = (
    "collision_index string, latitude double, longitude double, collision_severity int"
)


def make_collisions_df(spark, points: np.ndarray):
    """Build a collisions DataFrame with keys in point order and every seventh collision marked fatal."""
    rows = [
        (f"{n:06d}", *map(float, point), 1 if n % 7 == 0 else 3)
        for n, point in enumerate(points)
    ]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def expected_clusters(points: np.ndarray, settings: HotspotSettings) -> list[dict]:
    """Run sequential DBSCAN, visiting the points in key order."""
    within_radius = pairwise_distances(points) <= settings.radius_km
    is_core = within_radius.sum(axis=1) >= settings.min_collisions
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        cluster_id = labels.max() + 1
        stack = [seed] if labels[seed] < 0 else []
        while stack:
            neighbours = np.flatnonzero(within_radius[stack.pop()] & (labels < 0))
            labels[neighbours] = cluster_id
            stack += list(neighbours[is_core[neighbours]])
    roles = np.where(is_core, "core", np.where(labels >= 0, "border", "noise"))
    return [
        {
            "collision_index": f"{n:06d}",
            "hotspot_cluster": int(label),
            "point_role": str(role),
        }
        for n, (label, role) in enumerate(zip(labels, roles))
    ]


def expected_neighbours(points: np.ndarray, radius_km: float) -> list[dict]:
    distances = pairwise_distances(points)
    within_radius = distances <= radius_km
    np.fill_diagonal(distances, np.inf)
    return [
        {
            "collision_index": f"{n:06d}",
            "neighbours": int(within_radius[n].sum()),
            "fatal_neighbours": int(within_radius[n, ::7].sum()),
            "nearest_km": float(nearest_km) if nearest_km <= radius_km else None,
        }
        for n, nearest_km in enumerate(distances.min(axis=1))
    ]


def check_clusters(spark, points, settings=HotspotSettings()):
    clustered_df = add_clusters(make_collisions_df(spark, points), settings)
    actual_df = clustered_df.select("collision_index", "hotspot_cluster", "point_role")
    assert_same_rows(actual_df, expected_clusters(points, settings))


def check_neighbours(spark, points):
    counts_df = add_neighbour_counts(make_collisions_df(spark, points), 0.5)
    actual_df = counts_df.drop("latitude", "longitude", "collision_severity")
    assert_same_rows(actual_df, expected_neighbours(points, 0.5))


def make_dense_points() -> np.ndarray:
    """Generate skewed points, a third of which share one location.

    The rest are scattered or form dense groups just inside or outside each other's search radius.
    """
    rng = np.random.default_rng(3)
    groups = [
        np.tile([51.5, -0.1], (700, 1)),
        rng.normal([51.5, -0.1], 0.002, (500, 2)),
        rng.normal([51.5001, -0.1], 1e-7, (100, 2)),
        *(
            rng.uniform([lat, 1], [lat + 0.001, 1.002], (120, 2))
            for lat in (52, 52.0054, 52.011)
        ),
        rng.uniform([51.45, -0.2], [51.55, 0], (450, 2)),
    ]
    return rng.permutation(np.vstack(groups))


@pytest.mark.parametrize(
    "settings", [HotspotSettings(), HotspotSettings(0.9, 14), HotspotSettings(0.3, 1)]
)
def test_clusters_spanning_many_tiles(spark, monkeypatch, settings):
    monkeypatch.setattr(tiles, "TILE_CELLS", 5)
    monkeypatch.setattr(tiles, "CHUNK_PAIRS", 500)
    monkeypatch.setattr(tiles, "GROUP_SITES", 60)
    check_clusters(
        spark,
        np.random.default_rng(1).uniform([51, -0.2], [51.2, 0.1], (1900, 2)),
        settings,
    )


@pytest.mark.parametrize("min_collisions", [5, 150])
def test_clusters_in_dense_regions(spark, monkeypatch, min_collisions):
    monkeypatch.setattr(sites, "CELL_SITES", 16)
    monkeypatch.setattr(crowds, "BLOCK_SITES", 24)
    check_clusters(spark, make_dense_points(), HotspotSettings(0.5, min_collisions))


def test_neighbours_in_dense_regions(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(sites, "CELL_SITES", 16)
    monkeypatch.setattr(crowds, "BLOCK_SITES", 24)
    check_neighbours(spark, make_dense_points())


def test_block_index_prunes_pairwise_comparisons_in_dense_regions(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_SITES", 128)
    points = np.random.default_rng(5).uniform(
        [51.5, -0.1], [51.501, -0.099], (12_000, 2)
    )
    merged_sites = sites.Sites(
        make_collisions_df(spark, points), 0.5, lit(0), lit(False)
    )
    exceeds_nearest_bound = crowds.min_squared_distance() > col("a.nearest_within")
    pairs_df = crowds.BlockIndex(merged_sites, heavy_rows=1).pairs(
        True, exceeds_nearest_bound, settles_cells=False
    )
    total_pairs, compared_pairs, max_block_size = pairs_df.selectExpr(
        "sum(a.size * b.size)",
        "sum(if(settled, 0, a.size * b.size))",
        "max(size(a.members))",
    ).first()
    assert total_pairs == len(points) ** 2
    assert compared_pairs < total_pairs / 4
    assert max_block_size <= crowds.BLOCK_SITES


def test_handles_poles_and_antimeridian(spark):
    rng = np.random.default_rng(2)
    groups = [
        rng.uniform([89.985, -180], [90, 180], (50, 2)),
        rng.uniform([-90, -180], [-89.985, 180], (50, 2)),
        rng.uniform([-0.01, 179.99], [0.01, 180], (20, 2)),
        rng.uniform([-0.01, -180], [0.01, -179.99], (20, 2)),
        [[0.0, 0.0], [-0.0, 0.0], [90, 5], [90, -60], [3, 180], [3, -180]],
    ]
    check_clusters(spark, np.vstack(groups))
    check_neighbours(spark, np.vstack(groups))


def test_long_chain_merges_into_one_cluster_without_duplicate_edges(
    spark, monkeypatch, as_if_large
):
    def checked_connected_components(edges_df):
        assert edges_df.count() == edges_df.distinct().count() > 0
        return components.connected_components(edges_df)

    monkeypatch.setattr(
        clustering, "connected_components", checked_connected_components
    )
    monkeypatch.setattr(components, "LAST_PASS_EDGES", 0)
    monkeypatch.setattr(components, "FIRST_REGION_BITS", 5)
    points = np.column_stack([np.linspace(50, 54, 3000), np.linspace(-1.5, 1, 3000)])
    clustered_df = add_clusters(
        make_collisions_df(spark, np.random.default_rng(4).permutation(points))
    )
    assert column(clustered_df, "hotspot_cluster") == [0] * len(points)


def test_shared_border_point_gets_lower_cluster_id_without_merging_clusters(spark):
    kilometres_north = [0.9, 0.9, 0.9, 0.45, 0.0, -0.45, -0.9, -0.9, -0.9]
    points = np.array([[52 + km / 111.195, 0.0] for km in kilometres_north])
    clustered_df = add_clusters(make_collisions_df(spark, points)).orderBy(
        "collision_index"
    )
    assert column(clustered_df, "hotspot_cluster") == [0] * 5 + [1] * 4
    assert column(clustered_df, "point_role")[3:6] == ["core", "border", "core"]


def test_rejects_invalid_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        add_clusters(
            make_collisions_df(spark, np.zeros((1, 2))), HotspotSettings(radius_km=0)
        )
