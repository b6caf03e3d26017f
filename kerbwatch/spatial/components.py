"""Connected components of a graph whose nodes are grid cells and whose edges link nearby cells.

Edges are partitioned by region and contracted locally. The remaining cross-region edges are then
contracted in progressively larger regions. The number of passes therefore depends on the number of
region sizes, not on the graph's diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from kerbwatch.operators.joins import shuffled
from kerbwatch.session import materialize, register_pickle_by_value
from kerbwatch.spatial.sites import AXIS_BITS, region_of_cell

register_pickle_by_value(__name__)

# Regions start as cubes of 2^7 cells per side and grow 2^3 times wider with each pass.
FIRST_REGION_BITS = 7
REGION_GROWTH_BITS = 3
# At or below this edge count, all remaining edges are contracted in one final pass.
LAST_PASS_EDGES = 200_000


def find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while (sources != targets).any():
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        sources, targets = roots[sources], roots[targets]
    return roots


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[roots]})


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID connected to it.

    ``edges`` should be materialized and have ``source`` and ``target`` columns.
    """
    bits = FIRST_REGION_BITS + REGION_GROWTH_BITS * level
    if edges.count() <= LAST_PASS_EDGES:
        bits = AXIS_BITS
    edges_by_region = edges.withColumn(
        "region", region_of_cell(col("source"), bits)
    ).groupBy("region")
    local_roots = edges_by_region.applyInArrow(
        _contract_edges, "node bigint, root bigint"
    )
    if bits >= AXIS_BITS:
        return local_roots.toDF("node", "component")

    roots = materialize(
        local_roots.withColumn(
            "component", F.min("root").over(Window.partitionBy("node"))
        )
    )
    # A node with different roots in two regions adds an edge between those roots.
    cross_region_edges = roots.where("root <> component").selectExpr(
        "component AS source", "root AS target"
    )
    merged = connected_components(cross_region_edges.distinct(), level + 1).toDF(
        "component", "merged"
    )
    # Deduplicate, since a node can also have the same root in two regions.
    unique_nodes = (
        roots.where("root = component").select("node", "component").distinct()
    )
    labels = unique_nodes.join(shuffled(merged), "component", "left")
    return labels.select("node", coalesce("merged", "component").alias("component"))
