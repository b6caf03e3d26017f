"""Connected components using only DataFrame operations.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes converges in about
log n iterations.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from kerbwatch.llm.corpus import materialize_narrow
from kerbwatch.operators.joins import left_join_skewed
from kerbwatch.session import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for a two-column undirected edge list.

    A component's id is its minimum node, which is itself omitted from the output. Self-loops and edges
    with a null endpoint are ignored, and duplicate edges are allowed.
    """
    endpoints = greatest(*edge_list.columns).alias("node"), least(
        *edge_list.columns
    ).alias("parent")
    edges = materialize(edge_list.select(*endpoints).where("node <> parent"))
    materialize_edges = partial(materialize_narrow, most_rows=edges.count())
    edges = materialize_edges(edges)
    while True:
        # Large-star step: repoint each edge to its parent's minimum parent.
        with_grandparents = left_join_skewed(
            edges,
            materialize_edges(_get_min_parents(edges)).withColumnRenamed(
                "node", "parent"
            ),
            ["parent"],
        )
        edges = materialize_edges(
            with_grandparents.selectExpr(
                "node",
                "coalesce(least, parent) AS parent",
                "least IS NOT NULL AS moved",
            )
        )
        min_parents = materialize_edges(_get_min_parents(edges))
        joined_df = left_join_skewed(edges, min_parents, ["node"])
        if joined_df.where("moved OR parent <> least").isEmpty():
            return min_parents.withColumnRenamed("least", "component")
        # Small-star step: point each node and its other parents to its minimum parent.
        edges = materialize_edges(
            joined_df.selectExpr(
                "if(parent = least, node, parent) AS node", "least AS parent"
            ).distinct()
        )
