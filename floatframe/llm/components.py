"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from floatframe.operators.skew import LookupTable
from floatframe.workspace import materialize


def _min_neighbours(edges: DataFrame) -> LookupTable:
    """Return each node's minimum neighbour and degree. Partial aggregation and salted joins avoid skew from hubs."""
    node_stats = edges.groupBy("node").agg(
        F.min("other").alias("lowest"), count("*").alias("degree")
    )
    return LookupTable(node_stats, ["node"], counted_in="degree")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with ``component``, the smallest node id in its component.

    Nodes with no edge to another node are omitted.
    """
    endpoints = edge_list.toDF("a", "b")
    # Orient every edge from the larger node id to the smaller one.
    edges = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    while True:
        edges = materialize(edges.filter("node != other").distinct())
        reversed_edges = edges.select(
            col("other").alias("node"), col("node").alias("other")
        )
        nodes = _min_neighbours(edges.union(reversed_edges))
        if nodes.table.filter("lowest < node AND degree > 1").count() == 0:
            return nodes.table.select(
                "node", least("node", "lowest").alias("component")
            )
        large_star = (
            nodes.join(reversed_edges, row_id=["other"])
            .select("other", least("node", "lowest"))
            .toDF("node", "other")
        )
        small_star = _min_neighbours(large_star).join(large_star, row_id=["other"])
        edges = small_star.select(explode(array("node", "other")), "lowest").toDF(
            "node", "other"
        )
