"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step adds edges, and
a chain of n nodes converges in about log n iterations. Neighbourhoods are aggregated to their
minimum rather than collected, so nodes of any degree are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup
from wardlake.sources import materialize, release


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_ids = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        lookup(edges, min_ids, "low", "left")
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, _get_min_neighbours(edges), "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        nodes.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the lowest id in its ``component``, given a two-column edge list.

    Component roots and isolated nodes are omitted, since their component id is their own id.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        small_star_edges = materialize(_small_star(edges))
        edges = materialize(_large_star(small_star_edges))
        release(previous_edges, small_star_edges)
    return edges.toDF("node", "component")


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the lowest id in each node's connected component, which may be its own id."""
    components = connected_components(edges).toDF(node_col, output_col)
    return nodes.join(components, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
