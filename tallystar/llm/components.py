"""Distributed connected components, computed without collecting the edges on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallystar.functions.names import stack_rows
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes are excluded from the output. Alternates the large-star and small-star steps of Kiveris et al. (2014),
    so even long chains converge in few iterations. Each step is an aggregation and a lookup join, which avoids
    collecting adjacency lists, and is materialized before the next step starts.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = _stored(oriented)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _stored(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate and materialize edges directed from a larger ``node`` to a smaller ``root``."""
    return materialize(edges.filter(col("node") != col("root")).distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return _stored(joined.select("node", coalesce("smallest", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return _stored(
        joined.select(source_node.alias("node"), col("smallest").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select(
        stack_rows(["end", "outgoing"], [(col("node"), 1), (col("root"), 0)])
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("all")
    )
    return degrees.filter((col("outgoing") > 0) & (col("all") > 1)).count() == 0
