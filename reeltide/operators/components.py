"""Connected components for graphs of any size and diameter.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014. The iteration count is logarithmic in path length.
Neighbours are only ever aggregated to their minimum, so high-degree nodes cost no more than others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from reeltide.operators.joins import lookup_join
from reeltide.sources.scratch import RollingCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of non-null nodes. A self-loop only adds the node to the graph.
    """
    ordered = edges.select(greatest(*edges.columns), least(*edges.columns))
    unique_edges = materialize(ordered.toDF("node", "parent").distinct())
    parent_edges = unique_edges.filter(col("node") != col("parent"))
    checkpoint = RollingCheckpoint()
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint.store(_small_star(_large_star(parent_edges)))
    nodes = unique_edges.select(explode(array("node", "parent")).alias("node"))
    candidate_roots = parent_edges.unionByName(nodes.withColumn("parent", col("node")))
    return candidate_roots.groupBy("node").agg(F.min("parent").alias("root"))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and connect its other parents to that one."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return node_stats.filter((col("is_child") == 1) & (col("links") > 1)).isEmpty()
