"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.session import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its smallest neighbour.

    Only the minimum per node is aggregated, and stored, so that adaptive
    execution can split the join back to the neighbours: a node with a third of
    all edges gathers nowhere.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    linked = both.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge; a component is named by its smallest node.

    ``edges`` has two columns of one orderable type.  Rounds of large and small
    stars shrink every component to a star around its smallest node; their
    number grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20, 0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        edges = stored(_star(_star(edges, larger=True), larger=False))
