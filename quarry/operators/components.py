"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed, scratch_tables

# Components with more nodes than this have their size sent to all tasks instead of being shuffled.
LARGE_COMPONENT = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of ``edges`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its least
    neighbour, then its smaller ones. Each step keeps the components and at most the number of
    edges, and the number of steps grows with the logarithm of the number of nodes. An empty table
    gives an empty table.
    """
    spark, before = edges.sparkSession, None
    with scratch_tables(spark) as keep:
        edges = keep(
            edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        )
        while True:
            both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            edges = _to_least(both).where("a > b").distinct()
            edges = keep(_to_least(edges).where("a > b").distinct())
            # The edges are stars when no step changes them; a sum over hashes tells.
            now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if now == before:
                return checkpointed(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                    edges.select("b", "b").distinct()
                ))
            before = now


def _to_least(edges: DataFrame) -> DataFrame:
    """Links each neighbour of a node, and the node itself, to the least of them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    neighbours = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.union(least.select("a", "least"))


def component_sizes(components: DataFrame, large: int = LARGE_COMPONENT) -> DataFrame:
    """``components`` (node, component) with the number of nodes in each component, ``size``.

    One component often holds most nodes. The sizes of large ones, at most one for every ``large``
    nodes, are broadcast, so that their nodes stay where they are.
    """
    sizes = checkpointed(components.groupBy("component").agg(F.count("*").alias("size")))
    joined = components.join(F.broadcast(sizes.where(F.col("size") > large)), "component", "left")
    small = joined.where(F.col("size").isNull()).drop("size").join(sizes.where(F.col("size") <= large), "component")
    return joined.where(F.col("size").isNotNull()).unionByName(small)
