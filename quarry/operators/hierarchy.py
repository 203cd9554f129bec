"""Reports over a parent-child hierarchy (themes) and the items attached to its nodes (sets)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import percent
from quarry.session import checkpointed


def root_nodes(tree: DataFrame, parent: str = "parent_id") -> DataFrame:
    """Rows whose parent is NULL or the empty string (text of spaces is not a root)."""
    p = F.col(parent).cast("string")
    return tree.filter(p.isNull() | (p == F.lit("")))


def children_of(tree: DataFrame, parent_id: int, parent: str = "parent_id") -> DataFrame:
    """Direct children of one node: rows whose parent, read as an integer, equals ``parent_id``."""
    return tree.filter(F.col(parent).try_cast("int") == F.lit(parent_id))


def items_per_node(items: DataFrame, node_key: str = "theme_id") -> DataFrame:
    """Number of items attached directly to each node id (``node``, ``num_items``).

    Aggregating the items before any join keeps the join input at one row per node, and the
    partial aggregation absorbs a node that holds a large share of all items.
    """
    return (
        items.filter(F.col(node_key).isNotNull())
        .groupBy(F.col(node_key).alias("node"))
        .agg(F.count("*").alias("num_items"))
    )


def attach_counts(nodes: DataFrame, counts: DataFrame, id_col: str = "id") -> DataFrame:
    """Inner join of nodes with their item counts; nodes without items vanish."""
    return nodes.join(counts, nodes[id_col] == counts["node"], "inner").drop("node")


def share_of_total(counts: DataFrame, value: str, out: str = "percentage") -> DataFrame:
    """Each row's ``value`` as a percentage of the sum over all rows, rounded to 2 places.

    ``counts`` is an aggregate (one row per group), so the total is a window over few rows.
    """
    total = F.sum(value).over(Window.partitionBy())
    return counts.withColumn(out, percent(F.col(value), total))


def roots_of_all(tree: DataFrame, id_col: str = "id", parent: str = "parent_id") -> DataFrame:
    """The root above each node (``node``, ``root``), over any number of levels; ids are unique.

    Every step doubles the number of levels that a node has climbed, so a chain of a thousand
    levels takes ten steps. Only nodes still on their way are joined. Nodes whose chain meets an id
    that is missing or no integer never get to a root, nor do those above which it runs in a
    circle; they have no row.
    """
    roots = root_nodes(tree, parent).select(F.col(id_col).alias("node"), F.col(id_col).alias("root"))
    climbing = tree.select(F.col(id_col).alias("node"), F.col(parent).try_cast("int").alias("above")).join(
        roots, "node", "left_anti"
    )
    # A chain without a circle has fewer links than there are nodes.
    steps, found = climbing.count().bit_length(), checkpointed(roots)
    climbing = checkpointed(climbing.where(F.col("above").isNotNull()))
    for _ in range(steps):
        arrived = climbing.join(found.select(F.col("node").alias("above"), "root"), "above").select("node", "root")
        higher = climbing.select(F.col("node").alias("above"), F.col("above").alias("next"))
        climbing = checkpointed(
            climbing.join(higher, "above").select("node", F.col("next").alias("above"))
        )
        found = checkpointed(found.union(arrived))
        if climbing.isEmpty():
            break
    return found
