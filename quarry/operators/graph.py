"""Graph analytics on edge DataFrames (``src``, ``dst`` columns): degrees, heaviest edges,
degree differences, rank scores and breadth-first distance statistics."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import BROADCAST_ROW_LIMIT
from quarry.session import checkpointed, discard, output_dir
from quarry.sources.sinks import bucketed_table

# A source with more links than this has them spread over all tasks when ranks are computed.
BUSY_LINKS = 1_000_000
# When triangles are counted, the links between so many of the busiest nodes are sent to all tasks.
HUBS = 1000


def drop_self_loops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges with two non-NULL, different endpoints."""
    return edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))


def endpoint_counts(edges: DataFrame, src: str = "src", dst: str = "dst",
                    distinct_ends: bool = False) -> DataFrame:
    """Edges touching each node (``node``, ``degree``), both directions counted.

    With ``distinct_ends`` a self-loop counts once for its node. One scan, one shuffle: each edge
    is expanded to its endpoints and counted with map-side partial aggregation, so a hub that
    touches a large share of all edges is summed inside every task before the shuffle.
    """
    ends = F.array(F.col(src), F.col(dst))
    if distinct_ends:
        ends = F.array_distinct(ends)
    return edges.select(F.explode(ends).alias("node")).groupBy("node").agg(
        F.count("*").alias("degree")
    )


def degree_difference(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Out-degree minus in-degree of every node (``node``, ``diff``); a self-loop nets 0."""
    signed = F.array(
        F.struct(F.col(src).alias("node"), F.lit(1).alias("d")),
        F.struct(F.col(dst).alias("node"), F.lit(-1).alias("d")),
    )
    return (
        edges.select(F.inline(signed))
        .groupBy("node")
        .agg(F.sum("d").cast("bigint").alias("diff"))
    )


def value_histogram(df: DataFrame, value: str, out: str) -> DataFrame:
    """Number of rows per distinct ``value``."""
    return df.groupBy(value).agg(F.count("*").alias(out))


def heaviest_out_edge(edges: DataFrame) -> DataFrame:
    """Per source, its heaviest edge: the largest weight and the smallest target having it.

    Edges without a weight are ignored and a source whose largest weight is not positive is
    omitted. ``row_number() == 1`` lets Spark keep one row per source inside each task before
    the shuffle, as a combiner would.
    """
    w = Window.partitionBy("src").orderBy(F.desc("weight"), F.asc("dst"))
    best = (
        edges.filter(F.col("weight").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
    )
    return best.filter(F.col("weight") > 0).select("src", "dst", "weight")


def out_degrees(edges: DataFrame) -> DataFrame:
    """Out-degree per source (``src``, ``out_degree``); parallel edges and self-loops count."""
    return edges.groupBy("src").agg(F.count("*").alias("out_degree"))


def max_node_id(edges: DataFrame) -> DataFrame:
    """One row: the largest id at either end of any edge (``max_node_id``)."""
    return edges.agg(F.max(F.greatest("src", "dst")).alias("max_node_id"))


def undirected_simple(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered pairs ``(u, v)`` with ``u < v``: the simple undirected graph."""
    u, v = F.least(F.col(src), F.col(dst)), F.greatest(F.col(src), F.col(dst))
    return (
        edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(u.alias("u"), v.alias("v"))
        .distinct()
    )


def average_degree(simple: DataFrame) -> DataFrame:
    """One row: nodes V, edges E and 2E / V of a simple undirected graph ``(u, v)``."""
    ends = simple.select(F.explode(F.array("u", "v")).alias("n"), F.col("u") < F.col("v"))
    counts = ends.agg(
        F.count_distinct("n").alias("nodes"),
        (F.count("*") / 2).cast("bigint").alias("edges"),
    )
    return counts.select(
        F.col("nodes").cast("bigint"),
        F.col("edges").cast("bigint"),
        F.try_divide(2.0 * F.col("edges"), F.col("nodes")).alias("average_degree"),
    )


def triangles(simple: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Neighbours and triangles of every node of a simple undirected graph (``u``, ``v``).

    Every edge points from the node with fewer neighbours to the one with more, so that even a hub
    linked with everyone has at most sqrt(2 E) edges that leave it. The nodes that the edges of both ends
    lead to close a triangle, and each triangle is found at one edge only.

    Edges of the ``hubs`` nodes with most neighbours lead only to each other, so these few are broadcast.
    Edges to a hub, which are most of all in many graphs, then need not be brought together with its own.
    """
    degrees = checkpointed(endpoint_counts(simple, "u", "v"))
    ranked = simple.join(degrees.toDF("u", "du"), "u").join(degrees.toDF("v", "dv"), "v")
    upwards = F.struct("du", "u") < F.struct("dv", "v")
    directed = checkpointed(ranked.select(
        F.when(upwards, F.col("u")).otherwise(F.col("v")).alias("low"),
        F.when(upwards, F.col("v")).otherwise(F.col("u")).alias("high"),
    ))
    top = F.broadcast(checkpointed(degrees.orderBy(F.desc("degree"), F.desc("node")).limit(hubs).select("node")))
    # A fixed number of partitions, as even few lists take long to compare. The joins drop NULL nodes; when
    # all uses of the lists do so, Spark shuffles them once.
    parts = int(simple.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = directed.filter(F.col("low").isNotNull()).repartition(parts, "low")
    leaving = known.groupBy("low").agg(F.collect_list("high").alias("to"))
    from_hubs = directed.join(top.toDF("low"), "low", "left_semi").groupBy("low").agg(F.collect_list("high"))
    to_hubs = leaving.select("low", F.explode("to").alias("high"), F.col("to").alias("from_low")).join(
        F.broadcast(from_hubs.toDF("high", "from_high")), "high"
    )
    others = directed.join(top.toDF("high"), "high", "left_anti").join(
        leaving.toDF("high", "from_high"), "high"
    ).join(leaving.toDF("low", "from_low"), "low")
    closed = to_hubs.unionByName(others).select(
        "low", "high", F.array_intersect("from_low", "from_high").alias("third")
    )
    corners = F.concat(
        F.array(*[F.struct(F.col(c).alias("node"), F.size("third").cast("bigint").alias("n")) for c in ("low", "high")]),
        F.transform("third", lambda node: F.struct(node.alias("node"), F.lit(1).cast("bigint").alias("n"))),
    )
    counts = closed.select(F.inline(corners)).groupBy("node").agg(F.sum("n").alias("triangles"))
    return degrees.join(counts, "node", "left").select(
        "node", F.col("degree").alias("neighbours"), F.coalesce("triangles", F.lit(0)).alias("triangles")
    )


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    num_nodes: int,
    damping: float = 0.85,
    rounds: int = 10,
    teleport: DataFrame | None = None,
    checkpoint_every: int = 3,
    nodes: DataFrame | None = None,
    busy_links: int = BUSY_LINKS,
) -> DataFrame:
    """Rank scores after ``rounds`` rounds (``node``, ``score``) of the nodes ``0 .. num_nodes-1``,
    or of the ``num_nodes`` distinct ids, numbers or texts, in ``nodes (node)``.

    s starts at 1/N; each round s'(v) = (1 - d) w(v) + d * sum over edges u->v of s(u)/out(u),
    with w(v) = 1/N unless a ``teleport`` frame ``(node, weight)`` is given. Score held by nodes
    without out-edges is not redistributed. Parallel edges are first collapsed into a
    multiplicity, then the edge table is hash-partitioned by source once and checkpointed; each
    round joins it with the scores without moving it and shuffles only the per-target partial
    sums. The links of sources with over ``busy_links`` of them are dealt out evenly instead, and
    the scores of these few sources, at most one per ``busy_links`` edges, are broadcast to them.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted = edges.groupBy("src", "dst").agg(F.count("*").cast("double").alias("mult"))
    out = weighted.groupBy("src").agg(F.sum("mult").alias("out_deg"))
    # Written once, bucketed by source, to the shared folder: every round joins it with the
    # scores in place (only the scores move), and it outlives lost executors.
    shares = weighted.join(out, "src").select(
        "src", "dst", (F.col("mult") / F.col("out_deg")).alias("share")
    )
    busy = checkpointed(edges.groupBy("src").count().filter(F.col("count") > busy_links).select("src"))
    spread = None
    if not busy.isEmpty():
        spread = checkpointed(
            shares.join(F.broadcast(busy), "src", "left_semi").repartition(parts, "src", "dst")
        )
        shares = shares.join(F.broadcast(busy), "src", "left_anti")
    path, table = output_dir(spark, "links"), f"quarry_links_{uuid.uuid4().hex}"
    links = bucketed_table(shares, path, "src", parts, table)
    if nodes is None:
        nodes = spark.range(num_nodes).withColumnRenamed("id", "node")
    start = 1.0 / max(1, num_nodes)
    if teleport is None:
        base = nodes.select("node", F.lit((1.0 - damping) * start).alias("base"))
    else:
        base = teleport.select("node", (F.lit(1.0 - damping) * F.col("weight")).alias("base"))
    base = base.repartition(parts, "node").persist(StorageLevel.MEMORY_AND_DISK)
    scores = base.select("node", F.lit(start).alias("score"))
    held: list[DataFrame] = []
    for i in range(rounds):
        sent = links.join(scores, links["src"] == scores["node"]).select("dst", "score", "share")
        if spread is not None:
            heads = scores.join(F.broadcast(busy), scores["node"] == busy["src"], "left_semi")
            sent = sent.unionByName(
                spread.join(F.broadcast(heads), spread["src"] == heads["node"]).select("dst", "score", "share")
            )
        flow = sent.groupBy("dst").agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        nxt = base.join(flow, base["node"] == flow["dst"], "left").select(
            "node",
            (F.col("base") + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"),
        )
        if (i + 1) % checkpoint_every == 0 or i + 1 == rounds:
            scores = checkpointed(nxt)
            for old in held:
                old.unpersist()
            held = []
        else:
            scores = nxt.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(scores)
    base.unpersist()
    if rounds:  # the scores are checkpointed and no longer need the links
        spark.sql(f"DROP TABLE {table}")
        discard(spark, path)
    return scores


def bfs_distance_stats(
    spark: SparkSession, simple: DataFrame, sources: DataFrame | None = None,
) -> DataFrame:
    """Shortest-path statistics of an undirected simple graph ``(u, v)`` by multi-source BFS.

    From every source (all nodes unless ``sources (node)`` is given) the frontier is expanded
    one hop per round. On an undirected graph a node first reached at distance d + 1 cannot lie
    at distance d - 1 or d, so each round only needs the last two frontiers, not every visited
    pair. The adjacency is broadcast when its checked row count allows; each round then costs
    one shuffle, the de-duplication of (source, node) pairs of the new frontier against the two
    previous ones, and per-round counts are the only values that reach the driver.

    Returns one row: ``sources``, ``pairs`` (ordered pairs u != v joined by a path),
    ``sum_dist`` and ``max_dist`` (0 when no pair is connected).
    """
    adj = simple.select(F.col("u").alias("node"), F.col("v").alias("nbr")).unionByName(
        simple.select(F.col("v").alias("node"), F.col("u").alias("nbr"))
    )
    adj = checkpointed(adj)
    n_adj = adj.count()
    adj_side = F.broadcast(adj) if n_adj <= BROADCAST_ROW_LIMIT else adj
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if sources is None:
        sources = adj.select(F.col("node").alias("src")).distinct()
    else:
        sources = sources.select(F.col("node").alias("src"))
    sources = sources.join(adj.select(F.col("node").alias("src")).distinct(), "src", "left_semi")
    prev = None
    frontier = checkpointed(
        sources.select("src", F.col("src").alias("node")).repartition(parts, "src")
    )
    n_sources = frontier.count()
    pairs, sum_dist, max_dist, dist = 0, 0, 0, 0
    while True:
        dist += 1
        reached = frontier.join(adj_side, "node").select("src", F.col("nbr").alias("node"))
        tagged = reached.select("src", "node", F.lit(0).alias("_old"))
        tagged = tagged.unionByName(frontier.select("src", "node", F.lit(1).alias("_old")))
        if prev is not None:
            tagged = tagged.unionByName(prev.select("src", "node", F.lit(1).alias("_old")))
        nxt = (
            tagged.groupBy("src", "node")
            .agg(F.max("_old").alias("_old"))
            .filter(F.col("_old") == 0)
            .select("src", "node")
        )
        nxt = checkpointed(nxt)
        n = nxt.count()
        if n == 0:
            break
        pairs += n
        sum_dist += n * dist
        max_dist = dist
        prev, frontier = frontier, nxt
    return spark.createDataFrame(
        [(n_sources, pairs, sum_dist, max_dist)],
        "sources bigint, pairs bigint, sum_dist bigint, max_dist int",
    )
