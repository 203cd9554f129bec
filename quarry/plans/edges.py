"""Jobs over the raw edge-list lines: parsing, heaviest edges, degree differences and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import seeded_uniform
from quarry.operators.components import component_sizes, connected_components
from quarry.operators.graph import (
    degree_difference as diff_per_node, heaviest_out_edge as heaviest, max_node_id,
    out_degrees, pagerank, value_histogram,
)
from quarry.operators.relational import top_k
from quarry.session import checkpointed, output_dir
from quarry.sources.edges import classify_lines, non_negative, parse_edges, read_edge_list
from quarry.sources.sinks import write_delimited, write_table
from quarry.sources.tables import read_table


def edges_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges parsed from the ``edge_lines`` table."""
    return parse_edges(read_table(spark, tables_dir, "edge_lines"))


def edge_lines_parse(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse edge lines; malformed lines go to a quarantine table and the counts of edges,
    comments and malformed lines to a report table. Returns the typed edges."""
    out = out or output_dir(spark, "edge_lines_parse")
    classified = classify_lines(read_table(spark, tables_dir, "edge_lines"))
    write_table(classified, f"{out}/classified", partition_by=("kind",))
    lines = spark.read.schema(classified.schema).parquet(f"{out}/classified")
    write_table(lines.filter(F.col("kind") == "malformed").select("line"), f"{out}/quarantine")
    write_table(lines.groupBy("kind").agg(F.count("*").alias("lines")), f"{out}/line_counts")
    return lines.filter(F.col("kind") == "edge").select("src", "dst", "weight")


def heaviest_out_edge(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per source its heaviest edge (largest weight, then smallest target); written as TSV."""
    out = out or output_dir(spark, "heaviest_out_edge")
    result = heaviest(edges_of(spark, tables_dir))
    write_delimited(result, out, sep="\t", header=False)
    return spark.read.schema("src bigint, dst bigint, weight bigint").option("sep", "\t").csv(out)


def degree_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree minus in-degree of every node."""
    return diff_per_node(edges_of(spark, tables_dir))


def degree_difference_histogram(spark: SparkSession, tables_dir: str,
                                out: str | None = None) -> DataFrame:
    """Number of nodes per degree difference, ordered by difference; written as TSV."""
    out = out or output_dir(spark, "degree_difference_histogram")
    hist = checkpointed(value_histogram(degree_difference(spark, tables_dir), "diff", "nodes").orderBy("diff"))
    write_delimited(hist, out, sep="\t", header=False)
    return hist


def edge_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected component of every node, named by its least node, and its number of nodes."""
    edges = edges_of(spark, tables_dir).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    linked = connected_components(edges)
    alone = edges.where("a = b").select(F.col("a").alias("node")).distinct().join(linked, "node", "left_anti")
    return component_sizes(linked.union(alone.select("node", "node"))).select(
        "node", "component", F.col("size").alias("component_size")
    )


def rank_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges for rank scores: both ids zero or more."""
    return non_negative(edges_of(spark, tables_dir)).select("src", "dst")


def out_degree_max_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree of every source and the largest node id (the same on every row)."""
    edges = rank_edges(spark, tables_dir)
    top = max_node_id(edges).first()[0]
    return out_degrees(edges).select(
        "src", "out_degree", F.lit(top).cast("bigint").alias("max_node_id")
    )


def node_count(edges: DataFrame) -> int:
    """N = 1 + the largest id at either end (0 for no edges)."""
    top = max_node_id(edges).first()[0]
    return 0 if top is None else int(top) + 1


def teleport_weights_for(nodes: DataFrame, seed: int = 100) -> DataFrame:
    """Seeded weight per id in ``nodes (node)``: a hash of seed and id, normalised to sum to one."""
    nodes = nodes.select("node", seeded_uniform(seed, F.col("node")).alias("h"))
    total = nodes.agg(F.sum("h")).first()[0]
    return nodes.select("node", (F.col("h") / F.lit(total)).alias("weight"))


def numbered_nodes(spark: SparkSession, num_nodes: int) -> DataFrame:
    """The ids 0 .. ``num_nodes`` - 1."""
    return spark.range(num_nodes).withColumnRenamed("id", "node")


def teleport_weights(spark: SparkSession, tables_dir: str, seed: int = 100) -> DataFrame:
    """Seeded teleport weights for every node id of the edge list."""
    nodes = numbered_nodes(spark, node_count(rank_edges(spark, tables_dir)))
    return teleport_weights_for(nodes, seed)


def rank_scores(
    spark: SparkSession, edges: DataFrame, variant: str = "simplified", rounds: int = 10,
    damping: float = 0.85, seed: int = 100, dense_ids: bool = True,
) -> DataFrame:
    """Scores after ``rounds`` rounds; ``variant`` is 'simplified' (uniform teleport) or
    'personalized' (seeded teleport weights).

    The nodes are all numbers from 0 to the largest id. With ``dense_ids=False`` they are the ids
    that occur in an edge, which may then be large numbers or texts.
    """
    edges = edges.select("src", "dst").persist()
    if dense_ids:
        n = node_count(edges)
        nodes = numbered_nodes(spark, n)
    else:
        nodes = checkpointed(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
        n = nodes.count()
    teleport = None
    if variant == "personalized":
        teleport = teleport_weights_for(nodes, seed)
    elif variant != "simplified":
        raise ValueError(f"unknown variant {variant!r}")
    scores = pagerank(spark, edges, n, damping, rounds, teleport, nodes=nodes)
    edges.unpersist()
    return scores


def pagerank_scores(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Rank score of every node id after ten rounds."""
    return rank_scores(spark, rank_edges(spark, tables_dir), rounds=rounds)


def top_scores(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores, ties to the lower id."""
    ranked = top_k(scores, [F.desc("score"), F.asc("node")], k)
    return ranked.select(F.col("rank").cast("int"), F.col("node").alias("node_id"), "score")


def pagerank_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-ranked nodes after ten rounds."""
    return top_scores(pagerank_scores(spark, tables_dir, 10))


def pagerank_top10_25_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-ranked nodes after twenty-five rounds."""
    return top_scores(pagerank_scores(spark, tables_dir, 25))


def personalized_pagerank_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-ranked nodes after ten rounds with seeded teleport weights."""
    scores = rank_scores(spark, rank_edges(spark, tables_dir), variant="personalized")
    return top_scores(scores)


def run_rank_job(
    spark: SparkSession, variant: str, input_path: str, rounds: int, damping: float,
    output: str, k: int = 10, seed: int = 100,
) -> DataFrame:
    """Entry point of the rank job: read edge lines from ``input_path`` (Parquet with a
    ``line`` column, or text), rank, and write ``node_id`` and ``score`` of the top ``k`` as
    tab-separated text with a header to ``output``."""
    if input_path.endswith(".parquet"):
        lines = spark.read.schema("line string").parquet(input_path)
    else:
        lines = read_edge_list(spark, input_path)
    edges = non_negative(parse_edges(lines)).select("src", "dst")
    top = top_scores(rank_scores(spark, edges, variant, rounds, damping, seed), k)
    write_delimited(top.orderBy("rank").select("node_id", "score"), output, header=True,
                    single_file=True)
    return top


def main(argv: list[str] | None = None) -> None:
    import argparse

    from pyspark.sql import SparkSession as _Session

    parser = argparse.ArgumentParser(description="Rank scores of an edge list")
    parser.add_argument("variant", choices=["simplified", "personalized"])
    parser.add_argument("input")
    parser.add_argument("rounds", type=int)
    parser.add_argument("damping", type=float)
    parser.add_argument("output")
    parser.add_argument("--top", type=int, default=10)
    parser.add_argument("--seed", type=int, default=100)
    args = parser.parse_args(argv)
    spark = _Session.builder.appName("rank-scores").getOrCreate()
    run_rank_job(spark, args.variant, args.input, args.rounds, args.damping, args.output,
                 args.top, args.seed)


if __name__ == "__main__":
    main()


# Reference SQL (DuckDB dialect) over views named after the tables.

EDGES_CTE_SQL = """
parsed AS (
  SELECT string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS f,
         regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t
  FROM edge_lines),
edges AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst,
         CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
              THEN TRY_CAST(f[3] AS BIGINT) END AS weight
  FROM parsed WHERE NOT starts_with(t, '%')),
good AS (SELECT * FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL)
"""

EDGE_LINES_PARSE_SQL = "WITH " + EDGES_CTE_SQL + "SELECT src, dst, weight FROM good"

HEAVIEST_OUT_EDGE_SQL = "WITH " + EDGES_CTE_SQL + """,
best AS (SELECT src, max(weight) AS weight FROM good WHERE weight IS NOT NULL GROUP BY src)
SELECT b.src, min(g.dst) AS dst, b.weight
FROM best b JOIN good g ON g.src = b.src AND g.weight = b.weight
WHERE b.weight > 0 GROUP BY b.src, b.weight
"""

DEGREE_DIFFERENCE_SQL = "WITH " + EDGES_CTE_SQL + """
SELECT node, CAST(sum(d) AS BIGINT) AS diff FROM (
  SELECT src AS node, 1 AS d FROM good UNION ALL SELECT dst, -1 FROM good) GROUP BY node
"""

DEGREE_DIFFERENCE_HISTOGRAM_SQL = "WITH " + EDGES_CTE_SQL + """,
d AS (SELECT node, CAST(sum(d) AS BIGINT) AS diff FROM (
  SELECT src AS node, 1 AS d FROM good UNION ALL SELECT dst, -1 FROM good) GROUP BY node)
SELECT diff, count(*) AS nodes FROM d GROUP BY diff ORDER BY diff
"""

OUT_DEGREE_MAX_ID_SQL = "WITH " + EDGES_CTE_SQL + """,
r AS (SELECT * FROM good WHERE src >= 0 AND dst >= 0)
SELECT src, count(*) AS out_degree, (SELECT max(greatest(src, dst)) FROM r) AS max_node_id
FROM r GROUP BY src
"""

TELEPORT_WEIGHTS_SQL = "WITH " + EDGES_CTE_SQL + """,
r AS (SELECT * FROM good WHERE src >= 0 AND dst >= 0),
n AS (SELECT range AS node,
             CAST(('0x' || substr(md5('100:' || range), 1, 8)) AS BIGINT) / 4294967296.0 AS h
      FROM range((SELECT max(greatest(src, dst)) + 1 FROM r)))
SELECT node, h / sum(h) OVER () AS weight FROM n
"""


def rank_scores_sql(rounds: int, personalized: bool = False, damping: float = 0.85) -> str:
    """Reference SQL of the rank scores, the rounds unrolled into one CTE each."""
    parts = ["WITH " + EDGES_CTE_SQL + """,
r AS (SELECT src, dst FROM good WHERE src >= 0 AND dst >= 0),
nn AS (SELECT max(greatest(src, dst)) + 1 AS n FROM r),
nodes AS (SELECT range AS node FROM range((SELECT n FROM nn))),
outd AS (SELECT src, count(*) AS o FROM r GROUP BY src),
links AS (SELECT r.src, r.dst, 1.0 / o.o AS share FROM r JOIN outd o ON r.src = o.src),"""]
    if personalized:
        parts.append("""
hh AS (SELECT node, CAST(('0x' || substr(md5('100:' || node), 1, 8)) AS BIGINT) / 4294967296.0
              AS h FROM nodes),
w AS (SELECT node, h / sum(h) OVER () AS w FROM hh),""")
    else:
        parts.append("\nw AS (SELECT node, 1.0 / (SELECT n FROM nn) AS w FROM nodes),")
    parts.append("\ns0 AS (SELECT node, 1.0 / (SELECT n FROM nn) AS score FROM nodes)")
    for i in range(1, rounds + 1):
        parts.append(f""",
s{i} AS (SELECT w.node, {1 - damping} * w.w + {damping} * coalesce(c.inflow, 0) AS score
       FROM w LEFT JOIN (SELECT l.dst, sum(s.score * l.share) AS inflow
                         FROM links l JOIN s{i - 1} s ON s.node = l.src GROUP BY l.dst) c
       ON c.dst = w.node)""")
    parts.append(f"\nSELECT node, CAST(score AS DOUBLE) AS score FROM s{rounds}")
    return "".join(parts)


def top_scores_sql(rounds: int, personalized: bool = False) -> str:
    """Reference SQL of the ten best-ranked nodes."""
    return (
        "SELECT CAST(row_number() OVER (ORDER BY score DESC, node) AS INTEGER) AS rank, "
        f"node AS node_id, score FROM ({rank_scores_sql(rounds, personalized)}) "
        "ORDER BY score DESC, node LIMIT 10"
    )


PAGERANK_SCORES_SQL = rank_scores_sql(10)
PAGERANK_TOP10_SQL = top_scores_sql(10)
PAGERANK_TOP10_25_ROUNDS_SQL = top_scores_sql(25)
PERSONALIZED_PAGERANK_TOP10_SQL = top_scores_sql(10, personalized=True)
