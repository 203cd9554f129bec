"""Set inventories: flattening saved responses, latest fetch per set, and the set-part graph.

Each ``set_inventories`` row is one fetched response with a nested ``results`` array of
inventory lines. Responses are refetched, so a set may have several; the newest one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import hex_byte, seeded_uniform
from quarry.operators.graph import average_degree, bfs_distance_stats, undirected_simple
from quarry.operators.relational import latest_per_key, top_n_per_group
from quarry.operators.text import indexed_prefix, token_index, write_term_index
from quarry.plans.catalog import PART_TOKEN_INDEX_SQL, largest_set_page
from quarry.session import checkpointed, output_dir
from quarry.sources.keyed import merge_keyed, read_keyed
from quarry.sources.sinks import export_graph, write_table
from quarry.sources.tables import read_table

LINE_COLUMNS = ["set_num", "fetched_at", "line_no", "quantity", "part_num", "part_name", "rgb"]
SLOTS = 1_000_000  # a bound on what is broadcast to find repeated responses, however many there are


def flatten_lines(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per inventory line of each response, with its 0-based position ``line_no``.

    With ``keep_empty`` an empty or NULL response still gives one row, with a NULL
    ``line_no``, so that it can win as a set's newest fetch.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    lines = responses.select("set_num", "fetched_at", explode("results").alias("line_no", "line"))
    return lines.select(
        "set_num",
        "fetched_at",
        F.col("line_no").cast("int"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.part.part_num").alias("part_num"),
        F.col("line.part.name").alias("part_name"),
        F.col("line.color.rgb").alias("rgb"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines of exact repeated responses once: rows equal in (set_num, fetched_at) are copies."""
    return lines.dropDuplicates(["set_num", "fetched_at", "line_no"])


def inventory_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every distinct response, read with the declared nested schema.

    Responses are flattened inside the scan tasks. Most occur once, and their lines stay there; lines are
    shuffled only if their response shares its slot, one of ``SLOTS`` hash values, with a repeated one.
    """
    key = ["set_num", "fetched_at"]
    slot = F.pmod(F.xxhash64(*key), F.lit(SLOTS)).alias("slot")
    responses = read_table(spark, tables_dir, "set_inventories")
    repeated = F.broadcast(responses.groupBy(*key).count().filter("count > 1").select(slot).distinct())
    placed = responses.select("*", slot)
    once, again = (placed.join(repeated, "slot", how) for how in ("left_anti", "left_semi"))
    return flatten_lines(once).unionByName(distinct_lines(flatten_lines(again)))


def latest_lines(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Lines of each set's newest response. One that is empty gives none, or with ``keep_empty`` one
    row without a ``line_no``.

    Flat lines plus one marker row per empty response are partitioned once by set; the newest
    fetch time, the removal of repeated responses and any later per-set ranking all reuse that
    partitioning.
    """
    lines = flatten_lines(responses, keep_empty=True)
    newest = F.max("fetched_at").over(Window.partitionBy("set_num"))
    kept = lines.withColumn("_newest", newest).filter(
        (F.col("fetched_at") == F.col("_newest")) & (F.col("line_no").isNotNull() | F.lit(keep_empty))
    ).drop("_newest")
    return distinct_lines(kept)


def latest_responses_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the newest response of every set."""
    return latest_lines(read_table(spark, tables_dir, "set_inventories"))


def latest_set_inventory(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the newest response of each set into an inventory table keyed by set, then
    return its lines. A response never replaces a newer one, so re-running or merging old
    fetches leaves the table unchanged."""
    table = table or output_dir(spark, "latest_set_inventory")
    responses = read_table(spark, tables_dir, "set_inventories")
    merge_keyed(responses, table, ["set_num"], "fetched_at")
    return flatten_lines(read_keyed(spark, table))


def kept_lines(latest: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-quantity usable lines of each set, from its newest response's lines.

    Lines without part number or colour are skipped; ties go to the lower part number, then the
    upper-cased colour, then the earlier line. ``rgb`` comes back upper-cased.
    """
    lines = latest.filter(
        F.col("part_num").isNotNull() & F.col("rgb").isNotNull()
    ).withColumn("rgb", F.upper("rgb"))
    order = [F.desc("quantity"), F.asc("part_num"), F.asc_nulls_last("rgb"), F.asc("line_no")]
    ranked = top_n_per_group(lines, ["set_num"], order, n)
    return ranked.select("set_num", F.col("rank").cast("int"), "part_num", "part_name", "rgb",
                         "quantity")


def top_parts_per_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest-quantity lines of each set's newest response."""
    return kept_lines(latest_responses_lines(spark, tables_dir)).select(
        "set_num", "rank", "part_num", "rgb", "quantity"
    )


def _chosen_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The largest sets (one page, so a bounded broadcast) and the kept lines of each."""
    chosen = largest_set_page(read_table(spark, tables_dir, "brick_sets")).select(
        F.col("rank").alias("set_rank"), "set_num", F.col("name").alias("set_name")
    )
    responses = read_table(spark, tables_dir, "set_inventories").join(
        F.broadcast(chosen.select("set_num")), "set_num", "left_semi"
    )
    latest = latest_lines(responses)
    lines = kept_lines(latest).join(F.broadcast(chosen), "set_num")
    return chosen, lines.withColumn(
        "target", F.concat(F.col("part_num"), F.lit("_"), F.col("rgb"))
    )


def brick_graph_vertices(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Set nodes (black) and part nodes (coloured by rgb) of the largest sets' graph."""
    out = out or output_dir(spark, "brick_graph")
    chosen, lines = _chosen_lines(spark, tables_dir)
    set_nodes = chosen.select(
        F.col("set_num").alias("id"), F.col("set_name").alias("label"), F.lit("set").alias("type"),
        F.lit(0).alias("r"), F.lit(0).alias("g"), F.lit(0).alias("b"), F.lit(0).alias("_first"),
    )
    first = lines.groupBy("target").agg(
        F.min_by("part_name", F.struct("set_rank", "rank")).alias("label"),
        F.first("rgb").alias("rgb"),
    )
    part_nodes = first.select(
        F.col("target").alias("id"), "label", F.lit("part").alias("type"),
        hex_byte(F.col("rgb"), 1).alias("r"), hex_byte(F.col("rgb"), 3).alias("g"),
        hex_byte(F.col("rgb"), 5).alias("b"), F.lit(1).alias("_first"),
    )
    nodes = latest_per_key(set_nodes.unionByName(part_nodes), ["id"], [F.col("_first")]).drop("_first")
    write_table(nodes, f"{out}/vertices")
    return spark.read.parquet(f"{out}/vertices")


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted edges from each large set to its twenty most plentiful parts."""
    _, lines = _chosen_lines(spark, tables_dir)
    return lines.select(
        F.col("set_num").alias("source"), "target", F.col("quantity").alias("weight"),
        F.col("rank").alias("line_rank"),
    )


def brick_graph_edges(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the edges, and the vertices beside them as one graph; return the edges."""
    out = out or output_dir(spark, "brick_graph")
    write_table(graph_edges(spark, tables_dir), f"{out}/edges")
    brick_graph_vertices(spark, tables_dir, out)
    edges = spark.read.parquet(f"{out}/edges")
    export_graph(spark.read.parquet(f"{out}/vertices"), edges, f"{out}/graph_csv", fmt="csv")
    return edges


def simple_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The undirected simple graph of the set-part edges."""
    return undirected_simple(graph_edges(spark, tables_dir), "source", "target")


def brick_graph_average_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes, edges and 2E / V of the undirected set-part graph."""
    return average_degree(simple_graph(spark, tables_dir))


def _distance_stats(spark: SparkSession, tables_dir: str, most_sources: int | None = None) -> DataFrame:
    simple = simple_graph(spark, tables_dir).persist()
    sources = None
    if most_sources is not None:
        nodes = simple.select(F.explode(F.array("u", "v")).alias("node")).distinct()
        sources = nodes.orderBy(seeded_uniform(0, F.col("node")), "node").limit(most_sources)
    stats = bfs_distance_stats(spark, simple, sources)
    simple.unpersist()
    return stats


def brick_graph_diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest shortest path (hops) between connected nodes; 0 when none are connected."""
    return _distance_stats(spark, tables_dir).select(F.col("max_dist").cast("int").alias("diameter"))


def brick_graph_average_path_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered connected pairs and their mean shortest-path length."""
    return _distance_stats(spark, tables_dir).select(
        "pairs", F.try_divide(F.col("sum_dist").cast("double"), F.col("pairs")).alias("average_path_length")
    )


def brick_graph_sampled_distances(spark: SparkSession, tables_dir: str,
                                  most_sources: int = 200) -> DataFrame:
    """Distance statistics from a hashed sample of ``most_sources`` nodes, for graphs too large for
    all pairs: the largest distance seen is a lower bound of the diameter and the mean over the
    sampled sources estimates the mean path length."""
    stats = _distance_stats(spark, tables_dir, most_sources)
    return stats.select(
        F.col("sources").alias("sampled_sources"),
        "pairs",
        F.col("max_dist").cast("int").alias("diameter_lower_bound"),
        F.try_divide(F.col("sum_dist").cast("double"), F.col("pairs")).alias("mean_path_length_estimate"),
    )


def set_inventory_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set of the catalogue or the inventories, its part count on both sides and how they agree.

    Lines are summed per set and part before the parts are looked up, so a part that most sets
    have is joined once per set at most.
    """
    lines = latest_lines(read_table(spark, tables_dir, "set_inventories"), keep_empty=True)
    known = read_table(spark, tables_dir, "brick_parts").select("part_num").distinct().withColumn("known", F.lit(True))
    fetched = lines.groupBy("set_num", "part_num").agg(
        F.count("line_no").alias("lines"), F.sum("quantity").alias("quantity")
    ).join(known, "part_num", "left").groupBy("set_num").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("inventory_parts"),
        F.sum(F.when(F.col("known"), 0).otherwise(F.col("lines"))).alias("unknown_lines"),
    )
    sets = read_table(spark, tables_dir, "brick_sets").select("set_num", "num_parts", F.lit(True).alias("listed"))
    return sets.join(fetched, "set_num", "full").select(
        "set_num", "num_parts", "inventory_parts", "unknown_lines",
        F.when(F.col("listed").isNull(), "not in catalogue")
        .when(F.col("inventory_parts").isNull(), "no inventory")
        .when(F.col("num_parts").isNull(), "no count")
        .when(F.col("num_parts") == F.col("inventory_parts"), "match")
        .otherwise("differs").alias("status"),
    )


def set_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct parts of each set's newest response (``set_num``, ``part_num``)."""
    lines = latest_responses_lines(spark, tables_dir)
    return lines.filter(F.col("part_num").isNotNull()).select("set_num", "part_num").distinct()


def parts_used_together(spark: SparkSession, tables_dir: str, min_percent: int = 1) -> DataFrame:
    """Pairs of parts that occur together in at least ``min_percent`` of the sets, with their lift.

    A pair is no more frequent than its rarer part, so rare parts go first. What stays is at most
    100 / ``min_percent`` parts for each part that a set has on average: few enough to broadcast, and a
    bound on the pairs of any set. Pairs are counted inside each task before they are shuffled.
    """
    baskets = checkpointed(set_parts(spark, tables_dir))
    n = baskets.select("set_num").distinct().count()

    def frequent(count: str) -> Column:
        return F.lit(100) * F.col(count) >= min_percent * n

    usage = checkpointed(baskets.groupBy("part_num").agg(F.count("*").alias("n")).filter(frequent("n")))
    kept = baskets.join(F.broadcast(usage.select("part_num")), "part_num").groupBy("set_num").agg(
        F.sort_array(F.collect_list("part_num")).alias("parts")
    )
    pairs = kept.select("parts", F.posexplode("parts").alias("at", "part_a")).select(
        "part_a", F.explode(F.slice("parts", F.col("at") + 2, F.size("parts"))).alias("part_b")
    ).groupBy("part_a", "part_b").agg(F.count("*").alias("n_sets")).filter(frequent("n_sets"))
    return pairs.join(F.broadcast(usage.toDF("part_a", "n_a")), "part_a").join(
        F.broadcast(usage.toDF("part_b", "n_b")), "part_b"
    ).select(
        "part_a", "part_b", "n_sets", (F.col("n_sets") / n).alias("support"),
        (F.col("n_sets") * n / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def part_search_usage(spark: SparkSession, tables_dir: str, prefix: str = "mini", index: str | None = None) -> DataFrame:
    """Parts with a word that starts with ``prefix`` anywhere in the name, and how many sets use each.

    The names are searched in a term index; ``index`` names one that an earlier call to
    ``write_term_index`` wrote, else a new one is written.
    """
    parts = read_table(spark, tables_dir, "brick_parts").select("part_num", "name")
    if index is None:
        index = write_term_index(token_index(parts, "part_num", "name"), output_dir(spark, "part_terms"))
    found = indexed_prefix(spark.read.parquet(index), "part_num", prefix)
    uses = set_parts(spark, tables_dir).join(found.select("part_num"), "part_num", "left_semi")
    return parts.join(found, "part_num").join(
        uses.groupBy("part_num").agg(F.count("*").alias("n_sets")), "part_num", "left"
    ).select("part_num", "name", "first_pos", F.coalesce("n_sets", F.lit(0)).alias("n_sets"))


# Reference SQL (DuckDB dialect) over views named after the tables.

INVENTORY_LINES_SQL = """
WITH d AS (SELECT DISTINCT ON (set_num, fetched_at) * FROM set_inventories)
SELECT set_num, fetched_at, CAST(i - 1 AS INTEGER) AS line_no,
       results[i].quantity AS quantity, results[i].part.part_num AS part_num,
       results[i].part.name AS part_name, results[i].color.rgb AS rgb
FROM d, range(1, len(results) + 1) r(i)
"""

LATEST_SET_INVENTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (set_num) * FROM set_inventories ORDER BY set_num, fetched_at DESC)
SELECT set_num, fetched_at, CAST(i - 1 AS INTEGER) AS line_no,
       results[i].quantity AS quantity, results[i].part.part_num AS part_num,
       results[i].part.name AS part_name, results[i].color.rgb AS rgb
FROM d, range(1, len(results) + 1) r(i)
"""

_KEPT_SQL = """
latest AS (SELECT DISTINCT ON (set_num) * FROM set_inventories ORDER BY set_num, fetched_at DESC),
lines AS (
  SELECT set_num, i - 1 AS line_no, results[i].quantity AS quantity,
         results[i].part.part_num AS part_num, results[i].part.name AS part_name,
         upper(results[i].color.rgb) AS rgb
  FROM latest, range(1, len(results) + 1) r(i)),
usable AS (SELECT * FROM lines WHERE part_num IS NOT NULL AND rgb IS NOT NULL),
kept AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY set_num
           ORDER BY quantity DESC NULLS LAST, part_num, rgb NULLS LAST, line_no) AS INTEGER) AS rank
  FROM usable)
"""

TOP_PARTS_PER_SET_SQL = "WITH " + _KEPT_SQL + """
SELECT set_num, rank, part_num, rgb, quantity FROM kept WHERE rank <= 20
"""

_CHOSEN_SQL = _KEPT_SQL + """,
chosen AS (SELECT row_number() OVER (ORDER BY num_parts DESC, set_num) AS set_rank, set_num, name
           FROM brick_sets WHERE num_parts >= 1130 ORDER BY num_parts DESC, set_num LIMIT 350),
edges AS (SELECT k.set_num AS source, k.part_num || '_' || k.rgb AS target, k.quantity AS weight,
                 k.rank AS line_rank, c.set_rank, k.part_name, k.rgb
          FROM kept k JOIN chosen c ON c.set_num = k.set_num WHERE k.rank <= 20)
"""

BRICK_GRAPH_EDGES_SQL = "WITH " + _CHOSEN_SQL + """
SELECT source, target, weight, line_rank FROM edges
"""

_HEX = "CASE WHEN regexp_full_match(substr(rgb, {p}, 2), '[0-9A-F]{{2}}') " \
       "THEN CAST(('0x' || substr(rgb, {p}, 2)) AS INTEGER) END"

BRICK_GRAPH_VERTICES_SQL = "WITH " + _CHOSEN_SQL + f"""
SELECT set_num AS id, name AS label, 'set' AS type, 0 AS r, 0 AS g, 0 AS b FROM chosen
UNION ALL
SELECT target, arg_min(part_name, set_rank * 100 + line_rank), 'part',
       {_HEX.format(p=1)}, {_HEX.format(p=3)}, {_HEX.format(p=5)}
FROM (SELECT target, part_name, set_rank, line_rank, first(rgb) OVER (PARTITION BY target) AS rgb
      FROM edges)
GROUP BY target, rgb
"""

BRICK_GRAPH_AVERAGE_DEGREE_SQL = "WITH " + _CHOSEN_SQL + """,
s AS (SELECT DISTINCT least(source, target) AS u, greatest(source, target) AS v FROM edges
      WHERE source <> target),
n AS (SELECT count(DISTINCT x) AS nodes FROM (SELECT u AS x FROM s UNION ALL SELECT v FROM s))
SELECT nodes, (SELECT count(*) FROM s) AS edges,
       CASE WHEN nodes > 0 THEN 2.0 * (SELECT count(*) FROM s) / nodes END AS average_degree
FROM n
"""

SET_INVENTORY_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT ON (set_num) * FROM set_inventories ORDER BY set_num, fetched_at DESC),
l AS (SELECT set_num, unnest(results) AS x FROM r),
i AS (SELECT set_num, CAST(coalesce(sum(x.quantity), 0) AS BIGINT) AS inventory_parts,
             count(*) FILTER (WHERE x IS NOT NULL AND p.part_num IS NULL) AS unknown_lines
      FROM (SELECT set_num, x FROM r LEFT JOIN l USING (set_num)) LEFT JOIN brick_parts p ON p.part_num = x.part.part_num
      GROUP BY set_num)
SELECT set_num, num_parts, inventory_parts, unknown_lines,
       CASE WHEN s.name IS NULL THEN 'not in catalogue' WHEN inventory_parts IS NULL THEN 'no inventory'
            WHEN num_parts IS NULL THEN 'no count' WHEN num_parts = inventory_parts THEN 'match'
            ELSE 'differs' END AS status
FROM brick_sets s FULL JOIN i USING (set_num)
"""

_BASKETS_SQL = """
l AS (SELECT DISTINCT ON (set_num) * FROM set_inventories ORDER BY set_num, fetched_at DESC),
b AS (SELECT DISTINCT set_num, x.part.part_num AS p FROM (SELECT set_num, unnest(results) AS x FROM l)
      WHERE x.part.part_num IS NOT NULL)
"""

PARTS_USED_TOGETHER_SQL = f"""
WITH {_BASKETS_SQL},
n AS (SELECT count(DISTINCT set_num) AS n FROM b),
c AS (SELECT p, count(*) AS c FROM b GROUP BY p),
t AS (SELECT x.p AS part_a, y.p AS part_b, count(*) AS n_sets
      FROM b x JOIN b y ON x.set_num = y.set_num AND x.p < y.p GROUP BY ALL)
SELECT part_a, part_b, n_sets, n_sets / n AS support, n_sets * n / (ca.c * cb.c) AS lift
FROM t JOIN c ca ON part_a = ca.p JOIN c cb ON part_b = cb.p, n WHERE 100 * n_sets >= n
"""

PART_SEARCH_USAGE_SQL = f"""
WITH {_BASKETS_SQL},
i AS ({PART_TOKEN_INDEX_SQL}),
f AS (SELECT part_num, min(pos) AS first_pos FROM i WHERE starts_with(term, 'mini') GROUP BY part_num),
u AS (SELECT p AS part_num, count(*) AS n_sets FROM b GROUP BY p)
SELECT part_num, name, first_pos, coalesce(n_sets, 0) AS n_sets
FROM brick_parts JOIN f USING (part_num) LEFT JOIN u USING (part_num)
"""
