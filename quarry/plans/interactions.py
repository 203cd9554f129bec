"""Question-and-answer interaction graph: who answers, who asks, pairs, months and degrees.

An interaction row says ``answerer`` answered a question of ``questioner`` at ``ts`` (epoch
seconds). The rankings use valid interactions only: both users known and different.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import degree_class, epoch_utc_date
from quarry.operators.graph import drop_self_loops, endpoint_counts, triangles, undirected_simple
from quarry.operators.relational import top_k
from quarry.session import checkpointed, output_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table


def valid_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions with both users known and different; repeats and NULL times kept."""
    return drop_self_loops(read_table(spark, tables_dir, "interactions"), "answerer", "questioner")


def interactions_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed interactions with ``event_time`` from epoch seconds, written as a table."""
    out = out or output_dir(spark, "interactions_load")
    typed = read_table(spark, tables_dir, "interactions").select(
        "answerer", "questioner", F.timestamp_seconds("ts").alias("event_time")
    )
    write_table(typed, out)
    return spark.read.parquet(out)


def top_answerers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` users with most valid answers."""
    counts = valid_interactions(spark, tables_dir).groupBy("answerer").agg(
        F.count("*").alias("questions_answered")
    )
    ranked = top_k(counts, [F.desc("questions_answered"), F.asc("answerer")], k)
    return ranked.select(F.col("rank").cast("int"), "answerer", "questions_answered")


def top_askers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` users whose questions got most valid answers."""
    counts = valid_interactions(spark, tables_dir).groupBy("questioner").agg(
        F.count("*").alias("questions_asked")
    )
    ranked = top_k(counts, [F.desc("questions_asked"), F.asc("questioner")], k)
    return ranked.select(F.col("rank").cast("int"), "questioner", "questions_asked")


def top_interaction_pairs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent ordered (answerer, questioner) pairs."""
    counts = valid_interactions(spark, tables_dir).groupBy("answerer", "questioner").agg(
        F.count("*").alias("count")
    )
    ranked = top_k(counts, [F.desc("count"), F.asc("answerer"), F.asc("questioner")], k)
    return ranked.select(F.col("rank").cast("int"), "answerer", "questioner", "count")


def _epoch(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp())


def monthly_interactions(
    spark: SparkSession, tables_dir: str,
    start: dt.datetime = dt.datetime(2010, 9, 1), end: dt.datetime = dt.datetime(2010, 12, 31),
) -> DataFrame:
    """Valid interactions per month number within ``[start, end)`` (UTC)."""
    rows = valid_interactions(spark, tables_dir).filter(
        (F.col("ts") >= F.lit(_epoch(start))) & (F.col("ts") < F.lit(_epoch(end)))
    )
    return (
        rows.groupBy(F.month(epoch_utc_date(F.col("ts"))).alias("month"))
        .agg(F.count("*").alias("total_interactions"))
        .orderBy("month")
    )


def top_active_users(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` users with most questions asked plus answered."""
    activity = endpoint_counts(valid_interactions(spark, tables_dir), "answerer", "questioner")
    ranked = top_k(activity, [F.desc("degree"), F.asc("node")], k)
    return ranked.select(
        F.col("rank").cast("int"), F.col("node").alias("user_id"),
        F.col("degree").alias("total_activity"),
    )


def interaction_node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user with its undirected degree and degree class; a self-answer counts once."""
    rows = read_table(spark, tables_dir, "interactions").filter(
        F.col("answerer").isNotNull() & F.col("questioner").isNotNull()
    )
    degrees = endpoint_counts(rows, "answerer", "questioner", distinct_ends=True)
    return degrees.select("node", "degree", degree_class(F.col("degree")).alias("degree_class"))


def user_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours, triangles and local clustering coefficient of every user linked with another.

    Two users are linked if one ever answered the other. The coefficient is the share of a user's
    pairs of neighbours that are linked too; NULL for a user with one neighbour.
    """
    links = undirected_simple(read_table(spark, tables_dir, "interactions"), "answerer", "questioner")
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return triangles(checkpointed(links)).select(
        F.col("node").alias("user_id"), "neighbours", "triangles", F.try_divide("triangles", pairs).alias("clustering")
    )


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month of first activity, how many of its users are active in each later month.

    A user is active in a month with a valid interaction of known time, on either side. The rows are
    first reduced to one per user and month, so a busy user weighs no more than any other.
    """
    rows = valid_interactions(spark, tables_dir).filter(F.col("ts").isNotNull())
    month = F.trunc(epoch_utc_date(F.col("ts")), "month")
    active = rows.select(F.explode(F.array("answerer", "questioner")).alias("user"), month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user"))
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_users")
    )
    # One row per cohort and month: all users of a cohort are active in its first month.
    size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_users", size.alias("cohort_size"), (F.col("active_users") / size).alias("retention"),
    )


def monthly_active_users_approx(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01,
) -> DataFrame:
    """Approximate distinct users per UTC (year, month), by HyperLogLog++ sketches.

    Each task keeps one small sketch per month and only the sketches are shuffled, so the cost
    does not grow with the number of distinct users.
    """
    rows = valid_interactions(spark, tables_dir).filter(F.col("ts").isNotNull())
    day = epoch_utc_date(F.col("ts"))
    users = rows.select(
        F.year(day).alias("year"), F.month(day).alias("month"),
        F.explode(F.array("answerer", "questioner")).alias("user"),
    )
    return users.groupBy("year", "month").agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("approx_users")
    )


def interaction_pair_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct ordered (answerer, questioner) pairs whose reverse pair also occurs.

    Pairs are made distinct first (a partial aggregation absorbs repeated pairs), then matched
    with their reverses by an equi-join on the swapped key; no pair is compared with any other.
    """
    pairs = valid_interactions(spark, tables_dir).select(
        F.col("answerer").alias("a"), F.col("questioner").alias("q")
    ).distinct()
    reverse = pairs.select(F.col("q").alias("a"), F.col("a").alias("q"), F.lit(1).alias("_rev"))
    marked = pairs.join(reverse, ["a", "q"], "left")
    counts = marked.agg(F.count("*").alias("pairs"), F.count("_rev").alias("reciprocated"))
    return counts.select(
        F.col("pairs").cast("bigint"), F.col("reciprocated").cast("bigint"),
        F.try_divide(F.col("reciprocated").cast("double"), F.col("pairs")).alias("reciprocity"),
    )


_VALID = "answerer IS NOT NULL AND questioner IS NOT NULL AND answerer <> questioner"

# Reference SQL (DuckDB dialect) over views named after the tables.

INTERACTIONS_LOAD_SQL = """
SELECT answerer, questioner, make_timestamptz(ts * 1000000) AS event_time FROM interactions
"""

TOP_ANSWERERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY questions_answered DESC, answerer) AS INTEGER) AS rank,
       answerer, questions_answered
FROM (SELECT answerer, count(*) AS questions_answered FROM interactions WHERE {_VALID}
      GROUP BY answerer)
ORDER BY questions_answered DESC, answerer LIMIT 3
"""

TOP_ASKERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY questions_asked DESC, questioner) AS INTEGER) AS rank,
       questioner, questions_asked
FROM (SELECT questioner, count(*) AS questions_asked FROM interactions WHERE {_VALID}
      GROUP BY questioner)
ORDER BY questions_asked DESC, questioner LIMIT 3
"""

TOP_INTERACTION_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, answerer, questioner) AS INTEGER) AS rank,
       answerer, questioner, "count"
FROM (SELECT answerer, questioner, count(*) AS "count" FROM interactions WHERE {_VALID}
      GROUP BY answerer, questioner)
ORDER BY "count" DESC, answerer, questioner LIMIT 5
"""

MONTHLY_INTERACTIONS_SQL = f"""
SELECT CAST(month(to_timestamp(ts)) AS INTEGER) AS month, count(*) AS total_interactions
FROM interactions
WHERE {_VALID} AND to_timestamp(ts) >= TIMESTAMPTZ '2010-09-01 00:00:00+00'
  AND to_timestamp(ts) < TIMESTAMPTZ '2010-12-31 00:00:00+00'
GROUP BY 1 ORDER BY 1
"""

TOP_ACTIVE_USERS_SQL = f"""
WITH v AS (SELECT * FROM interactions WHERE {_VALID}),
act AS (SELECT user_id, count(*) AS total_activity FROM (
          SELECT answerer AS user_id FROM v UNION ALL SELECT questioner FROM v) GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY total_activity DESC, user_id) AS INTEGER) AS rank,
       user_id, total_activity
FROM act ORDER BY total_activity DESC, user_id LIMIT 3
"""

INTERACTION_NODE_DEGREES_SQL = """
WITH r AS (SELECT * FROM interactions WHERE answerer IS NOT NULL AND questioner IS NOT NULL),
ends AS (SELECT answerer AS node FROM r
         UNION ALL SELECT questioner FROM r WHERE questioner <> answerer),
d AS (SELECT node, count(*) AS degree FROM ends GROUP BY node)
SELECT node, degree,
       CASE WHEN degree <= 3 THEN 'low' WHEN degree <= 5 THEN 'middle' ELSE 'high' END
         AS degree_class
FROM d
"""

INTERACTION_PAIR_RECIPROCITY_SQL = f"""
WITH p AS (SELECT DISTINCT answerer AS a, questioner AS q FROM interactions WHERE {_VALID})
SELECT count(*) AS pairs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p r WHERE r.a = p.q AND r.q = p.a))
         AS reciprocated,
       CASE WHEN count(*) > 0 THEN
         (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p r WHERE r.a = p.q AND r.q = p.a)))
         / count(*) END AS reciprocity
FROM p
"""

USER_CLUSTERING_SQL = """
WITH e AS (SELECT DISTINCT least(answerer, questioner) AS a, greatest(answerer, questioner) AS b FROM interactions
           WHERE answerer IS NOT NULL AND questioner IS NOT NULL AND answerer <> questioner),
n AS (SELECT a AS u, b AS v FROM e UNION ALL SELECT b, a FROM e),
d AS (SELECT u, count(*) AS neighbours FROM n GROUP BY u),
t AS (SELECT x.a, x.b, y.b AS c FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
c AS (SELECT u, count(*) AS triangles FROM (SELECT unnest([a, b, c]) AS u FROM t) GROUP BY u)
SELECT u AS user_id, neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM d LEFT JOIN c USING (u)
"""

USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT unnest([answerer, questioner]) AS u,
                  CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
           FROM interactions WHERE answerer <> questioner AND ts IS NOT NULL),
f AS (SELECT u, min(month) AS cohort FROM a GROUP BY u),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS active_users, any_value(size) AS cohort_size, count(*) / any_value(size) AS retention
FROM a JOIN f USING (u) JOIN s USING (cohort) GROUP BY cohort, month
"""
