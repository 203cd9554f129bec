"""Toy-brick catalogue reports: theme hierarchy, set counts by year, largest sets, part search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import year_start
from quarry.operators.hierarchy import (
    attach_counts, children_of, items_per_node, root_nodes, roots_of_all, share_of_total,
)
from quarry.operators.relational import rank_small, running_total, top_k
from quarry.operators.text import (
    distinct_matching_ids, first_token_starts_with, near, token_index,
)
from quarry.session import output_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

CATALOG_KEYS = {"themes": "id", "brick_sets": "set_num", "brick_parts": "part_num"}


def load_catalog_tables(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load themes, sets and parts with their declared types into tables.

    Rows without a key go to a quarantine table; every other row is written as read. A temporary
    view ``root_themes`` is registered over the loaded themes. Returns the row counts per table.
    """
    out = out or output_dir(spark, "load_catalog_tables")
    counts = []
    for name, key in CATALOG_KEYS.items():
        df = read_table(spark, tables_dir, name)
        write_table(df.filter(F.col(key).isNotNull()), f"{out}/{name}")
        write_table(df.filter(F.col(key).isNull()), f"{out}/quarantine/{name}")
        counts.append(
            df.agg(
                F.count("*").alias("rows_read"),
                F.count_if(F.col(key).isNull()).alias("rows_rejected"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("rows_rejected")).alias("rows_loaded"),
                "rows_rejected",
            )
        )
    themes = spark.read.parquet(f"{out}/themes")
    root_nodes(themes).select("id", "name").createOrReplaceTempView("root_themes")
    result = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return result.select(
        "table_name",
        F.col("rows_read").cast("bigint"),
        F.col("rows_loaded").cast("bigint"),
        F.col("rows_rejected").cast("bigint"),
    )


def root_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level themes: parent NULL or empty."""
    return root_nodes(read_table(spark, tables_dir, "themes")).select("id", "name")


def _root_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    roots = root_themes(spark, tables_dir)
    counts = items_per_node(read_table(spark, tables_dir, "brick_sets"))
    return attach_counts(roots, counts).select(
        F.col("id").alias("theme_id"), F.col("name").alias("theme"),
        F.col("num_items").alias("num_sets"),
    )


def top_root_themes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` root themes with most sets attached directly to them."""
    ranked = top_k(_root_counts(spark, tables_dir), [F.desc("num_sets"), F.asc("theme_id")], k)
    return ranked.select(F.col("rank").cast("int"), "theme_id", "theme", "num_sets")


def root_theme_shares(spark: SparkSession, tables_dir: str, min_pct: float = 5.0) -> DataFrame:
    """Share of directly attached sets per root, of the total over roots; rounded, then filtered."""
    shares = share_of_total(_root_counts(spark, tables_dir), "num_sets")
    return shares.filter(F.col("percentage") >= F.lit(min_pct)).select(
        "theme_id", "theme", F.col("percentage").cast("double")
    )


def subtheme_set_counts(spark: SparkSession, tables_dir: str, parent: int = 186) -> DataFrame:
    """Set counts of the direct children of theme ``parent``, largest first."""
    kids = children_of(read_table(spark, tables_dir, "themes"), parent)
    counts = items_per_node(read_table(spark, tables_dir, "brick_sets"))
    joined = attach_counts(kids, counts).select(
        F.col("id").alias("theme_id"), F.col("name").alias("sub_theme"),
        F.col("num_items").alias("num_sets"),
    )
    ranked = rank_small(joined, [F.desc("num_sets"), F.asc("sub_theme"), F.asc("theme_id")])
    return ranked.select(F.col("rank").cast("int"), "theme_id", "sub_theme", "num_sets")


def sets_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets per release year; a NULL year forms its own row with count 0."""
    sets = read_table(spark, tables_dir, "brick_sets")
    return sets.groupBy("year").agg(F.count("year").alias("sets_count"))


def mean_sets_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average of the per-year counts, the NULL-year row included."""
    return sets_per_year(spark, tables_dir).agg(F.avg("sets_count").cast("double").alias("mean_sets"))


def running_set_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets released up to and including each year; NULL years left out."""
    return running_total(sets_per_year(spark, tables_dir), "year", "sets_count")


def theme_release_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets per root theme and year, sub-themes of every level included, with a running total.

    Sets whose theme leads to no root and years outside 1 to 9999 are left out. Sets are counted per
    theme and year before they meet the hierarchy, so one popular theme is a few rows by then.
    """
    themes = read_table(spark, tables_dir, "themes")
    counts = read_table(spark, tables_dir, "brick_sets").filter(F.col("year").between(1, 9999)).groupBy(
        F.col("theme_id").alias("node"), "year"
    ).agg(F.count("*").alias("n"))
    yearly = counts.join(roots_of_all(themes), "node").groupBy("root", "year").agg(F.sum("n").alias("num_sets"))
    earlier = Window.partitionBy("root").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.withColumn("running_total", F.sum("num_sets").over(earlier)).join(
        themes.select(F.col("id").alias("root"), "name"), "root"
    ).select(
        F.col("root").alias("theme_id"), F.col("name").alias("theme"), year_start(F.col("year")).alias("year_start"),
        "num_sets", "running_total",
    )


def largest_set_page(sets: DataFrame, min_parts: int = 1130, page_size: int = 350) -> DataFrame:
    """One page of the largest sets (``rank, set_num, name, num_parts``)."""
    big = sets.filter(F.col("num_parts") >= F.lit(min_parts))
    ranked = top_k(big, [F.desc("num_parts"), F.asc("set_num")], page_size)
    return ranked.select(F.col("rank").cast("int"), "set_num", "name", "num_parts")


def largest_sets(spark: SparkSession, tables_dir: str, min_parts: int = 1130,
                 page_size: int = 350) -> DataFrame:
    """Sets with at least ``min_parts`` parts, largest first, one page of ``page_size``."""
    return largest_set_page(read_table(spark, tables_dir, "brick_sets"), min_parts, page_size)


def part_token_index(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write and return the positional token index of part names (``part_num, pos, term``)."""
    out = out or output_dir(spark, "part_token_index")
    parts = read_table(spark, tables_dir, "brick_parts")
    write_table(token_index(parts, "part_num", "name"), out)
    return spark.read.parquet(out)


def part_prefix_count(spark: SparkSession, tables_dir: str, prefix: str = "mini") -> DataFrame:
    """Number of distinct parts whose name's first token starts with ``prefix``."""
    parts = read_table(spark, tables_dir, "brick_parts")
    hits = parts.filter(first_token_starts_with(F.col("name"), prefix))
    return hits.agg(F.count_distinct("part_num").cast("bigint").alias("count_overview"))


def _near_parts(spark: SparkSession, tables_dir: str, a: str, b: str, max_gap: int,
                out: str) -> DataFrame:
    parts = read_table(spark, tables_dir, "brick_parts")
    return distinct_matching_ids(parts, "part_num", near(F.col("name"), a, b, max_gap), out)


def minidoll_near_boy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts naming 'minidoll' and 'boy' at most five tokens apart."""
    return _near_parts(spark, tables_dir, "minidoll", "boy", 5, "part_num_boy_minidoll")


def minidoll_near_girl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts naming 'minidoll' and 'girl' at most five tokens apart."""
    return _near_parts(spark, tables_dir, "minidoll", "girl", 5, "part_num_girl_minidoll")


# Reference SQL (DuckDB dialect) for the reports above, over views named after the tables.

ROOT_THEMES_SQL = """
SELECT id, name FROM themes WHERE parent_id IS NULL OR parent_id = ''
"""

TOP_ROOT_THEMES_SQL = """
WITH roots AS (SELECT id, name FROM themes WHERE parent_id IS NULL OR parent_id = ''),
counted AS (
  SELECT r.id AS theme_id, r.name AS theme, count(*) AS num_sets
  FROM roots r JOIN brick_sets s ON s.theme_id = r.id GROUP BY r.id, r.name)
SELECT CAST(row_number() OVER (ORDER BY num_sets DESC, theme_id) AS INTEGER) AS rank,
       theme_id, theme, num_sets
FROM counted ORDER BY num_sets DESC, theme_id LIMIT 10
"""

ROOT_THEME_SHARES_SQL = """
WITH roots AS (SELECT id, name FROM themes WHERE parent_id IS NULL OR parent_id = ''),
counted AS (
  SELECT r.id AS theme_id, r.name AS theme, count(*) AS num_sets
  FROM roots r JOIN brick_sets s ON s.theme_id = r.id GROUP BY r.id, r.name),
shares AS (
  SELECT theme_id, theme,
         round(num_sets * 100.0 / (SELECT sum(num_sets) FROM counted), 2) AS percentage
  FROM counted)
SELECT theme_id, theme, CAST(percentage AS DOUBLE) AS percentage FROM shares WHERE percentage >= 5.0
"""

SUBTHEME_SET_COUNTS_SQL = """
WITH kids AS (SELECT id, name FROM themes WHERE TRY_CAST(parent_id AS INTEGER) = 186),
counted AS (
  SELECT k.id AS theme_id, k.name AS sub_theme, count(*) AS num_sets
  FROM kids k JOIN brick_sets s ON s.theme_id = k.id GROUP BY k.id, k.name)
SELECT CAST(row_number() OVER (ORDER BY num_sets DESC, sub_theme, theme_id) AS INTEGER) AS rank,
       theme_id, sub_theme, num_sets
FROM counted
"""

SETS_PER_YEAR_SQL = """
SELECT year, count(year) AS sets_count FROM brick_sets GROUP BY year
"""

MEAN_SETS_PER_YEAR_SQL = """
SELECT avg(sets_count)::DOUBLE AS mean_sets
FROM (SELECT year, count(year) AS sets_count FROM brick_sets GROUP BY year)
"""

RUNNING_SET_TOTAL_SQL = """
SELECT y.year, CAST(count(*) AS BIGINT) AS running_total
FROM (SELECT DISTINCT year FROM brick_sets WHERE year IS NOT NULL) y
JOIN brick_sets s ON s.year <= y.year
GROUP BY y.year
"""

LARGEST_SETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY num_parts DESC, set_num) AS INTEGER) AS rank,
       set_num, name, num_parts
FROM brick_sets WHERE num_parts >= 1130
ORDER BY num_parts DESC, set_num LIMIT 350
"""

# Tokens: runs of ASCII letters, digits and non-ASCII characters; ASCII letters lower-cased.
_PART_TOKENS_SQL = """
part_tokens AS (
  SELECT part_num,
         list_filter(
           regexp_split_to_array(
             translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
             '[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+'),
           lambda t: t <> '') AS toks
  FROM brick_parts)
"""

PART_TOKEN_INDEX_SQL = "WITH " + _PART_TOKENS_SQL + """
SELECT part_num, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS term
FROM part_tokens, range(1, len(toks) + 1) r(i)
WHERE len(toks) > 0
"""

PART_PREFIX_COUNT_SQL = "WITH " + _PART_TOKENS_SQL + """
SELECT count(DISTINCT part_num) AS count_overview FROM part_tokens
WHERE len(toks) > 0 AND starts_with(toks[1], 'mini')
"""

_NEAR_SQL = "WITH " + _PART_TOKENS_SQL + """,
pos AS (SELECT part_num, i AS p, toks[i] AS term
        FROM part_tokens, range(1, len(toks) + 1) r(i) WHERE len(toks) > 0)
SELECT DISTINCT a.part_num AS {out}
FROM pos a JOIN pos b ON a.part_num = b.part_num
WHERE a.term = 'minidoll' AND b.term = '{other}' AND abs(a.p - b.p) - 1 <= 5
"""

MINIDOLL_NEAR_BOY_SQL = _NEAR_SQL.format(out="part_num_boy_minidoll", other="boy")
MINIDOLL_NEAR_GIRL_SQL = _NEAR_SQL.format(out="part_num_girl_minidoll", other="girl")

THEME_RELEASE_TIMELINE_SQL = """
WITH RECURSIVE t AS (
    SELECT id, id AS root, name FROM themes WHERE parent_id IS NULL OR parent_id = ''
    UNION ALL
    SELECT c.id, t.root, t.name FROM themes c JOIN t ON TRY_CAST(c.parent_id AS INTEGER) = t.id),
y AS (SELECT root, t.name, year, count(*) AS n FROM brick_sets JOIN t ON theme_id = t.id
      WHERE year BETWEEN 1 AND 9999 GROUP BY ALL)
SELECT root AS theme_id, name AS theme, make_date(year, 1, 1) AS year_start, n AS num_sets,
       CAST(sum(n) OVER (PARTITION BY root ORDER BY year) AS BIGINT) AS running_total
FROM y
"""
