"""Parser for raw edge-list text lines.

A line is trimmed and split on runs of white space. Lines starting with ``%`` are comments;
a data line needs two decimal integer fields (source and target); a third integer field is the
weight, and further fields are ignored. Anything else is malformed and set aside, never dropped
silently, so that parsed edges plus skipped lines always account for every input line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import parse_long, strip_space

EDGE = "edge"
COMMENT = "comment"
MALFORMED = "malformed"


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input line with its parsed fields and its kind: edge, comment or malformed."""
    text = strip_space(F.col(line_col))
    fields = F.split(F.col("_text"), r"\s+")
    parsed = lines.select(F.col(line_col).alias("line"), text.alias("_text")).select(
        "line",
        F.col("_text").startswith("%").alias("_comment"),
        parse_long(F.get(fields, 0)).alias("src"),
        parse_long(F.get(fields, 1)).alias("dst"),
        parse_long(F.get(fields, 2)).alias("weight"),
    )
    kind = (
        F.when(F.col("_comment"), F.lit(COMMENT))
        .when(F.col("src").isNotNull() & F.col("dst").isNotNull(), F.lit(EDGE))
        .otherwise(F.lit(MALFORMED))
    )
    return parsed.select("line", "src", "dst", "weight", kind.alias("kind"))


def parse_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed edges ``src, dst, weight`` (BIGINT; weight NULL when absent or not an integer)."""
    return (
        classify_lines(lines, line_col)
        .filter(F.col("kind") == EDGE)
        .select("src", "dst", "weight")
    )


def malformed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-comment lines that do not start with two integer fields, blank lines included."""
    return classify_lines(lines, line_col).filter(F.col("kind") == MALFORMED).select("line")


def line_kind_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Number of edge, comment and malformed lines, one row per kind."""
    return classify_lines(lines, line_col).groupBy("kind").agg(F.count("*").alias("lines"))


def non_negative(edges: DataFrame) -> DataFrame:
    """Edges whose two endpoint ids are both zero or more."""
    return edges.filter((F.col("src") >= 0) & (F.col("dst") >= 0))


def read_edge_list(spark, path: str) -> DataFrame:
    """Edge-list text files (one edge per line, ``%`` comments) as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
