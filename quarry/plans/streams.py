"""Streaming jobs over the input tables, run until the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.quakes import EVENT_COLUMNS
from quarry.session import state_dir
from quarry.streaming.jobs import (
    category_ratings_stream, degree_difference_stream, monthly_interactions_stream,
    quake_upsert_stream,
)


def _files(tables_dir: str, table: str) -> str:
    """A pattern that a streaming source reads both as one file and as a folder of part files."""
    return f"{tables_dir}/{table}.parque[t]"


def streaming_degree_difference(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Degree-difference histogram kept current while edge lines stream in."""
    state = state or state_dir(spark, "streaming_degree_difference")
    return degree_difference_stream(spark, _files(tables_dir, "edge_lines"), state)


def streaming_monthly_interactions(spark: SparkSession, tables_dir: str,
                                   state: str | None = None) -> DataFrame:
    """Running interaction counts per calendar month, late rows included."""
    state = state or state_dir(spark, "streaming_monthly_interactions")
    return monthly_interactions_stream(spark, _files(tables_dir, "interactions"), state)


def streaming_category_ratings(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Mean rating and counts of qualified reviews per category, kept as reviews stream in."""
    state = state or state_dir(spark, "streaming_category_ratings")
    return category_ratings_stream(spark, _files(tables_dir, "reviews"), state)


def streaming_quake_upsert(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Current event table kept up to date from a stream of quake reports."""
    state = state or state_dir(spark, "streaming_quake_upsert")
    return quake_upsert_stream(spark, _files(tables_dir, "quake_events"), state).select(
        *EVENT_COLUMNS
    )


# Reference SQL (DuckDB dialect): the final state equals these batch queries over the tables.

STREAMING_MONTHLY_INTERACTIONS_SQL = """
SELECT CAST(year(to_timestamp(ts)) AS INTEGER) AS year,
       CAST(month(to_timestamp(ts)) AS INTEGER) AS month, count(*) AS interactions
FROM interactions
WHERE answerer IS NOT NULL AND questioner IS NOT NULL AND answerer <> questioner
  AND ts IS NOT NULL
GROUP BY 1, 2
"""
