"""Streaming versions of the degree, monthly, rating and quake-event jobs.

Every job reads Parquet files as a stream, keeps its running state in Spark's state store
under ``<state>/checkpoint``, and merges each micro-batch into the keyed table ``<state>/table``, which
holds the current row of every key. Batches have rising numbers, and a row gives way only to one of a
later batch, so a batch replayed after a failure changes nothing: nothing is lost or counted twice.

A run processes every file not yet recorded in the checkpoint and stops (``availableNow``); a
later run with the same state folder picks up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import epoch_utc_date
from quarry.operators.graph import degree_difference, value_histogram
from quarry.plans.reviews import category_rating_sums
from quarry.sources.edges import parse_edges
from quarry.sources.keyed import merge_keyed, read_keyed
from quarry.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern`` (default: all),
    read with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, state: str, key: list[str], version: str | None = None, mode: str = "update") -> DataFrame:
    """Processes everything available and returns the table of current rows.

    Per ``key`` the row with the greatest ``version`` is current; without one, that of the last batch.
    """
    table = f"{state}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch.withColumn("batch_id", F.lit(batch_id)), table, key, version or "batch_id")

    (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_keyed(stream.sparkSession, table).drop("batch_id")


def degree_difference_stream(spark: SparkSession, folder: str, state: str, pattern: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per-node out-minus-in degree kept in the state store; returns the diff histogram."""
    edges = parse_edges(read_stream(spark, folder, "edge_lines", pattern, files_per_batch))
    nodes = run_to_end(degree_difference(edges), state, ["node"])
    return value_histogram(nodes, "diff", "nodes").select(
        F.col("diff").cast("bigint"), F.col("nodes").cast("bigint")
    )


def monthly_interactions_stream(spark: SparkSession, folder: str, state: str, pattern: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Valid interactions per UTC (year, month), late rows added to their own month."""
    rows = read_stream(spark, folder, "interactions", pattern, files_per_batch).filter(
        F.col("answerer").isNotNull() & F.col("questioner").isNotNull()
        & (F.col("answerer") != F.col("questioner")) & F.col("ts").isNotNull()
    )
    day = epoch_utc_date(F.col("ts"))
    counts = rows.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count("*").alias("interactions")
    )
    return run_to_end(counts, state, ["year", "month"]).select(
        "year", "month", F.col("interactions").cast("bigint")
    )


def category_ratings_stream(spark: SparkSession, folder: str, state: str, pattern: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Qualified reviews, rated reviews and mean rating per category, kept as running sums."""
    sums = category_rating_sums(read_stream(spark, folder, "reviews", pattern, files_per_batch))
    return run_to_end(sums, state, ["product_category"]).select(
        "product_category", F.col("reviews").cast("bigint"), F.col("rated").cast("bigint"),
        F.try_divide(F.col("rating_sum"), F.col("rated")).alias("star_rating"),
    )


def quake_upsert_stream(spark: SparkSession, folder: str, state: str, pattern: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Current row per event from a stream of reports: the table keeps the highest revision seen,
    whenever it arrived."""
    events = read_stream(spark, folder, "quake_events", pattern, files_per_batch)
    return run_to_end(events, state, ["event_id"], "revision", mode="append")
