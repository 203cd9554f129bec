"""Parquet tables with one row per key that are updated in place.

Rows lie in hash partitions of their key. The partition column's name says how many there are, so
a table carries its own layout. A merge rewrites the partitions in which it changes a row and no
others, by Spark's partition overwrite: the new files are complete before they replace the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_tables

PARTITIONS = 64
_PREFIX = "part_of_"


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _partition_column(table: DataFrame) -> str:
    return next(c for c in table.columns if c.startswith(_PREFIX))


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a keyed table."""
    table = spark.read.parquet(path)
    return table.drop(_partition_column(table))


def _newest(rows: DataFrame, key: Sequence[str], order: list) -> DataFrame:
    """The first row of each key; each task forwards at most one row per key to the shuffle."""
    return rows.withColumn("_nth", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(
        "_nth = 1"
    ).drop("_nth")


def _replace(rows: DataFrame, path: str, column: str) -> None:
    rows.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).parquet(path)


def merge_keyed(
    updates: DataFrame, path: str, key: Sequence[str], version: str, partitions: int = PARTITIONS
) -> list[int]:
    """Merges ``updates`` into the table at ``path`` and returns the partitions it has rewritten.

    Per key the row with the greatest ``version`` stays. A row of the table gives way only to a
    greater version, so late and repeated updates change nothing and write nothing. Of updates with
    the same key and version one is chosen by its content. NULL is a key like any other, and the
    least version. ``partitions`` counts only for a new table; choose it so that one partition fits
    a task. Merges into one table must not run at the same time.
    """
    spark = updates.sparkSession
    key, columns = list(key), updates.columns
    updates = _newest(updates, key, [F.desc(version), F.xxhash64(*columns)])
    if not _exists(spark, path):
        column = f"{_PREFIX}{partitions}"
        _replace(updates.withColumn(column, F.pmod(F.xxhash64(*key), F.lit(partitions)).cast("int")), path, column)
        return sorted(r[0] for r in spark.read.parquet(path).select(column).distinct().collect())
    table = spark.read.parquet(path)
    column = _partition_column(table)
    place = F.pmod(F.xxhash64(*key), F.lit(int(column.removeprefix(_PREFIX)))).cast("int")
    held = table.select(F.struct(*key).alias("_key"), F.col(version).alias("_version"), F.lit(True).alias("_held"))
    newer = F.col("_held").isNull() | F.coalesce(
        F.col(version) > F.col("_version"), F.col("_version").isNull() & F.col(version).isNotNull()
    )
    with scratch_tables(spark) as keep:
        changes = keep(
            updates.withColumn(column, place).join(held, F.struct(*key).eqNullSafe(F.col("_key")), "left")
            .where(newer).select(*columns, column)
        )
        changed = sorted(r[0] for r in changes.select(column).distinct().collect())
        if changed:
            rows = table.where(F.col(column).isin(changed)).withColumn("_new", F.lit(0)).unionByName(
                changes.withColumn("_new", F.lit(1))
            )
            _replace(_newest(rows, [column, *key], [F.desc("_new")]).drop("_new"), path, column)
    return changed
