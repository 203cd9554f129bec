"""Relational building blocks: ranked top-k, running totals, latest row per key, dense indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by the helpers in this package.
BROADCAST_ROW_LIMIT = 1_000_000


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``order`` must end in a unique key so that ties cannot change the result. Plans as a
    ``TakeOrderedAndProject`` (each task keeps only its own first ``k``); the rank is then
    numbered over those ``k`` rows alone.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_small(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of an already aggregated, small result (one row per group) in ``order``."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def running_total(counts: DataFrame, period: str, value: str, out: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` over ascending ``period``; NULL periods are left out.

    ``counts`` holds one row per period (an aggregate), so the window runs over few rows.
    """
    w = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.filter(F.col(period).isNotNull()).select(
        period, F.sum(value).over(w).cast("bigint").alias(out)
    )


def group_medians(df: DataFrame, by: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """The exact median of ``value`` per group; groups without a value are left out.

    Approximate percentiles, which tasks merge, give each group a narrow range around its middle.
    Below it the values are only counted; those inside are counted per distinct value and put in
    order. So no task sorts a whole group, however large.
    """
    accuracy = 10_000
    values = df.filter(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_value"))
    around = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    ranges = values.groupBy(*by).agg(
        F.count("*").alias("_n"), F.percentile_approx("_value", around, accuracy).alias("_around")
    )
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"r.{c}")) for c in by]
    placed = values.alias("v").join(ranges.alias("r"), same).select(
        *[F.col(f"v.{c}") for c in by], "_n",
        F.when(F.col("_value") >= F.col("_around")[0], F.col("_value")).alias("_value"), "_around",
    ).filter(F.col("_value").isNull() | (F.col("_value") <= F.col("_around")[1]))
    counts = placed.groupBy(*by, "_n", "_value").agg(F.count("*").alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*by).orderBy(F.asc_nulls_first("_value")))
    middles = counts.withColumn("_upto", upto).filter(F.col("_value").isNotNull())
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1

    def ranked(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= rank, F.col("_value")))

    return middles.groupBy(*by).agg(((ranked(low) + ranked(high)) / 2).alias(out))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order`` (for example the newest fetch or highest revision).

    Written as ``row_number() == 1`` so Spark inserts a partial group limit before the shuffle:
    each task forwards at most one row per key.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def dense_index(
    df: DataFrame, order: str, by: Sequence[str] = (), out: str = "row_index", buckets: int = 64,
    relative_error: float = 0.001,
) -> DataFrame:
    """0-based position of each row in ascending ``order`` (unique within ``by``), without a
    single global window.

    Rows are cut into ``buckets`` value ranges at approximate quantiles of ``order``; each range
    is numbered by its own window task, and a small table of per-range counts gives the offsets.
    """
    probs = [i / buckets for i in range(1, buckets)]
    splits = sorted(set(df.approxQuantile(order, probs, relative_error))) if probs else []
    bucket = F.lit(0)
    for s in splits:
        bucket = bucket + (F.col(order) > F.lit(s)).cast("int")
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*by, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.select(*by, "_bucket", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    local = Window.partitionBy(*by, "_bucket").orderBy(order)
    numbered = keyed.withColumn("_local", F.row_number().over(local) - 1)
    return (
        numbered.join(F.broadcast(offsets), [*by, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )
