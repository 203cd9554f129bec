"""Table sinks: Parquet tables, delimited text and graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a Parquet table at ``path`` (replacing what this run wrote there)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _codes(sep: str) -> list[tuple[str, str]]:
    """Characters that would end a field or a row, and what stands for them after a backslash."""
    return [("\n", "n"), ("\r", "r"), (sep, "t")]


def escaped(text: Column, sep: str = "\t") -> Column:
    """``text`` on one line and without ``sep``: line ends become ``\\n`` and ``\\r``, ``sep``
    becomes ``\\t`` and a backslash is doubled."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for character, code in _codes(sep):
        text = F.replace(text, F.lit(character), F.lit(f"\\{code}"))
    return text


def unescaped(text: Column, sep: str = "\t") -> Column:
    """The text that ``escaped`` was given."""
    def plain(part: Column) -> Column:
        for character, code in _codes(sep):
            part = F.replace(part, F.lit(f"\\{code}"), F.lit(character))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def write_delimited(
    df: DataFrame, path: str, sep: str = "\t", header: bool = False, single_file: bool = False,
) -> str:
    """Write ``df`` as delimited text without quoting; texts are ``escaped``, so every row is one line.

    ``single_file`` merges the output into one part file; use it for small results only (top-k
    reports), since it funnels every row through one task.
    """
    texts = {name: escaped(F.col(name), sep) for name, kind in df.dtypes if kind == "string"}
    out = df.withColumns(texts).coalesce(1) if single_file else df.withColumns(texts)
    (
        out.write.mode("overwrite")
        .option("sep", sep)
        .option("header", header)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def bucketed_table(df: DataFrame, path: str, key: str, buckets: int, name: str) -> DataFrame:
    """Write ``df`` to ``path`` hash-bucketed by ``key`` and read it back as the table ``name``.

    Joins and aggregations on ``key`` then read each bucket in place: the table is never
    shuffled again, and, being written to shared storage, it survives the loss of executors.
    """
    spark = df.sparkSession
    (
        df.write.mode("errorifexists")
        .option("path", path)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(name)
    )
    return spark.table(name)


def export_graph(vertices: DataFrame, edges: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a graph as two datasets, ``<path>/vertices`` and ``<path>/edges``, in ``fmt``
    ('parquet' or 'csv' with a header)."""
    for name, df in (("vertices", vertices), ("edges", edges)):
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{path}/{name}")
        else:
            writer.format(fmt).save(f"{path}/{name}")
    return path
