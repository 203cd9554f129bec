"""Prepares a table of documents for language-model training, from raw texts to packed sequences.

``run(spark, tables_dir)`` applies the stages of ``STAGES`` one after the other. Each takes
(spark, docs, tables_dir) and returns what it keeps, with the columns of ``documents``; the last
returns where each piece of each document lies in the training sequences. Results are written
between stages, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, language, secrets, simhash
from quarry.llm.queries import language_model, pack_documents
from quarry.session import discard, output_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents in one of the languages that the table names; texts without letters go."""
    found = language.predicted_language(F.col("text"), language_model(docs))
    return docs.where(found["score"] >= 0.5)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with a number, ``row``, that tells repeated rows apart.

    Rows of files are named by their place there, which stays the same however the files are read.
    """
    doc = F.struct(*docs.columns).alias("doc")
    try:
        return docs.select(doc, F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index").alias("row"))
    except AnalysisException:  # not read from files
        return docs.select(doc, F.monotonically_increasing_id().alias("row"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that of the least ``doc_id``."""
    rows = _numbered(docs)
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row").alias("key")
    found = simhash.near_duplicates(rows.select(key, "doc.text"), key="key")
    extra = found.where("key <> component_id").select("key.row")
    return rows.join(extra, "row", "left_anti").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.leaked_items(F.col("text"), benchmark)) == 0)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps all documents and replaces the credentials in them."""
    found = secrets.with_secrets(docs.select("text", F.struct(*docs.columns).alias("doc")))
    clean = found.select("doc", secrets.redacted(F.col("text"), F.col("secrets")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the result of the last."""
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            discard(spark, before)
        before = path
    return docs
