"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (never inference) keeps the column types stable across files and
lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "themes": "id INT, name STRING, parent_id STRING",
    "brick_sets": "set_num STRING, name STRING, year INT, theme_id INT, num_parts INT",
    "brick_parts": "part_num STRING, name STRING, part_cat_id INT, part_material_id INT",
    "set_inventories": (
        "set_num STRING, fetched_at TIMESTAMP, "
        "results ARRAY<STRUCT<quantity: INT, part: STRUCT<part_num: STRING, name: STRING>, "
        "color: STRUCT<rgb: STRING>>>"
    ),
    "interactions": "answerer BIGINT, questioner BIGINT, ts BIGINT",
    "edge_lines": "line STRING",
    "reviews": (
        "marketplace STRING, customer_id STRING, review_id STRING, product_id STRING, "
        "product_parent STRING, product_title STRING, product_category STRING, "
        "star_rating DOUBLE, helpful_votes INT, total_votes INT, vine STRING, "
        "verified_purchase STRING, review_headline STRING, review_body STRING, review_date STRING"
    ),
    "star_samples": (
        "sample_id BIGINT, f0 DOUBLE, f1 DOUBLE, f2 DOUBLE, f3 DOUBLE, f4 DOUBLE, "
        "f5 DOUBLE, f6 DOUBLE, f7 DOUBLE, y INT"
    ),
    "product_listings": "listing_id BIGINT, brand STRING, price STRING, description STRING",
    "provinces": "province STRING, region STRING, area_km2 DOUBLE",
    "quake_events": (
        "event_id BIGINT, revision INT, occurred_at TIMESTAMP, reported_at TIMESTAMP, "
        "province STRING, region STRING, magnitude DOUBLE, deaths INT"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of one table under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv_typed(
    spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False,
    null_value: str = "null",
) -> DataFrame:
    """Delimited text into a declared schema; ``null_value`` cells become NULL.

    Quoting is switched off for tab-separated input, where a stray quote would otherwise swallow
    the following fields. Texts that were written with escapes are read by ``sinks.unescaped``.
    """
    reader = spark.read.schema(schema).option("header", header).option("nullValue", null_value)
    if sep == "\t":
        reader = reader.option("quote", "")
    return reader.option("sep", sep).csv(path)


def read_csv_header(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header line; numeric columns are typed by ``schema`` or, without one, by
    inference (names such as ``8.0+`` are kept and need backticks in expressions)."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def read_json_responses(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Saved API responses (one JSON document per file) with a declared nested schema; the
    file each response came from is kept as ``source_file``."""
    return (
        spark.read.schema(schema).option("multiLine", True).json(path)
        .select("*", "_metadata.file_path")
        .withColumnRenamed("file_path", "source_file")
    )


def register_views(spark: SparkSession, **frames: DataFrame) -> list[str]:
    """Register each DataFrame as a temporary view under its keyword name, replacing any view
    of that name, so the tables can be queried with ``spark.sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)
