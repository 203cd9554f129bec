"""Product listing cleaning: brand filling, price and promotion flags, brand spelling clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import fingerprint_key, flag_above, flag_keywords, plain_number
from quarry.operators.relational import group_medians
from quarry.sources.tables import read_table


def listing_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand filled with 'Unbranded' when NULL, a high-price flag and a promotion flag."""
    listings = read_table(spark, tables_dir, "product_listings")
    return listings.select(
        "listing_id",
        F.coalesce(F.col("brand"), F.lit("Unbranded")).alias("brand"),
        flag_above(F.col("price"), 100.0).alias("high_priced"),
        flag_keywords(F.col("description")).alias("has_offer"),
    )


def fingerprint_clusters(values: DataFrame, col: str) -> DataFrame:
    """Spelling clusters of a text column by bigram fingerprint.

    One row per distinct value: its key, the canonical spelling of its cluster (the value with
    most rows, ties to the smallest), the number of variants and the value's own row count.
    The rows are first counted per distinct value (map-side partial aggregation), so the
    per-cluster window only sees distinct spellings.
    """
    counts = values.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n_rows"))
    keyed = counts.withColumn("cluster_key", fingerprint_key(F.col(col)))
    cluster = Window.partitionBy("cluster_key")
    best = F.min_by(F.col(col), F.struct(-F.col("n_rows"), F.col(col))).over(cluster)
    return keyed.select(
        F.col(col).alias("brand"),
        "cluster_key",
        best.alias("canonical"),
        F.count("*").over(cluster).alias("variants"),
        "n_rows",
    )


def brand_fingerprint_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of brand names grouped by bigram fingerprint."""
    return fingerprint_clusters(read_table(spark, tables_dir, "product_listings"), "brand")


def brand_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, median price, high prices and promotions per brand, all its spellings together.

    Listings without a brand are 'Unbranded'. Only plain decimal numbers count as prices.
    """
    listings = read_table(spark, tables_dir, "product_listings")
    spellings = fingerprint_clusters(listings, "brand").select("brand", "canonical")
    rows = listings.join(spellings, "brand", "left").select(
        F.coalesce("canonical", F.lit("Unbranded")).alias("brand"), plain_number(F.col("price")).alias("price"),
        flag_keywords(F.col("description")).alias("has_offer"),
    )
    totals = rows.groupBy("brand").agg(
        F.count("*").alias("listings"), F.count("price").alias("priced"),
        F.count_if(F.col("price") > 100).alias("high_priced"), F.count_if(F.col("has_offer") == 1).alias("with_offer"),
    )
    return totals.join(group_medians(rows, ["brand"], "price", "median_price"), "brand", "left").select(
        "brand", "listings", "priced", "median_price", "high_priced", "with_offer"
    )


# Reference SQL (DuckDB dialect) over views named after the tables.

LISTING_CLEANING_SQL = """
SELECT listing_id, coalesce(brand, 'Unbranded') AS brand,
       CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(CAST(trim(price) AS DOUBLE) > 100 AS INTEGER) END AS high_priced,
       CASE WHEN description IS NOT NULL THEN CAST(
            contains(lower(description), 'discount') OR contains(lower(description), 'offer')
            OR contains(lower(description), 'sale') AS INTEGER) END AS has_offer
FROM product_listings
"""

BRAND_FINGERPRINT_CLUSTERS_SQL = """
WITH c AS (SELECT brand, count(*) AS n_rows FROM product_listings WHERE brand IS NOT NULL
           GROUP BY brand),
k AS (SELECT brand, n_rows,
             regexp_replace(strip_accents(lower(brand)), '[^\\p{L}\\p{N}]', '', 'g') AS s FROM c),
f AS (SELECT brand, n_rows,
             CASE WHEN length(s) < 2 THEN s
                  ELSE array_to_string(list_sort(list_distinct(
                         [substr(s, i, 2) FOR i IN range(1, length(s))])), '') END AS cluster_key
      FROM k)
SELECT brand, cluster_key,
       first(brand ORDER BY n_rows DESC, brand) OVER (PARTITION BY cluster_key) AS canonical,
       count(*) OVER (PARTITION BY cluster_key) AS variants, n_rows
FROM f
"""

BRAND_PRICE_REPORT_SQL = f"""
WITH b AS ({BRAND_FINGERPRINT_CLUSTERS_SQL}),
l AS (SELECT coalesce(canonical, 'Unbranded') AS brand, description,
             CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS p
      FROM product_listings LEFT JOIN b USING (brand))
SELECT brand, count(*) AS listings, count(p) AS priced, median(p) AS median_price,
       count(*) FILTER (WHERE p > 100) AS high_priced,
       count(*) FILTER (WHERE regexp_matches(lower(description), 'discount|offer|sale')) AS with_offer
FROM l GROUP BY brand
"""
