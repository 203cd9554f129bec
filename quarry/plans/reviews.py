"""Product review reports: qualified reviews and the best-rated categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import top_k
from quarry.session import checkpointed, output_dir
from quarry.sources.sinks import write_delimited
from quarry.sources.tables import read_table


def qualified(reviews: DataFrame, min_len: int = 100, min_votes: int = 30) -> DataFrame:
    """Long (code points), verified ('Y' exactly) and much-voted reviews; repeats kept."""
    return reviews.filter(
        (F.char_length("review_body") >= min_len)
        & (F.col("verified_purchase") == F.lit("Y"))
        & (F.col("total_votes") >= min_votes)
    )


def qualified_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualified reviews with the length of their body in code points."""
    rows = qualified(read_table(spark, tables_dir, "reviews"))
    return rows.select(
        "review_id", "product_category", "star_rating", "total_votes",
        F.char_length("review_body").cast("int").alias("body_length"),
    )


def review_category_ratings(spark: SparkSession, tables_dir: str, k: int = 15,
                            out: str | None = None) -> DataFrame:
    """The ``k`` categories with the highest mean rating of qualified reviews, written as TSV
    (category, mean rating) without header."""
    out = out or output_dir(spark, "review_category_ratings")
    means = qualified(read_table(spark, tables_dir, "reviews")).groupBy("product_category").agg(
        F.avg("star_rating").alias("star_rating")
    )
    ranked = top_k(means, [F.desc_nulls_last("star_rating"), F.asc("product_category")], k)
    result = checkpointed(ranked.select(F.col("rank").cast("int"), "product_category", "star_rating"))
    write_delimited(result.orderBy("rank").select("product_category", "star_rating"), out,
                    single_file=True)
    return result


def category_rating_sums(reviews: DataFrame) -> DataFrame:
    """Per category: qualified reviews, rated ones and the rating sum (mergeable partials)."""
    return qualified(reviews).groupBy("product_category").agg(
        F.count("*").alias("reviews"),
        F.count("star_rating").alias("rated"),
        F.sum("star_rating").alias("rating_sum"),
    )


_QUALIFIED = "length(review_body) >= 100 AND verified_purchase = 'Y' AND total_votes >= 30"

# Reference SQL (DuckDB dialect) over views named after the tables.

QUALIFIED_REVIEWS_SQL = f"""
SELECT review_id, product_category, star_rating, total_votes,
       CAST(length(review_body) AS INTEGER) AS body_length
FROM reviews WHERE {_QUALIFIED}
"""

REVIEW_CATEGORY_RATINGS_SQL = f"""
WITH m AS (SELECT product_category, avg(star_rating) AS star_rating FROM reviews
           WHERE {_QUALIFIED} GROUP BY product_category)
SELECT CAST(row_number() OVER (ORDER BY star_rating DESC NULLS LAST, product_category)
            AS INTEGER) AS rank, product_category, star_rating
FROM m ORDER BY star_rating DESC NULLS LAST, product_category LIMIT 15
"""

STREAMING_CATEGORY_RATINGS_SQL = f"""
SELECT product_category, count(*) AS reviews, count(star_rating) AS rated,
       avg(star_rating) AS star_rating
FROM reviews WHERE {_QUALIFIED} GROUP BY product_category
"""
