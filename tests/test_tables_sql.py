"""Review, listing and quake reports agree with their reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import fingerprint_key, flag_above, flag_keywords, log_bucket
from quarry.plans import listings, quakes, reviews
from tests.sqlcheck import assert_same

CASES = [
    (reviews.qualified_reviews, reviews.QUALIFIED_REVIEWS_SQL),
    (reviews.review_category_ratings, reviews.REVIEW_CATEGORY_RATINGS_SQL),
    (listings.listing_cleaning, listings.LISTING_CLEANING_SQL),
    (listings.brand_fingerprint_clusters, listings.BRAND_FINGERPRINT_CLUSTERS_SQL),
    (quakes.quake_latest_revisions, quakes.QUAKE_LATEST_REVISIONS_SQL),
    (quakes.province_year_counts, quakes.PROVINCE_YEAR_COUNTS_SQL),
    (quakes.province_total_bands, quakes.PROVINCE_TOTAL_BANDS_SQL),
    (quakes.province_year_unpivot, quakes.PROVINCE_YEAR_UNPIVOT_SQL),
    (quakes.quake_count_extents, quakes.QUAKE_COUNT_EXTENTS_SQL),
    (quakes.province_lookup_buckets, quakes.PROVINCE_LOOKUP_BUCKETS_SQL),
    (quakes.province_drill_down, quakes.PROVINCE_DRILL_DOWN_SQL),
    (quakes.region_year_pivot, quakes.REGION_YEAR_PIVOT_SQL),
    (quakes.yearly_magnitude_series, quakes.YEARLY_MAGNITUDE_SERIES_SQL),
    (quakes.series_rescaled, quakes.SERIES_RESCALED_SQL),
    (quakes.quake_deaths_by_region_year, quakes.QUAKE_DEATHS_BY_REGION_YEAR_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_root, fn, sql, sf):
    tables = os.path.join(data_root, sf)
    df = fn(spark, tables)
    if sf == "odd" and fn is quakes.quake_latest_revisions:
        # The odd tables repeat (event_id, revision) with differing rows, so only the chosen
        # revision per event is determined.
        df = df.select("event_id", "revision")
        sql = f"SELECT event_id, revision FROM ({sql})"
    assert_same(df, sql, tables)


def test_flags_and_buckets(spark):
    df = spark.createDataFrame(
        [("100", "Wholesale lot", 0), ("100.5", None, 1), ("n/a", "plain", 3), (None, "OFFERING", 100),
         ("$45.00", "x", 9020)],
        "price string, description string, total int",
    )
    rows = df.select(
        flag_above(F.col("price")).alias("hi"), flag_keywords(F.col("description")).alias("offer"),
        log_bucket(F.col("total")).alias("bucket"),
    ).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1), (1, None, 1), (None, 0, 2), (None, 1, 5),
                                        (None, 0, 8)]


def test_fingerprint_examples(spark):
    df = spark.createDataFrame([("Paris",), ("PA-RIS",), ("pa ris",), ("é",), ("Čöé",)], "v string")
    keys = [r[0] for r in df.select(fingerprint_key(F.col("v"))).collect()]
    assert keys[:3] == ["arispari"] * 3
    assert keys[3] == "e" and keys[4] == "cooe"


def test_quake_upsert_ignores_older_revision(spark, scratch_dir):
    cols = ", ".join(
        ["event_id bigint", "revision int", "occurred_at timestamp", "reported_at timestamp",
         "province string", "region string", "magnitude double", "deaths int"]
    )
    from quarry.sources.keyed import merge_keyed, read_keyed

    newer = spark.createDataFrame(
        [(1, 1, None, None, "A", "Coast", 6.1, 3)], cols)
    older = spark.createDataFrame(
        [(1, 0, None, None, "A", "Coast", 5.0, 0), (2, 0, None, None, "B", "Coast", 4.0, None)], cols)
    table = os.path.join(scratch_dir, "events")
    merge_keyed(newer, table, ["event_id"], "revision")
    merge_keyed(older, table, ["event_id"], "revision")
    got = sorted((r.event_id, r.revision, r.magnitude) for r in read_keyed(spark, table).collect())
    assert got == [(1, 1, 6.1), (2, 0, 4.0)]
