"""Streaming jobs end in the same state as the batch queries, also across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import edges, quakes, reviews, streams
from quarry.plans.streams import STREAMING_MONTHLY_INTERACTIONS_SQL
from quarry.sources.tables import read_table
from quarry.streaming.jobs import (
    category_ratings_stream, degree_difference_stream, monthly_interactions_stream,
    quake_upsert_stream,
)
from tests.sqlcheck import assert_same

CASES = [
    (streams.streaming_degree_difference,
     edges.DEGREE_DIFFERENCE_HISTOGRAM_SQL),
    (streams.streaming_monthly_interactions, STREAMING_MONTHLY_INTERACTIONS_SQL),
    (streams.streaming_category_ratings, reviews.STREAMING_CATEGORY_RATINGS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_final_state_matches_sql(spark, data_root, scratch_dir, fn, sql, sf):
    tables = os.path.join(data_root, sf)
    assert_same(fn(spark, tables, os.path.join(scratch_dir, "state")), sql, tables)


def test_quake_stream_matches_batch(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    got = streams.streaming_quake_upsert(spark, tables, os.path.join(scratch_dir, "state"))
    assert_same(got, quakes.QUAKE_LATEST_REVISIONS_SQL, tables)


def _split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, arriving one after another in ``order``."""
    keyed = df.withColumn("_part", F.abs(F.hash(*order)) % parts)
    for p in range(parts):
        keyed.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


RESTART_CASES = [
    ("edge_lines", degree_difference_stream, ["line"], ["diff"]),
    ("interactions", monthly_interactions_stream, ["answerer", "questioner", "ts"], ["year", "month"]),
    ("reviews", category_ratings_stream, ["review_id"], ["product_category"]),
    ("quake_events", quake_upsert_stream, ["event_id", "revision"], ["event_id"]),
]


@pytest.mark.parametrize("table,job,order,key", RESTART_CASES, ids=[c[0] for c in RESTART_CASES])
def test_restart_resumes_without_loss_or_double_count(spark, data_root, scratch_dir, table, job,
                                                      order, key):
    tables = os.path.join(data_root, "sf0.01")
    staged = os.path.join(scratch_dir, "staged")
    _split_into_files(read_table(spark, tables, table), staged, 4, order)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    state = os.path.join(scratch_dir, "state")
    # First run sees two files, then stops; two more files arrive; the second run resumes.
    for p in range(2):
        _move_part(staged, inbox, p)
    job(spark, inbox, state, "*.parquet", 1)
    for p in range(2, 4):
        _move_part(staged, inbox, p)
    resumed = job(spark, inbox, state, "*.parquet", 1)
    fresh = job(spark, inbox, os.path.join(scratch_dir, "fresh"), "*.parquet")
    a = sorted(map(tuple, resumed.orderBy(*key).collect()))
    b = sorted(map(tuple, fresh.orderBy(*key).collect()))
    assert a == b


def _move_part(staged, inbox, p):
    src = os.path.join(staged, f"part{p}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(inbox, f"p{p}-{name}"))
