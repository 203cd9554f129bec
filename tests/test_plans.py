"""Physical plans: one shuffle where one is enough, pruned scans, no cartesian products and no
Python evaluation in the relational jobs."""

from __future__ import annotations

import os

import pytest

from quarry.plans import catalog, edges, interactions, inventory, listings, quakes, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


RELATIONAL = [
    catalog.top_root_themes, catalog.root_theme_shares, catalog.running_set_total,
    catalog.minidoll_near_boy, interactions.top_active_users, interactions.top_interaction_pairs,
    interactions.monthly_interactions, interactions.interaction_node_degrees,
    edges.degree_difference, inventory.top_parts_per_set, inventory.brick_graph_edges,
    reviews.qualified_reviews, listings.brand_fingerprint_clusters, quakes.region_year_pivot,
    quakes.province_year_unpivot,
]


@pytest.mark.parametrize("fn", RELATIONAL, ids=[f.__name__ for f in RELATIONAL])
def test_no_cartesian_or_python(spark, data_root, fn):
    plan = _plan(fn(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_single_shuffle_for_endpoint_counts(spark, data_root):
    df = edges.degree_difference(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = interactions.top_answerers(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<answerer:bigint,questioner:bigint>" in plan


def test_top_k_plans_as_take_ordered(spark, data_root):
    plan = _plan(catalog.largest_sets(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_newest_fetch_limits_before_shuffle(spark, data_root):
    from pyspark.sql import functions as F

    from quarry.operators.relational import latest_per_key
    from quarry.sources.tables import read_table

    events = read_table(spark, os.path.join(data_root, "sf0.001"), "quake_events")
    plan = _plan(latest_per_key(events, ["event_id"], [F.desc("revision")]))
    assert "WindowGroupLimit" in plan
