"""Hierarchy roots, triangles, components, medians and the term index against plain Python."""

from __future__ import annotations

import itertools
import os
import random
import statistics
from collections import defaultdict

import pytest

from quarry.operators.components import component_sizes, connected_components
from quarry.operators.graph import triangles, undirected_simple
from quarry.operators.hierarchy import roots_of_all
from quarry.operators.relational import group_medians
from quarry.operators.text import indexed_prefix, token_index, write_term_index
from quarry.plans import catalog, edges, interactions, inventory, listings, quakes
from tests.sqlcheck import assert_same

CASES = [
    (catalog.theme_release_timeline, catalog.THEME_RELEASE_TIMELINE_SQL),
    (quakes.quake_catalogue_history, quakes.QUAKE_CATALOGUE_HISTORY_SQL),
    (interactions.user_clustering, interactions.USER_CLUSTERING_SQL),
    (interactions.user_retention_cohorts, interactions.USER_RETENTION_COHORTS_SQL),
    (listings.brand_price_report, listings.BRAND_PRICE_REPORT_SQL),
    (inventory.set_inventory_reconciliation, inventory.SET_INVENTORY_RECONCILIATION_SQL),
    (inventory.parts_used_together, inventory.PARTS_USED_TOGETHER_SQL),
    (inventory.part_search_usage, inventory.PART_SEARCH_USAGE_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_root, fn, sql, tables):
    folder = os.path.join(data_root, tables)
    assert_same(fn(spark, folder), sql, folder)


def test_roots_are_found_over_any_number_of_levels(spark):
    rows = [(1, None), (2, ""), *((i, str(i - 1)) for i in range(11, 40)), (10, "1")]  # a chain of 30 levels
    rows += [(50, "51"), (51, "52"), (52, "50"), (53, "50"), (60, "999"), (61, "60"), (62, "none"), (63, "63"), (70, "2")]
    found = roots_of_all(spark.createDataFrame(rows, "id int, parent_id string")).collect()
    assert sorted(map(tuple, found)) == sorted([(1, 1), (2, 2), (70, 2), *((i, 1) for i in range(10, 40))])


def neighbours_of(pairs: list) -> dict:
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


@pytest.fixture(scope="module")
def pairs() -> list:
    """A hub linked with everyone, random links, self-links, repeats and separate parts."""
    pick = random.Random(5)
    found = [(0, i) for i in range(1, 60)] + [(pick.randrange(60), pick.randrange(60)) for _ in range(300)]
    found += [(100 + i, 101 + i) for i in range(40)] + [(200, 200), (-5, -6), (-6, -5), *found[:20]]
    return found


def test_triangles_match_all_triples(spark, pairs):
    near = neighbours_of(pairs)
    expected = {(n, len(to), sum(b in near[a] for a, b in itertools.combinations(to, 2))) for n, to in near.items()}
    simple = undirected_simple(spark.createDataFrame(pairs, "src long, dst long"))
    for hubs in (0, 3, 1000):
        assert {tuple(r) for r in triangles(simple, hubs).collect()} == expected


def test_links_to_hubs_are_not_shuffled_to_them(spark):
    rows = [(0, i) for i in range(1, 2000)] + [(1, i) for i in range(2, 2000)]  # everyone is linked with two hubs
    found = triangles(undirected_simple(spark.createDataFrame(rows, "src long, dst long")), hubs=2)
    assert {tuple(r) for r in found.filter("node < 3").collect()} == {(0, 1999, 1998), (1, 1999, 1998), (2, 2, 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.count("rightHint=(strategy=broadcast)") >= 2


@pytest.mark.parametrize("large", [1_000_000, 10])
def test_components_match_a_search(spark, pairs, large):
    near, expected = neighbours_of(pairs), set()
    for start in near:
        reached, rest = {start}, [start]
        while rest:
            new = near[rest.pop()] - reached
            reached |= new
            rest += new
        expected.add((start, min(reached), len(reached)))
    found = component_sizes(connected_components(spark.createDataFrame(pairs, "a long, b long")), large)
    assert {(r["node"], r["component"], r["size"]) for r in found.collect()} == expected


def test_every_node_of_the_edge_list_has_a_component(spark, scratch_dir):
    lines = ["% comment", "1 2 5", "2\t3\t1", "7 7 1", "-4 9", "x 1 2", "", "3 1 1"]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{scratch_dir}/edge_lines.parquet")
    found = {tuple(r) for r in edges.edge_graph_components(spark, scratch_dir).collect()}
    assert found == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 1), (-4, -4, 2), (9, -4, 2)}


def test_medians_are_exact(spark):
    pick = random.Random(3)
    groups = {"one": [5.0], "two": [1.0, 2.0], "ties": [3.0] * 9 + [4.0] * 9, None: [-1.0, 0.0, 8.0, 9.0],
              "large": [round(pick.gauss(0, 100), 2) for _ in range(30_001)],
              "even": [pick.random() for _ in range(30_000)], "none": []}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    found = group_medians(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], "v").collect()
    assert {r["g"]: r["median"] for r in found} == {g: statistics.median(v) for g, v in groups.items() if v}


def test_prefix_search_skips_other_terms(spark, scratch_dir):
    names = [(str(i), f"{'Mini' if i % 50 == 0 else 'plain'}{i} brick, Gemini mini{i % 7}") for i in range(500)]
    index = token_index(spark.createDataFrame(names, "part_num string, name string"), "part_num", "name")
    path = write_term_index(index, f"{scratch_dir}/terms")
    table = spark.read.parquet(path)
    found = indexed_prefix(table, "part_num", "mini")
    assert {tuple(r) for r in found.collect()} == {(str(i), 0 if i % 50 == 0 else 3) for i in range(500)}
    plan = found._jdf.queryExecution().toString()
    assert "StringStartsWith(term,mini)" in plan


def test_late_reports_change_no_earlier_month(spark, scratch_dir):
    import datetime as dt

    def report(event: int, revision: int, month: int, deaths: int | None) -> tuple:
        at = dt.datetime(2012, month, 1)
        return event, revision, at, at, "A", None, 5.0, deaths

    columns = ("event_id bigint, revision int, occurred_at timestamp, reported_at timestamp, province string, "
               "region string, magnitude double, deaths int")
    rows = [report(1, 0, 1, 3), report(1, 2, 3, 5), report(1, 1, 6, 9), report(2, 0, 3, None), report(2, 0, 3, None)]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/quake_events.parquet")
    found = [(r[0].month, *r[1:]) for r in quakes.quake_catalogue_history(spark, scratch_dir).orderBy("as_of").collect()]
    assert found == [(2, 1, 0, 3), (3, 1, 0, 3), (4, 2, 1, 5), (5, 2, 1, 5), (6, 2, 1, 5), (7, 2, 1, 5)]
