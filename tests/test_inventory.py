"""Inventory flattening, latest fetches and the set-part graph."""

from __future__ import annotations

import os
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from quarry.operators.graph import average_degree, bfs_distance_stats, undirected_simple
from quarry.plans import inventory as q
from quarry.sources.tables import SCHEMAS, table_path
from tests.sqlcheck import assert_same, duck_rows

CASES = [
    (q.inventory_lines, q.INVENTORY_LINES_SQL),
    (q.latest_set_inventory, q.LATEST_SET_INVENTORY_SQL),
    (q.top_parts_per_set, q.TOP_PARTS_PER_SET_SQL),
    (q.brick_graph_edges, q.BRICK_GRAPH_EDGES_SQL),
    (q.brick_graph_vertices, q.BRICK_GRAPH_VERTICES_SQL),
    (q.brick_graph_average_degree, q.BRICK_GRAPH_AVERAGE_DEGREE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_root, fn, sql, sf):
    tables = os.path.join(data_root, sf)
    assert_same(fn(spark, tables), sql, tables)


def test_only_repeated_responses_are_shuffled(spark, scratch_dir):
    def line(part):
        return (1, (part, None), None)

    rows = [("a", 1, [line("x"), line("y")]), ("a", 2, [line("x")]), ("b", 1, [line("z"), None]), ("c", 1, []), ("d", 1, None)]
    rows += [rows[0], rows[0], ("e", None, [line("x")]), ("e", None, [line("x"), line("y")]), (None, 1, [line("x")])]
    spark.createDataFrame(rows, SCHEMAS["set_inventories"].replace("TIMESTAMP", "INT")).withColumn(
        "fetched_at", F.timestamp_seconds("fetched_at")
    ).write.parquet(table_path(scratch_dir, "set_inventories"))
    found = q.inventory_lines(spark, scratch_dir)
    assert Counter((r.set_num, r.fetched_at and r.fetched_at.second, r.line_no, r.part_num) for r in found.collect()) == Counter([
        ("a", 1, 0, "x"), ("a", 1, 1, "y"), ("a", 2, 0, "x"), ("b", 1, 0, "z"), ("b", 1, 1, None),
        ("e", None, 0, "x"), ("e", None, 1, "y"), (None, 1, 0, "x"),
    ])
    once = found._jdf.queryExecution().optimizedPlan().children().head()
    assert "LeftAnti" in once.toString() and "line_no" not in "".join(
        text for text in once.toString().splitlines() if "Aggregate" in text
    )


def _brute_force(pairs):
    adj: dict = {}
    for u, v in pairs:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    n_pairs, total, longest = 0, 0, 0
    for s in adj:
        seen = {s: 0}
        todo = deque([s])
        while todo:
            x = todo.popleft()
            for y in adj[x]:
                if y not in seen:
                    seen[y] = seen[x] + 1
                    todo.append(y)
        for node, d in seen.items():
            if node != s:
                n_pairs += 1
                total += d
                longest = max(longest, d)
    return n_pairs, total, longest


def test_path_and_edge_example(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("d", "e"), ("b", "a")], "src string, dst string"
    )
    simple = undirected_simple(edges)
    row = bfs_distance_stats(spark, simple).first()
    assert (row.pairs, row.sum_dist, row.max_dist) == (8, 10, 2)
    deg = average_degree(simple).first()
    assert (deg.nodes, deg.edges, deg.average_degree) == (5, 3, 1.2)


def test_empty_graph_has_zero_diameter(spark):
    simple = spark.createDataFrame([], "u string, v string")
    row = bfs_distance_stats(spark, simple).first()
    assert (row.pairs, row.max_dist) == (0, 0)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distances_match_brute_force(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    _, pairs = duck_rows(
        "WITH " + q._CHOSEN_SQL + " SELECT DISTINCT source, target FROM edges", tables
    )
    n_pairs, total, longest = _brute_force(pairs)
    assert q.brick_graph_diameter(spark, tables).first().diameter == longest
    row = q.brick_graph_average_path_length(spark, tables).first()
    assert row.pairs == n_pairs
    if n_pairs:
        assert row.average_path_length == pytest.approx(total / n_pairs)
    sampled = q.brick_graph_sampled_distances(spark, tables).first()
    assert sampled.diameter_lower_bound <= longest
    assert sampled.pairs <= n_pairs
    few = q.brick_graph_sampled_distances(spark, tables, most_sources=3).first()
    assert few.sampled_sources == min(3, len({node for pair in pairs for node in pair}))


def test_latest_inventory_upsert_is_idempotent(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    table = os.path.join(scratch_dir, "inventory")
    first = sorted(map(tuple, q.latest_set_inventory(spark, tables, table).collect()))
    again = sorted(map(tuple, q.latest_set_inventory(spark, tables, table).collect()))
    assert first == again
