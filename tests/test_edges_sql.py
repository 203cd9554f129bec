"""Edge-list jobs agree with their reference SQL; rank scores follow their worked example."""

from __future__ import annotations

import os

import pytest

from quarry.operators.graph import degree_difference, heaviest_out_edge, pagerank
from quarry.plans import edges as q
from tests.sqlcheck import assert_same

CASES = [
    (q.edge_lines_parse, q.EDGE_LINES_PARSE_SQL),
    (q.heaviest_out_edge, q.HEAVIEST_OUT_EDGE_SQL),
    (q.degree_difference, q.DEGREE_DIFFERENCE_SQL),
    (q.degree_difference_histogram, q.DEGREE_DIFFERENCE_HISTOGRAM_SQL),
    (q.out_degree_max_id, q.OUT_DEGREE_MAX_ID_SQL),
    (q.teleport_weights, q.TELEPORT_WEIGHTS_SQL),
    (q.pagerank_scores, q.PAGERANK_SCORES_SQL),
    (q.pagerank_top10, q.PAGERANK_TOP10_SQL),
    (q.pagerank_top10_25_rounds, q.PAGERANK_TOP10_25_ROUNDS_SQL),
    (q.personalized_pagerank_top10, q.PERSONALIZED_PAGERANK_TOP10_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_root, fn, sql, sf):
    tables = os.path.join(data_root, sf)
    assert_same(fn(spark, tables), sql, tables)


def test_heaviest_edge_ties_and_non_positive(spark):
    edges = spark.createDataFrame(
        [(1, 9, 5), (1, 7, 5), (1, 2, 3), (2, 4, 0)], "src bigint, dst bigint, weight bigint"
    )
    assert [tuple(r) for r in heaviest_out_edge(edges).collect()] == [(1, 7, 5)]


def test_degree_difference_histogram_example(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (3, 3)], "src bigint, dst bigint")
    diffs = {r.node: r.diff for r in degree_difference(edges).collect()}
    assert diffs == {1: 3, 2: -2, 3: -1}


def test_single_edge_one_round(spark):
    edges = spark.createDataFrame([(0, 2)], "src bigint, dst bigint")
    got = {r.node: r.score for r in pagerank(spark, edges, 3, 0.85, 1).collect()}
    assert got[0] == pytest.approx(0.05)
    assert got[1] == pytest.approx(0.05)
    assert got[2] == pytest.approx(0.05 + 0.85 / 3)


def test_rank_job_writes_header(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "ranks")
    q.run_rank_job(spark, "simplified", os.path.join(data_root, "sf0.001", "edge_lines.parquet"),
                   10, 0.85, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out))
                   if f.startswith("part-"))
    lines = text.strip().split("\n")
    assert lines[0] == "node_id\tscore" and len(lines) == 11


@pytest.mark.parametrize("variant", ["simplified", "personalized"])
def test_links_of_busy_sources_are_spread(spark, variant):
    # One source holds half of all edges.
    star = [(0, i) for i in range(1, 301)]
    ring = [(i, i % 300 + 1) for i in range(1, 301)]
    edges = spark.createDataFrame(star + ring, "src bigint, dst bigint")
    teleport = q.teleport_weights_for(q.numbered_nodes(spark, 301)) if variant == "personalized" else None

    def scores(**options):
        found = pagerank(spark, edges, 301, 0.85, 4, teleport, **options)
        return {r.node: r.score for r in found.collect()}

    assert scores(busy_links=100) == pytest.approx(scores())
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("quarry_links")]


def test_ranks_of_sparse_and_text_ids(spark):
    small = spark.createDataFrame([(0, 1), (0, 2), (1, 2), (2, 0)], "src bigint, dst bigint")
    expected = {r.node: r.score for r in q.rank_scores(spark, small).collect()}
    for name in ({0: 7, 1: 10**17, 2: 12}, {0: "a", 1: "b", 2: "c"}):
        kind = "bigint" if name[0] == 7 else "string"
        edges = spark.createDataFrame(
            [(name[r.src], name[r.dst]) for r in small.collect()], f"src {kind}, dst {kind}"
        )
        got = {r.node: r.score for r in q.rank_scores(spark, edges, dense_ids=False).collect()}
        assert got == pytest.approx({name[node]: score for node, score in expected.items()})


def test_ranks_of_no_edges(spark):
    edges = spark.createDataFrame([], "src bigint, dst bigint")
    assert q.rank_scores(spark, edges).count() == 0
