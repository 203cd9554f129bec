"""Interaction-graph queries agree with their reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import interactions as q
from tests.sqlcheck import assert_same, duck_rows

CASES = [
    (q.interactions_load, q.INTERACTIONS_LOAD_SQL),
    (q.top_answerers, q.TOP_ANSWERERS_SQL),
    (q.top_askers, q.TOP_ASKERS_SQL),
    (q.top_interaction_pairs, q.TOP_INTERACTION_PAIRS_SQL),
    (q.monthly_interactions, q.MONTHLY_INTERACTIONS_SQL),
    (q.top_active_users, q.TOP_ACTIVE_USERS_SQL),
    (q.interaction_node_degrees, q.INTERACTION_NODE_DEGREES_SQL),
    (q.interaction_pair_reciprocity, q.INTERACTION_PAIR_RECIPROCITY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_root, fn, sql, sf):
    tables = os.path.join(data_root, sf)
    assert_same(fn(spark, tables), sql, tables)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_monthly_active_users_within_five_percent(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    _, exact = duck_rows(
        """
        WITH v AS (SELECT * FROM interactions WHERE answerer IS NOT NULL
                   AND questioner IS NOT NULL AND answerer <> questioner AND ts IS NOT NULL),
        u AS (SELECT year(to_timestamp(ts)) y, month(to_timestamp(ts)) m, answerer AS usr FROM v
              UNION ALL SELECT year(to_timestamp(ts)), month(to_timestamp(ts)), questioner FROM v)
        SELECT y, m, count(DISTINCT usr) FROM u GROUP BY y, m
        """,
        tables,
    )
    got = {(r.year, r.month): r.approx_users
           for r in q.monthly_active_users_approx(spark, tables).collect()}
    assert len(got) == len(exact)
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n


def test_valid_rows_drop_self_and_null(spark):
    df = spark.createDataFrame(
        [(1, 2, 10), (2, 2, 11), (None, 3, 12), (3, 1, None)], "answerer bigint, questioner bigint, ts bigint"
    )
    from quarry.operators.graph import drop_self_loops

    rows = drop_self_loops(df, "answerer", "questioner").orderBy("answerer").collect()
    assert [(r.answerer, r.questioner) for r in rows] == [(1, 2), (3, 1)]
    assert df.filter(F.col("ts").isNull()).count() == 1
