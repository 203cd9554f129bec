"""Property tests on generated rows: laws that hold for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.graph import degree_difference, endpoint_counts, value_histogram
from quarry.operators.relational import dense_index, running_total

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

edge_lists = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=60)


@SETTINGS
@given(edge_lists)
def test_degree_differences_sum_to_zero(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    diffs = degree_difference(df)
    assert diffs.agg(F.sum("diff")).first()[0] == 0
    hist = value_histogram(diffs, "diff", "nodes")
    nodes = len({n for e in edges for n in e})
    assert hist.agg(F.sum("nodes")).first()[0] == nodes
    assert hist.agg(F.sum(F.col("diff") * F.col("nodes"))).first()[0] == 0


@SETTINGS
@given(edge_lists, st.integers(1, 7))
def test_counts_survive_repartitioning(spark, edges, parts):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    a = sorted(map(tuple, endpoint_counts(df).collect()))
    b = sorted(map(tuple, endpoint_counts(df.repartition(parts)).collect()))
    assert a == b


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(1990, 2000)), min_size=1, max_size=40))
def test_running_total_ends_at_non_null_count(spark, years):
    df = spark.createDataFrame([(y,) for y in years], "year int")
    counts = df.groupBy("year").agg(F.count("year").alias("n"))
    rows = running_total(counts, "year", "n").orderBy("year").collect()
    values = [r.running_total for r in rows]
    assert values == sorted(set(values))
    assert (values[-1] if values else 0) == sum(1 for y in years if y is not None)


@SETTINGS
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=80, unique=True),
       st.integers(1, 6))
def test_dense_index_is_rank(spark, keys, buckets):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r.row_index for r in dense_index(df, "k", buckets=buckets).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from([2010, 2011, 2012]),
                          st.integers(0, 9)), min_size=1, max_size=30))
def test_pivot_undoes_unpivot(spark, cells):
    long = spark.createDataFrame(cells, "p string, year int, n int").groupBy("p", "year").agg(
        F.sum("n").alias("n"))
    wide = long.groupBy("p").pivot("year", [2010, 2011, 2012]).agg(F.first("n"))
    back = wide.unpivot(["p"], ["2010", "2011", "2012"], "year", "n").filter(F.col("n").isNotNull())
    a = sorted((r.p, int(r.year), r.n) for r in back.collect())
    b = sorted((r.p, r.year, r.n) for r in long.collect())
    assert a == b
