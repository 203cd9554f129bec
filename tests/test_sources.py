"""Readers and writers: write-then-read round trips and edge-line parsing."""

from __future__ import annotations

import json
import os
from datetime import date

from pyspark.sql import functions as F

from quarry.functions import year_start
from quarry.sources.edges import line_kind_counts, parse_edges, read_edge_list
from quarry.sources.sinks import export_graph, write_delimited
from quarry.sources.tables import (
    SCHEMAS, read_csv_header, read_csv_typed, read_json_responses, register_views,
)


def test_edge_lines_parse_odd_lines(spark, scratch_dir):
    # Made-up edge-list text with comments, junk and a trailing timestamp field.
    path = os.path.join(scratch_dir, "edges.txt")
    with open(path, "w") as fh:
        fh.write("% header\n1\t2\t5\n 3 4 -1 1700000000\n\n   \nn/a n/a\n5 6\n7\t\t\n"
                 "99999999999999999999 1 1\n8 9 1.5\n%% more\n")
    lines = read_edge_list(spark, path)
    got = sorted(tuple(r) for r in parse_edges(lines).collect())
    assert got == [(1, 2, 5), (3, 4, -1), (5, 6, None), (8, 9, None)]
    counts = {r.kind: r.lines for r in line_kind_counts(lines).collect()}
    assert counts == {"edge": 4, "comment": 2, "malformed": 5}
    assert sum(counts.values()) == lines.count()


def test_delimited_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a b", 2.5), (2, None, None)], "k int, name string, v double")
    out = os.path.join(scratch_dir, "tsv")
    write_delimited(df, out, sep="\t")
    back = read_csv_typed(spark, out, "k int, name string, v double", sep="\t", null_value="")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [(1, "a b", 2.5), (2, None, None)]


def test_csv_header_inference(spark, scratch_dir):
    path = os.path.join(scratch_dir, "series.csv")
    with open(path, "w") as fh:
        fh.write("year,8.0+,label\n2000,3,x\n2001,5,y\n")
    df = read_csv_header(spark, path)
    assert df.columns == ["year", "8.0+", "label"]
    assert df.agg(F.sum("`8.0+`")).first()[0] == 8


def test_json_responses_keep_source(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "json")
    os.makedirs(folder)
    # Made-up saved response of an inventory API.
    doc = {"results": [{"quantity": 2, "part": {"part_num": "3001", "name": "Brick 2 x 4"},
                        "color": {"rgb": "C91A09"}}]}
    with open(os.path.join(folder, "10231-1.json"), "w") as fh:
        json.dump(doc, fh)
    schema = "results " + SCHEMAS["set_inventories"].split("results ", 1)[1]
    df = read_json_responses(spark, folder, schema)
    row = df.select(F.col("results")[0]["part"]["part_num"].alias("p"), "source_file").first()
    assert row.p == "3001" and row.source_file.endswith("10231-1.json")


def test_export_graph_and_views(spark, scratch_dir):
    v = spark.createDataFrame([("a", 0), ("b", 1)], "id string, r int")
    e = spark.createDataFrame([("a", "b", 3)], "source string, target string, weight int")
    out = export_graph(v, e, os.path.join(scratch_dir, "g"), fmt="csv")
    assert spark.read.option("header", True).csv(f"{out}/edges").count() == 1
    register_views(spark, verts=v)
    assert spark.sql("SELECT count(*) FROM verts").first()[0] == 2


def test_text_output_keeps_spaces_and_empty_strings(spark, scratch_dir):
    from quarry.sources.sinks import write_delimited

    rows = [(" pad ", 1), ("", 2), ("a 'b' \"c\"", 3)]
    write_delimited(spark.createDataFrame(rows, "name string, n int").coalesce(1), f"{scratch_dir}/text")
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/text").collect()) == sorted(
        f"{name}\t{n}" for name, n in rows
    )


def test_text_output_survives_tabs_and_line_ends(spark, scratch_dir):
    from quarry.sources.sinks import unescaped, write_delimited

    # Made up to hold every character that ends a field or a row, and what stands for them.
    rows = [(i, text) for i, text in enumerate(["a\tb", "c\nd\r\n", "\\t is no tab", "\\\\n", "\\", "\\\t\\", "plain"])]
    write_delimited(spark.createDataFrame(rows, "n int, name string"), f"{scratch_dir}/tsv")
    back = read_csv_typed(spark, f"{scratch_dir}/tsv", "n int, name string", sep="\t", null_value="")
    assert sorted(map(tuple, back.select("n", unescaped(F.col("name"))).collect())) == rows


def test_merge_rewrites_only_what_changes(spark, scratch_dir):
    from quarry.sources.keyed import merge_keyed, read_keyed

    def files() -> set:
        return {(at, name) for at, _, names in os.walk(table) for name in names if name.endswith(".parquet")}

    def merge(rows: list) -> list:
        return merge_keyed(spark.createDataFrame(rows, "v int, k long, x string"), table, ["k"], "v", 16)

    table = f"{scratch_dir}/table"
    assert merge([(0, i, "first") for i in range(300)] + [(1, None, "unnamed"), (None, 3, "no version")]) == list(range(16))
    before = files()
    assert merge([(0, 5, "same version"), (-1, 6, "late"), (1, None, "again")]) == [] and files() == before
    changed = merge([(2, 3, "new"), (1, 3, "old"), (0, 900, "added")])
    assert 1 <= len(changed) <= 2 and len(files() - before) == len(before - files()) == len(changed)
    rows = {r["k"]: (r["v"], r["x"]) for r in read_keyed(spark, table).collect()}
    assert len(rows) == 302 == read_keyed(spark, table).count()
    assert rows[3] == (2, "new") and rows[900] == (0, "added") and rows[5] == (0, "first") and rows[None] == (1, "unnamed")


def test_numbers_with_control_characters_are_not_read(spark):
    from pyspark.sql import functions as F
    from quarry.functions import flag_above, parse_long

    rows = spark.createDataFrame([("1\x01", "105\n"), ("-7", " 105 ")], "id string, price string")
    assert [tuple(r) for r in rows.select(parse_long(F.col("id")), flag_above(F.col("price"))).collect()] == [
        (None, None), (-7, 1),
    ]


def test_results_of_two_inputs_stay_apart(spark, data_root):
    from quarry.plans.quakes import quake_latest_revisions

    large = quake_latest_revisions(spark, os.path.join(data_root, "sf0.01"))
    small = quake_latest_revisions(spark, os.path.join(data_root, "sf0.001"))
    assert small.count() < large.count()
    assert small.count() == small.select("event_id").distinct().count()


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch_dir):
    from quarry.plans.streams import streaming_monthly_interactions

    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/interactions.parquet").repartition(3).write.parquet(f"{scratch_dir}/interactions.parquet")
    one, many = (set(map(tuple, streaming_monthly_interactions(spark, d).collect())) for d in (source, scratch_dir))
    assert one == many and one


def test_years_as_their_first_day(spark):
    years = spark.createDataFrame([(1999,), (None,)], "year int")
    assert [r[0] for r in years.select(year_start(F.col("year"))).collect()] == [date(1999, 1, 1), None]
