"""Catalogue reports agree with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from quarry.plans import catalog as c
from quarry.sources.tables import read_table
from tests.sqlcheck import assert_same

CASES = [
    (c.root_themes, c.ROOT_THEMES_SQL),
    (c.top_root_themes, c.TOP_ROOT_THEMES_SQL),
    (c.root_theme_shares, c.ROOT_THEME_SHARES_SQL),
    (c.subtheme_set_counts, c.SUBTHEME_SET_COUNTS_SQL),
    (c.sets_per_year, c.SETS_PER_YEAR_SQL),
    (c.mean_sets_per_year, c.MEAN_SETS_PER_YEAR_SQL),
    (c.running_set_total, c.RUNNING_SET_TOTAL_SQL),
    (c.largest_sets, c.LARGEST_SETS_SQL),
    (c.part_token_index, c.PART_TOKEN_INDEX_SQL),
    (c.part_prefix_count, c.PART_PREFIX_COUNT_SQL),
    (c.minidoll_near_boy, c.MINIDOLL_NEAR_BOY_SQL),
    (c.minidoll_near_girl, c.MINIDOLL_NEAR_GIRL_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_root, fn, sql, sf):
    tables = os.path.join(data_root, sf)
    assert_same(fn(spark, tables), sql, tables)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_load_keeps_keyed_rows_and_sets_others_aside(spark, data_root, scratch_dir, sf):
    tables = os.path.join(data_root, sf)
    counts = {r.table_name: r for r in c.load_catalog_tables(spark, tables, scratch_dir).collect()}
    assert set(counts) == set(c.CATALOG_KEYS)
    for name, key in c.CATALOG_KEYS.items():
        source = read_table(spark, tables, name)
        loaded = spark.read.parquet(f"{scratch_dir}/{name}")
        rejected = spark.read.parquet(f"{scratch_dir}/quarantine/{name}")
        for found, expected in ((loaded, source.where(f"{key} IS NOT NULL")), (rejected, source.where(f"{key} IS NULL"))):
            assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
        row = counts[name]
        assert (row.rows_read, row.rows_loaded, row.rows_rejected) == (
            source.count(), loaded.count(), rejected.count()
        )
