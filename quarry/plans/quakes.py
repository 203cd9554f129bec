"""Quake catalogue: current revision per event, counts by province and year, and chart series.

Reports are revised: each event's row with the highest revision is current. Provinces are
matched case-insensitively after trimming and reported in the spelling of ``provinces``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import band_of_total, log_bucket, log_value, utc_date
from quarry.operators.relational import latest_per_key, rank_small
from quarry.session import output_dir
from quarry.sources.keyed import merge_keyed, read_keyed
from quarry.sources.tables import read_table

YEARS = (2010, 2011, 2012, 2013, 2014, 2015)
REGIONS = ("Coast", "Highlands", "Interior", "Lowlands")
EVENT_COLUMNS = ["event_id", "revision", "occurred_at", "reported_at", "province", "region",
                 "magnitude", "deaths"]


def current_events(events: DataFrame) -> DataFrame:
    """The highest-revision row of every event."""
    return latest_per_key(events, ["event_id"], [F.desc("revision")])


def quake_latest_revisions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the reports into an event table keyed by event id: a higher revision replaces
    the current row, an older or repeated one changes nothing."""
    table = table or output_dir(spark, "quake_latest_revisions")
    events = read_table(spark, tables_dir, "quake_events")
    merge_keyed(events, table, ["event_id"], "revision")
    return read_keyed(spark, table).select(*EVENT_COLUMNS)


def quake_catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the catalogue showed at the start of each month: events, revised events and deaths.

    A report counts from the first month start after it came in. Per event only the reports that
    replace the current row matter, and each adds what it changes to the totals; the totals of a
    month are the sums of all changes up to then. A lower revision that comes late changes nothing.
    """
    reports = read_table(spark, tables_dir, "quake_events").filter(F.col("reported_at").isNotNull())
    as_of = F.add_months(F.trunc(utc_date(F.col("reported_at")), "month"), 1)
    by_month = reports.groupBy("event_id", as_of.alias("as_of")).agg(
        F.max(F.struct("revision", F.coalesce("deaths", F.lit(0)).alias("deaths"))).alias("row")
    )
    earlier = Window.partitionBy("event_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    changes = by_month.withColumn("before", F.max("row").over(earlier)).filter(
        F.col("before").isNull() | (F.col("row.revision") > F.col("before.revision"))
    )

    def revised(row: str) -> Column:
        return F.coalesce((F.col(f"{row}.revision") > 0).cast("int"), F.lit(0))

    monthly = changes.groupBy("as_of").agg(
        F.count_if(F.col("before").isNull()).alias("events"),
        F.sum(revised("row") - revised("before")).alias("revised"),
        F.sum(F.col("row.deaths") - F.coalesce("before.deaths", F.lit(0))).alias("deaths"),
    )
    # From here on there is one row per month.
    months = by_month.agg(F.min("as_of").alias("first"), F.max("as_of").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    )
    upto = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(monthly, "as_of", "left").select(
        "as_of", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("events", "revised", "deaths")]
    )


def province_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current events matched to provinces: ``event_id, province, region, year``.

    The provinces table is fixed (52 rows), so it is broadcast.
    """
    events = current_events(read_table(spark, tables_dir, "quake_events"))
    provinces = read_table(spark, tables_dir, "provinces").select(
        "province", "region", F.lower(F.col("province")).alias("_key")
    )
    matched = events.select(
        "event_id", F.lower(F.trim(F.col("province"))).alias("_key"),
        F.year(utc_date(F.col("occurred_at"))).alias("year"),
    ).join(F.broadcast(provinces), "_key")
    return matched.select("event_id", "province", "region", "year")


def quake_deaths_by_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current events and their summed deaths (NULL counted as 0) per region and UTC year,
    for events whose province matches the provinces table."""
    events = current_events(read_table(spark, tables_dir, "quake_events"))
    provinces = read_table(spark, tables_dir, "provinces").select(
        "region", F.lower(F.col("province")).alias("_key")
    )
    matched = events.select(
        "event_id", "deaths", F.lower(F.trim(F.col("province"))).alias("_key"),
        F.year(utc_date(F.col("occurred_at"))).alias("year"),
    ).join(F.broadcast(provinces), "_key")
    return matched.groupBy("region", "year").agg(
        F.count("*").alias("events"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
    )


def province_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current events per (province, year), with the province's region."""
    return province_events(spark, tables_dir).groupBy("province", "region", "year").agg(
        F.count_distinct("event_id").alias("events")
    )


def _province_year_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every province x year 2010..2015 with its count, zeros included."""
    counts = province_year_counts(spark, tables_dir)
    grid = read_table(spark, tables_dir, "provinces").select(
        "province", "region", F.explode(F.array(*[F.lit(y) for y in YEARS])).alias("year")
    )
    return grid.join(counts.drop("region"), ["province", "year"], "left").select(
        "province", "region", "year", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def province_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per province, a column per year 2010..2015, and the band of the total."""
    grid = _province_year_grid(spark, tables_dir)
    wide = grid.groupBy("province").pivot("year", list(YEARS)).agg(F.sum("events"))
    total = sum((F.col(str(y)) for y in YEARS), F.lit(0))
    return wide.withColumn("category", band_of_total(total))


def province_year_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide province table turned into (province, year, events, category) rows."""
    wide = province_wide(spark, tables_dir)
    long = wide.unpivot(["province", "category"], [str(y) for y in YEARS], "year", "events")
    return long.select(
        "province", F.col("year").cast("int"), F.col("events").cast("bigint"), "category"
    )


def quake_count_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band: number of province-year cells and their smallest and largest counts."""
    return province_year_unpivot(spark, tables_dir).groupBy("category").agg(
        F.count("*").alias("cells"), F.min("events").alias("min_events"),
        F.max("events").alias("max_events"),
    )


def province_total_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every province's total over 2010..2015 and its band."""
    totals = _province_year_grid(spark, tables_dir).groupBy("province", "region").agg(
        F.sum("events").cast("bigint").alias("total")
    )
    return totals.select("province", "region", "total", band_of_total(F.col("total")).alias("band"))


def province_lookup_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every province with its region, total of all current events and log colour class."""
    totals = province_events(spark, tables_dir).groupBy("province").agg(
        F.count_distinct("event_id").alias("total")
    )
    provinces = read_table(spark, tables_dir, "provinces").select("province", "region")
    joined = provinces.join(totals, "province", "left").select(
        "province", "region", F.coalesce("total", F.lit(0)).cast("bigint").alias("total")
    )
    return joined.select(
        "province", "region", "total", log_value(F.col("total")).alias("log_value"),
        log_bucket(F.col("total")).alias("bucket"),
    )


def province_drill_down(spark: SparkSession, tables_dir: str, region: str = "Coast",
                        year: int = 2012) -> DataFrame:
    """Provinces of one region ranked by their count in one year, zeros included."""
    grid = _province_year_grid(spark, tables_dir).filter(
        (F.col("region") == F.lit(region)) & (F.col("year") == F.lit(year))
    )
    ranked = rank_small(grid, [F.desc("events"), F.asc("province")])
    return ranked.select(F.col("rank").cast("int"), "province", "events")


def region_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per year, one count column per region (0 when none)."""
    events = province_events(spark, tables_dir)
    wide = events.groupBy("year").pivot("region", list(REGIONS)).agg(F.count_distinct("event_id"))
    return wide.select(
        "year", *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r.lower()) for r in REGIONS]
    )


def yearly_magnitude_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: current events in four magnitude classes and the summed deaths."""
    events = current_events(read_table(spark, tables_dir, "quake_events"))
    m = F.col("magnitude")

    def in_class(lo: float, hi: float | None) -> F.Column:
        cond = m >= lo if hi is None else (m >= lo) & (m < hi)
        return F.count_if(cond)

    return events.groupBy(F.year(utc_date(F.col("occurred_at"))).alias("year")).agg(
        in_class(8.0, None).alias("class_8_plus"),
        in_class(7.0, 8.0).alias("class_7"),
        in_class(6.0, 7.0).alias("class_6"),
        in_class(5.0, 6.0).alias("class_5"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("estimated_deaths"),
    )


SERIES = (("8.0+", "class_8_plus"), ("7_7.9", "class_7"), ("6_6.9", "class_6"),
          ("5_5.9", "class_5"))


def series_rescaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The magnitude-class series on linear, square-root and log unit scales, with a log size
    for deaths. ``hi`` is a one-row aggregate broadcast to every series row."""
    yearly = yearly_magnitude_series(spark, tables_dir)
    stack = F.array(*[F.struct(F.lit(name).alias("series"), F.col(c).alias("x"))
                      for name, c in SERIES])
    long = yearly.select("year", "estimated_deaths", F.inline(stack))
    top = long.agg(F.max("x")).first()[0]
    x, h = F.col("x").cast("double"), F.lit(top).cast("double")
    return long.select(
        "year", "series", F.col("x").cast("bigint").alias("x"),
        F.when(h > 0, x / h).alias("linear"),
        F.when(h > 0, F.sqrt(x) / F.sqrt(h)).alias("sqrt_scaled"),
        F.when(h > 1, F.ln(F.greatest(x, F.lit(1.0))) / F.ln(h)).alias("log_scaled"),
        F.when(F.col("estimated_deaths") > 0,
               F.ln(F.col("estimated_deaths") / 2.0) - 2.0).alias("deaths_size"),
    )


# Reference SQL (DuckDB dialect) over views named after the tables.

_CURRENT_SQL = """
cur AS (SELECT DISTINCT ON (event_id) * FROM quake_events ORDER BY event_id, revision DESC),
pe AS (SELECT c.event_id, p.province, p.region, CAST(year(c.occurred_at) AS INTEGER) AS year
       FROM cur c JOIN provinces p ON lower(trim(c.province)) = lower(p.province)),
pyc AS (SELECT province, region, year, count(DISTINCT event_id) AS events FROM pe
        GROUP BY province, region, year),
grid AS (SELECT p.province, p.region, y.year, coalesce(c.events, 0) AS events
         FROM provinces p CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2010, 2016)) y
         LEFT JOIN pyc c ON c.province = p.province AND c.year = y.year),
tot AS (SELECT province, region, sum(events) AS total FROM grid GROUP BY province, region),
band AS (SELECT province, region, total,
         CASE WHEN total < 10 THEN '0 to 9' WHEN total < 100 THEN '10 to 99'
              WHEN total < 500 THEN '100 to 499' ELSE '500 or more' END AS band FROM tot)
"""

QUAKE_LATEST_REVISIONS_SQL = """
SELECT DISTINCT ON (event_id) * FROM quake_events ORDER BY event_id, revision DESC
"""

PROVINCE_YEAR_COUNTS_SQL = "WITH " + _CURRENT_SQL + "SELECT * FROM pyc"

PROVINCE_TOTAL_BANDS_SQL = "WITH " + _CURRENT_SQL + """
SELECT province, region, CAST(total AS BIGINT) AS total, band FROM band
"""

PROVINCE_YEAR_UNPIVOT_SQL = "WITH " + _CURRENT_SQL + """
SELECT g.province, g.year, CAST(g.events AS BIGINT) AS events, b.band AS category
FROM grid g JOIN band b ON b.province = g.province
"""

QUAKE_COUNT_EXTENTS_SQL = "WITH " + _CURRENT_SQL + """
SELECT b.band AS category, count(*) AS cells, CAST(min(g.events) AS BIGINT) AS min_events,
       CAST(max(g.events) AS BIGINT) AS max_events
FROM grid g JOIN band b ON b.province = g.province GROUP BY b.band
"""

PROVINCE_LOOKUP_BUCKETS_SQL = "WITH " + _CURRENT_SQL + """,
t AS (SELECT p.province, p.region, coalesce(c.total, 0) AS total FROM provinces p
      LEFT JOIN (SELECT province, count(DISTINCT event_id) AS total FROM pe GROUP BY province) c
      ON c.province = p.province)
SELECT province, region, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE ln(total) END AS log_value,
       CAST(least(floor(CASE WHEN total = 0 THEN 0.0 ELSE ln(total) END) + 1, 8) AS INTEGER)
         AS bucket
FROM t
"""

PROVINCE_DRILL_DOWN_SQL = "WITH " + _CURRENT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, province) AS INTEGER) AS rank, province,
       CAST(events AS BIGINT) AS events
FROM grid WHERE region = 'Coast' AND year = 2012
"""

REGION_YEAR_PIVOT_SQL = "WITH " + _CURRENT_SQL + """
SELECT year,
       count(DISTINCT event_id) FILTER (WHERE region = 'Coast') AS coast,
       count(DISTINCT event_id) FILTER (WHERE region = 'Highlands') AS highlands,
       count(DISTINCT event_id) FILTER (WHERE region = 'Interior') AS interior,
       count(DISTINCT event_id) FILTER (WHERE region = 'Lowlands') AS lowlands
FROM pe GROUP BY year
"""

YEARLY_MAGNITUDE_SERIES_SQL = """
WITH cur AS (SELECT DISTINCT ON (event_id) * FROM quake_events ORDER BY event_id, revision DESC)
SELECT CAST(year(occurred_at) AS INTEGER) AS year,
       count(*) FILTER (WHERE magnitude >= 8.0) AS class_8_plus,
       count(*) FILTER (WHERE magnitude >= 7.0 AND magnitude < 8.0) AS class_7,
       count(*) FILTER (WHERE magnitude >= 6.0 AND magnitude < 7.0) AS class_6,
       count(*) FILTER (WHERE magnitude >= 5.0 AND magnitude < 6.0) AS class_5,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS estimated_deaths
FROM cur GROUP BY 1
"""

SERIES_RESCALED_SQL = "WITH y AS (" + YEARLY_MAGNITUDE_SERIES_SQL.replace("WITH cur", "WITH cur0", 0) + """),
l AS (SELECT year, '8.0+' AS series, class_8_plus AS x, estimated_deaths FROM y
      UNION ALL SELECT year, '7_7.9', class_7, estimated_deaths FROM y
      UNION ALL SELECT year, '6_6.9', class_6, estimated_deaths FROM y
      UNION ALL SELECT year, '5_5.9', class_5, estimated_deaths FROM y),
h AS (SELECT CAST(max(x) AS DOUBLE) AS hi FROM l)
SELECT year, series, x,
       CASE WHEN hi > 0 THEN x / hi END AS linear,
       CASE WHEN hi > 0 THEN sqrt(x) / sqrt(hi) END AS sqrt_scaled,
       CASE WHEN hi > 1 THEN ln(greatest(x, 1)) / ln(hi) END AS log_scaled,
       CASE WHEN estimated_deaths > 0 THEN ln(estimated_deaths / 2.0) - 2 END AS deaths_size
FROM l, h
"""

QUAKE_DEATHS_BY_REGION_YEAR_SQL = "WITH " + _CURRENT_SQL + """,
m AS (SELECT p.region, CAST(year(c.occurred_at) AS INTEGER) AS year, c.deaths
      FROM cur c JOIN provinces p ON lower(trim(c.province)) = lower(p.province))
SELECT region, year, count(*) AS events, CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
FROM m GROUP BY region, year
"""

QUAKE_CATALOGUE_HISTORY_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(reported_at)) + INTERVAL 1 MONTH,
                  date_trunc('month', max(reported_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of
           FROM quake_events),
c AS (SELECT as_of, event_id, max(revision) AS revision, arg_max(coalesce(deaths, 0), revision) AS deaths
      FROM m JOIN quake_events ON reported_at < as_of GROUP BY ALL)
SELECT as_of, count(*) AS events, count(*) FILTER (WHERE revision > 0) AS revised,
       CAST(sum(deaths) AS BIGINT) AS deaths
FROM c GROUP BY as_of
"""
