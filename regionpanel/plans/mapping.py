"""County map data: outlines, log-scaled colour classes and the per-county map feed.

Outlines and panel rows are paired by name, never by position. The range behind the colour classes
is one row from an aggregation, so no step needs the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import log_class
from ..sources.catalog import load
from .panel import current_panel, market_features_job

DEFAULT_YEAR = 2018
DEFAULT_STATE = "qa"
CLASSES = 6


def with_log_classes(df: DataFrame, value: str, of: DataFrame | None = None, name: str = "color_class") -> DataFrame:
    """Adds ``name``: the log class of ``value`` within the positive range that it has in ``of``.

    ``of`` defaults to ``df``; it may hold the same values without the columns that the range doesn't need.
    """
    positive = F.when(F.col(value) > 0, F.col(value))
    ends = F.struct(F.min(positive).alias("lo"), F.max(positive).alias("hi"))
    return (
        df.withColumn("_range", (df if of is None else of).agg(ends).scalar())
        .withColumn("_lo", F.col("_range.lo")).withColumn("_hi", F.col("_range.hi"))
        .withColumn(name, log_class(value, "_lo", "_hi", CLASSES))
        .drop("_range", "_lo", "_hi")
    )


def customers(df: DataFrame) -> DataFrame:
    """Adds expected consumers in thousands, as a double."""
    return df.withColumn("customers", F.col("total_expected_consumers").cast("double") / 1000.0)


def log_bins(features: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each county row of a year with consumers in thousands and its colour class."""
    rows = customers(features.where(F.col("year") == year).select("county", "year", "total_expected_consumers"))
    return with_log_classes(rows, "customers").select("county", "year", "customers", "color_class")


def map_feed(features: DataFrame, shapes: DataFrame, year: int = DEFAULT_YEAR,
             state: str = DEFAULT_STATE) -> DataFrame:
    """One row per county outline of a state with a panel row of the year, ready to draw."""
    rows = features.where(F.col("year") == year).select("county", "year", "unemprate", "total_expected_consumers")
    outlines = shapes.where(F.col("state") == state).select(
        F.col("name").alias("county"), "shape_id", "lons", "lats"
    )
    rows = customers(rows)
    drawn = rows.join(outlines.select("county"), "county", "left_semi")
    return with_log_classes(rows.join(outlines, "county", "inner"), "customers", drawn).select(
        "county", "shape_id", "lons", "lats", "unemprate", "customers", "color_class"
    )


def shape_vertices(shapes: DataFrame) -> DataFrame:
    """One row per outline vertex, numbered, with the ring it belongs to.

    Positions where both coordinates are NaN separate rings and yield no row.
    """
    points = shapes.select(
        "shape_id", "name",
        F.posexplode(F.arrays_zip("lons", "lats")).alias("vertex_no", "p"),
        F.least(F.size("lons"), F.size("lats")).alias("_n"),
    ).where(F.col("vertex_no") < F.col("_n"))
    lon, lat = F.col("p.lons"), F.col("p.lats")
    separator = (F.isnan(lon) & F.isnan(lat)).cast("int")
    before = Window.partitionBy("shape_id").orderBy("vertex_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        points.select("shape_id", "name", "vertex_no", lon.alias("lon"), lat.alias("lat"),
                      separator.alias("_sep"))
        .withColumn("ring", F.sum("_sep").over(before).cast("int"))
        .where(F.col("_sep") == 0)
        .select("shape_id", "name", "ring", F.col("vertex_no").cast("int"), "lon", "lat")
    )


def unmatched_shapes(panel: DataFrame, shapes: DataFrame) -> DataFrame:
    """Names on only one side of the map join: panel counties and outline names, exact text."""
    counties = panel.select(F.col("county").alias("name")).distinct().withColumn("in_panel", F.lit(True))
    names = shapes.select("name").distinct().withColumn("in_shapes", F.lit(True))
    both = counties.join(names, "name", "full")
    return both.where(F.col("in_panel").isNull() | F.col("in_shapes").isNull()).select(
        "name", F.when(F.col("in_panel"), F.lit("panel")).otherwise(F.lit("shape")).alias("side")
    )


def log_bins_job(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return log_bins(market_features_job(spark, source_dir), year)


def map_feed_job(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR,
                 state: str = DEFAULT_STATE) -> DataFrame:
    features = market_features_job(spark, source_dir)
    return map_feed(features, load(spark, source_dir, "county_shapes"), year, state)


def shape_vertices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shape_vertices(load(spark, source_dir, "county_shapes"))


def unmatched_shapes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_shapes(current_panel(spark, source_dir), load(spark, source_dir, "county_shapes"))


# Reference SQL (DuckDB) over the raw tables.

def _class_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL OR {v} <= 0 THEN NULL WHEN hi = lo THEN 1 ELSE "
            f"least(greatest(floor((ln({v}) - ln(lo)) / (ln(hi) - ln(lo)) * 6) + 1, 1), 6)::INTEGER END")


def _log_bins_sql() -> str:
    from .panel import MARKET_FEATURES_SQL

    return f"""
WITH r AS (SELECT county, year, total_expected_consumers / 1000.0 AS customers
           FROM ({MARKET_FEATURES_SQL}) WHERE year = 2018),
g AS (SELECT min(CASE WHEN customers > 0 THEN customers END) AS lo,
             max(CASE WHEN customers > 0 THEN customers END) AS hi FROM r)
SELECT county, year, customers::DOUBLE AS customers, {_class_sql('customers')} AS color_class FROM r, g
"""


def _map_feed_sql() -> str:
    from .panel import MARKET_FEATURES_SQL

    return f"""
WITH r AS (
  SELECT f.county, s.shape_id, s.lons, s.lats, f.unemprate, f.total_expected_consumers / 1000.0 AS customers
  FROM ({MARKET_FEATURES_SQL}) f JOIN county_shapes s ON f.county = s.name
  WHERE f.year = 2018 AND s.state = 'qa'
), g AS (SELECT min(CASE WHEN customers > 0 THEN customers END) AS lo,
                max(CASE WHEN customers > 0 THEN customers END) AS hi FROM r)
SELECT county, shape_id, lons, lats, unemprate, customers::DOUBLE AS customers,
       {_class_sql('customers')} AS color_class FROM r, g
"""


LOG_BINS_SQL = _log_bins_sql()
MAP_FEED_SQL = _map_feed_sql()

SHAPE_VERTICES_SQL = """
WITH p AS (
  SELECT shape_id, name, unnest(generate_series(1, least(len(lons), len(lats)))) AS i, lons, lats
  FROM county_shapes
), v AS (
  SELECT shape_id, name, (i - 1)::INTEGER AS vertex_no, lons[i] AS lon, lats[i] AS lat,
         (isnan(lons[i]) AND isnan(lats[i]))::INTEGER AS sep FROM p
)
SELECT shape_id, name,
       (sum(sep) OVER (PARTITION BY shape_id ORDER BY vertex_no ROWS UNBOUNDED PRECEDING))::INTEGER AS ring,
       vertex_no, lon, lat
FROM v QUALIFY sep = 0
"""


def _unmatched_sql() -> str:
    from .panel import COUNTY_PANEL_SQL

    return f"""
WITH p AS (SELECT DISTINCT county AS name FROM ({COUNTY_PANEL_SQL})),
s AS (SELECT DISTINCT name FROM county_shapes)
SELECT name, 'panel' AS side FROM p WHERE name NOT IN (SELECT name FROM s)
UNION ALL
SELECT name, 'shape' AS side FROM s WHERE name NOT IN (SELECT name FROM p)
"""


UNMATCHED_SHAPES_SQL = _unmatched_sql()
