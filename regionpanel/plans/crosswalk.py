"""One area code for all spellings of a county, so that differently written names can meet in joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import name_key
from ..sources.catalog import load
from ..sources.zip_pages import ZIP_LOOKUP_SQL, zip_lookup

# Where each source names counties. The tables with areas also hold their codes.
AREA_SOURCES = ["personal_income", "unemployment_rates"]
NAME_COLUMNS = {"pop_by_age": "county", "revenue_monthly": "county", "tax_monthly": "county",
                "zip_pages": "county", "county_shapes": "name"}


def county_crosswalk(areas: dict[str, DataFrame], named: dict[str, DataFrame]) -> DataFrame:
    """``source, name, area`` for each distinct text that names a county in a source.

    ``areas`` have ``name, area``, ``named`` have ``name``. The area is the one whose own spellings have the
    same key (see ``name_key``), or null if there is none or more than one. Null names give no row. Each source
    is reduced to its distinct names first, so the keys are made and joined for few rows.
    """
    codes = [rows.select("name", "area").distinct().withColumn("source", F.lit(source)) for source, rows in areas.items()]
    known = reduce(DataFrame.unionByName, codes).where("name is not null")
    by_key = known.groupBy(name_key("name").alias("key")).agg(F.min("area").alias("low"), F.max("area").alias("high"))
    by_key = by_key.where(F.col("low") == F.col("high")).select("key", F.col("low").alias("area"))
    texts = [rows.select("name").distinct().select(F.lit(source).alias("source"), "name") for source, rows in named.items()]
    names = reduce(DataFrame.unionByName, [known.select("source", "name").distinct(), *texts]).where("name is not null")
    return names.withColumn("key", name_key("name")).join(by_key, "key", "left").select("source", "name", "area")


def county_crosswalk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    areas = {
        source: load(spark, source_dir, source).where("areatyname = 'County'").select(F.col("areaname").alias("name"), "area")
        for source in AREA_SOURCES
    }
    tables = {source: load(spark, source_dir, source) for source in NAME_COLUMNS}
    tables["zip_pages"] = zip_lookup(tables["zip_pages"])
    return county_crosswalk(areas, {s: tables[s].select(F.col(c).alias("name")) for s, c in NAME_COLUMNS.items()})


# Reference SQL (DuckDB) over the raw tables.

_KEY = "trim(regexp_replace(lower(upper(strip_accents(regexp_replace(name, 'county', '', 'gi')))), '\\s+', ' ', 'g'))"

COUNTY_CROSSWALK_SQL = f"""
WITH a AS (
  SELECT 'personal_income' AS source, areaname AS name, area FROM personal_income WHERE areatyname = 'County'
  UNION SELECT 'unemployment_rates', areaname, area FROM unemployment_rates WHERE areatyname = 'County'
), n AS (
  SELECT source, name FROM a UNION SELECT 'pop_by_age', county FROM pop_by_age
  UNION SELECT 'revenue_monthly', county FROM revenue_monthly UNION SELECT 'tax_monthly', county FROM tax_monthly
  UNION SELECT 'zip_pages', county FROM ({ZIP_LOOKUP_SQL}) UNION SELECT 'county_shapes', name FROM county_shapes
), k AS (SELECT {_KEY} AS key, min(area) AS area FROM a GROUP BY 1 HAVING count(DISTINCT area) = 1)
SELECT source, name, area FROM (SELECT *, {_KEY} AS key FROM n WHERE name IS NOT NULL) LEFT JOIN k USING (key)
"""
