"""The zip directory: zip, city and county rows taken from fetched HTML pages.

Each page's first ``<table>`` is located with regular expressions, its rows and cells are split
with ``regexp_extract_all`` and exploded, and tags are removed, all inside the JVM. Only the
decoding of HTML entities in the three kept cells runs in Python: one vectorised pandas UDF call
per row, over Arrow batches.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.relational import latest_per_key
from ..sources.catalog import load

TABLE_PATTERN = r"(?is)<table\b[^>]*>(.*?)</table>"
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)</tr>"
CELL_PATTERN = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"
TAG_PATTERN = r"(?s)<[^>]*>"


@F.pandas_udf(T.ArrayType(T.StringType()))
def decode_entities(cells: pd.Series) -> pd.Series:
    """Decodes HTML entities in each text of an array and strips surrounding white space."""
    def decode(texts):
        if texts is None:
            return None
        return [None if t is None else html.unescape(t).strip() for t in texts]
    return cells.map(decode)


def cell_texts(cells, count: int) -> "F.Column":
    """The first ``count`` cells' texts: tags removed in the JVM, then entities decoded and
    surrounding white space removed in one vectorised call per row."""
    untagged = F.transform(F.slice(cells, 1, count), lambda c: F.regexp_replace(c, TAG_PATTERN, ""))
    return decode_entities(untagged)


def table_rows(pages: DataFrame, html_col: str = "html", skip_rows: int = 3) -> DataFrame:
    """The rows of each page's first table after ``skip_rows``, as arrays of raw cell HTML."""
    first_table = F.regexp_extract(F.col(html_col), TABLE_PATTERN, 1)
    rows = pages.select(
        "page_url",
        F.posexplode(F.regexp_extract_all(first_table, F.lit(ROW_PATTERN), F.lit(1))).alias("row_pos", "row_html"),
    )
    return rows.where(F.col("row_pos") >= skip_rows).select(
        "page_url", "row_pos",
        F.regexp_extract_all(F.col("row_html"), F.lit(CELL_PATTERN), F.lit(1)).alias("cells"),
    )


def zip_lookup(pages: DataFrame) -> DataFrame:
    """One row per distinct (zip, county), from the latest fetch of each page."""
    latest = latest_per_key(pages, ["page_url"], "fetched_at")
    rows = table_rows(latest).select(cell_texts(F.col("cells"), 3).alias("texts"))
    parsed = rows.select(
        F.get(F.col("texts"), 0).alias("zip_text"),
        F.get(F.col("texts"), 1).alias("city"),
        F.get(F.col("texts"), 2).alias("county"),
    )
    return (
        parsed.select(F.col("zip_text").try_cast("bigint").alias("zip"), "city", "county")
        .groupBy("zip", "county")
        .agg(F.min("city").alias("city"))
        .select("zip", "city", "county")
    )


def zip_county_conflicts(lookup: DataFrame) -> DataFrame:
    """Zips listed under two or more counties, with those counties sorted."""
    return (
        lookup.groupBy("zip")
        .agg(F.count_distinct("county").alias("county_count"),
             F.array_sort(F.collect_set("county")).alias("counties"))
        .where(F.col("county_count") >= 2)
    )


def zip_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_lookup(load(spark, source_dir, "zip_pages"))


def zip_county_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_county_conflicts(zip_lookup(load(spark, source_dir, "zip_pages")))


# Reference SQL (DuckDB). It decodes only the entities these pages use.

ZIP_LOOKUP_SQL = r"""
WITH latest AS (
  SELECT page_url, arg_max(html, fetched_at) AS html FROM zip_pages GROUP BY page_url
), t AS (
  SELECT page_url, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS tbl FROM latest
), r AS (
  SELECT page_url, unnest(regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)) AS row_html,
         generate_subscripts(regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr>', 1), 1) AS pos
  FROM t
), c AS (
  SELECT regexp_extract_all(row_html, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1) AS cells FROM r WHERE pos > 3
), txt AS (
  SELECT list_transform(cells, lambda x: trim(replace(replace(replace(replace(
           regexp_replace(x, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'),
           ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS v FROM c
)
SELECT TRY_CAST(v[1] AS BIGINT) AS zip, min(v[2]) AS city, v[3] AS county FROM txt GROUP BY 1, 3
"""

ZIP_COUNTY_CONFLICTS_SQL = f"""
SELECT zip, count(DISTINCT county)::BIGINT AS county_count, list_sort(list_distinct(list(county))) AS counties
FROM ({ZIP_LOOKUP_SQL}) GROUP BY zip HAVING count(DISTINCT county) >= 2
"""
