"""Labour force and unemployment: final county rows, annual and monthly, and their revisions.

Final rows are those not marked preliminary. Annual rows are not deduplicated: a county-year with
a later benchmark revision keeps both rows, and ``unemployment_revisions`` reports those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import strip_token
from ..sources.catalog import load

ANNUAL, MONTHLY = 1, 3
LABOUR = ["laborforce", "emplab", "unemp", "unemprate"]


def final_county_rows(rates: DataFrame, period_type: int) -> DataFrame:
    return rates.where(
        (F.col("periodtype") == period_type) & (F.col("areatyname") == "County") & (F.col("prelim") == 0)
    )


def unemployment_profile(rates: DataFrame) -> DataFrame:
    """Final annual county rows: county, year and the four labour figures."""
    return final_county_rows(rates, ANNUAL).select(
        strip_token("areaname").alias("county"), F.col("periodyear").alias("year"), *LABOUR
    )


def monthly_unemployment(rates: DataFrame) -> DataFrame:
    """Final monthly county rows, seasonally adjusted or not, revisions included."""
    return final_county_rows(rates, MONTHLY).select(
        strip_token("areaname").alias("county"),
        F.col("periodyear").alias("year"),
        F.col("period").alias("month"),
        "adjusted",
        *LABOUR,
    )


def employment_stability(rates: DataFrame) -> DataFrame:
    """How much employment varies over the months of a year, relative to its mean; lower is steadier.

    Only the latest benchmark of each month of an area counts. A population standard deviation is used, so a
    single month gives 0; without anyone employed the variation is null.
    """
    rows = final_county_rows(rates, MONTHLY).where(F.col("adjusted") == 0)
    months = rows.groupBy("area", "periodyear", "period").agg(
        F.max(F.struct("benchmark", "emplab", strip_token("areaname").alias("county"))).alias("_latest")
    )
    employed = F.col("_latest.emplab")
    mean = F.avg(employed)
    return months.groupBy(F.col("_latest.county").alias("county"), F.col("periodyear").alias("year")).agg(
        F.count("*").alias("months"), mean.alias("mean_employed"),
        F.when(mean != 0, F.stddev_pop(employed) / mean).alias("employment_variation"),
    )


def unemployment_revisions(rates: DataFrame) -> DataFrame:
    """Final annual county rows present in more than one benchmark version."""
    latest = F.max(F.struct("benchmark", "areaname"))
    return (
        final_county_rows(rates, ANNUAL)
        .groupBy("area", "periodyear")
        .agg(
            latest.alias("_latest"),
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("benchmark")).alias("benchmarks"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "area",
            strip_token(F.col("_latest.areaname")).alias("county"),
            F.col("periodyear").alias("year"),
            "versions",
            "benchmarks",
        )
    )


def unemployment_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unemployment_profile(load(spark, source_dir, "unemployment_rates"))


def monthly_unemployment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_unemployment(load(spark, source_dir, "unemployment_rates"))


def unemployment_revisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unemployment_revisions(load(spark, source_dir, "unemployment_rates"))


def employment_stability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return employment_stability(load(spark, source_dir, "unemployment_rates"))


# Reference SQL (DuckDB) over the raw tables.

_COUNTY_SQL = r"regexp_replace(replace(areaname, 'County', ''), '^\s+|\s+$', '', 'g')"

UNEMPLOYMENT_PROFILE_SQL = f"""
SELECT {_COUNTY_SQL} AS county, periodyear AS year, laborforce, emplab, unemp, unemprate
FROM unemployment_rates WHERE periodtype = 1 AND areatyname = 'County' AND prelim = 0
"""

MONTHLY_UNEMPLOYMENT_SQL = f"""
SELECT {_COUNTY_SQL} AS county, periodyear AS year, period AS month, adjusted,
       laborforce, emplab, unemp, unemprate
FROM unemployment_rates WHERE periodtype = 3 AND areatyname = 'County' AND prelim = 0
"""

UNEMPLOYMENT_REVISIONS_SQL = r"""
SELECT area,
       regexp_replace(replace(arg_max(areaname, benchmark), 'County', ''), '^\s+|\s+$', '', 'g') AS county,
       periodyear AS year, count(*)::BIGINT AS versions,
       list_sort(list_distinct(list(benchmark))) AS benchmarks
FROM unemployment_rates WHERE periodtype = 1 AND areatyname = 'County' AND prelim = 0
GROUP BY area, periodyear HAVING count(*) >= 2
"""

EMPLOYMENT_STABILITY_SQL = r"""
WITH m AS (
  SELECT regexp_replace(replace(areaname, 'County', ''), '^\s+|\s+$', '', 'g') AS county, periodyear, emplab
  FROM unemployment_rates
  WHERE periodtype = 3 AND areatyname = 'County' AND prelim = 0 AND adjusted = 0
  QUALIFY row_number() OVER (PARTITION BY area, periodyear, period ORDER BY benchmark DESC) = 1
)
SELECT county, periodyear AS year, count(*)::BIGINT AS months, avg(emplab)::DOUBLE AS mean_employed,
       CASE WHEN avg(emplab) <> 0 THEN stddev_pop(emplab) / avg(emplab) END AS employment_variation
FROM m GROUP BY ALL
"""
