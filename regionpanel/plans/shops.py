"""Shop counts per county and year, placing each license roster row by its zip.

The roster is joined to the zip directory on the parsed zip. The directory is one row per
(zip, county) and is broadcast after a size check, so the roster is never shuffled for the join;
the counts are then a hash aggregation with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import parse_zip
from ..operators.relational import broadcast_if_small
from ..sources.catalog import load
from ..sources.licenses import LICENSE_ROSTER_SQL, license_roster
from ..sources.zip_pages import ZIP_LOOKUP_SQL, zip_lookup


def with_parsed_zip(roster: DataFrame) -> DataFrame:
    return roster.withColumnRenamed("zip", "zip_text").withColumn("zip", parse_zip("zip_text"))


def zip_normalization(roster: DataFrame) -> DataFrame:
    """One row per distinct zip text (null included) with its integer zip."""
    return roster.select(F.col("zip").alias("zip_text")).distinct().withColumn("zip", parse_zip("zip_text"))


def placed_rows(roster: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roster rows joined to every county their zip is listed under; unusable zips drop out."""
    directory = broadcast_if_small(lookup.select("zip", "county"))
    return with_parsed_zip(roster).join(directory, "zip", "inner")


def shop_counts(roster: DataFrame, lookup: DataFrame, count_rows: bool = False,
                keys: tuple[str, ...] = ("county", "year")) -> DataFrame:
    """Medical and recreational shops per county-year (or per ``keys``).

    By default a row counts only when its licensee is known, so years whose files list only zips
    count 0 while their county-years still appear; ``count_rows`` counts every placed row.
    """
    rows = placed_rows(roster, lookup)
    known = F.lit(True) if count_rows else F.col("licensee").isNotNull()
    return rows.groupBy(*keys).agg(
        *[F.count(F.when((F.col("source") == s) & known, F.lit(1))).alias(s) for s in ("med", "rec")]
    )


def unmatched_licenses(roster: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roster rows whose parsed zip is listed in the directory under no county."""
    zips = broadcast_if_small(lookup.select("zip").distinct())
    return with_parsed_zip(roster).join(zips, "zip", "left_anti").select(
        "file_path", "row_no", "source", "year", "zip_text", "zip"
    )


def license_zip_match_summary(roster: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per source and year: roster rows, rows placed through their zip, and rows lost."""
    zips = broadcast_if_small(lookup.select("zip").distinct().withColumn("listed", F.lit(True)))
    flagged = with_parsed_zip(roster).join(zips, "zip", "left")
    return flagged.groupBy("source", "year").agg(
        F.count(F.lit(1)).alias("shop_rows"),
        F.count("listed").alias("matched_rows"),
        F.count(F.when(F.col("listed").isNull(), F.lit(1))).alias("unmatched_rows"),
    )


def approx_distinct_shops(roster: DataFrame, lookup: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimated distinct license numbers per county, source and year.

    The sketches count small groups exactly and keep well within 5% for large ones.
    """
    rows = placed_rows(roster, lookup).where(F.col("license_num").isNotNull())
    return rows.groupBy("county", "source", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("license_num", log_registers)).alias("shops")
    )


def shop_turnover(roster: DataFrame, lookup: DataFrame) -> DataFrame:
    """License numbers per county between consecutive roster years: new, kept and gone.

    Shops are the distinct license numbers placed in a county in a year (rows without a number,
    as in files that list only zips, drop out). Each year is compared with the year before it:
    ``new`` are numbers absent the year before, ``kept`` present in both, ``gone`` present the year
    before and absent now. All three are null where no file of the year before lists numbers. A county
    whose last shop closed has a row for that year, unless no file of the year lists numbers. The
    comparison is a full outer join of (county, year, number) with the same set shifted one year on, so
    it shuffles on the license number and no county is gathered into one task.
    """
    shops_by_year = (
        placed_rows(roster, lookup).where(F.col("license_num").isNotNull())
        .select("county", "year", "license_num").distinct()
    )
    numbered = shops_by_year.select("year").distinct()
    compared = numbered.join(
        numbered.select((F.col("year") + 1).alias("year"), F.lit(True).alias("_known")), "year", "left"
    )
    now = shops_by_year.withColumn("_now", F.lit(True))
    before = shops_by_year.select(
        "county", (F.col("year") + 1).alias("year"), "license_num"
    ).withColumn("_before", F.lit(True))
    both = now.join(before, ["county", "year", "license_num"], "full")
    counts = both.groupBy("county", "year").agg(
        F.count(F.when(F.col("_now") & F.col("_before").isNull(), F.lit(1))).alias("new_shops"),
        F.count(F.when(F.col("_now") & F.col("_before"), F.lit(1))).alias("kept_shops"),
        F.count(F.when(F.col("_now").isNull() & F.col("_before"), F.lit(1))).alias("gone_shops"),
    )
    return counts.join(compared, "year").select(
        "county", "year", *[F.when(F.col("_known"), F.col(c)).alias(c) for c in ("new_shops", "kept_shops", "gone_shops")]
    )


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        license_roster(load(spark, source_dir, "license_cells")),
        zip_lookup(load(spark, source_dir, "zip_pages")),
    )


def zip_normalization_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_normalization(license_roster(load(spark, source_dir, "license_cells")))


def shop_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop_counts(*_inputs(spark, source_dir))


def shop_counts_all_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop_counts(*_inputs(spark, source_dir), count_rows=True)


def unmatched_licenses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_licenses(*_inputs(spark, source_dir))


def license_zip_match_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return license_zip_match_summary(*_inputs(spark, source_dir))


def shop_turnover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop_turnover(*_inputs(spark, source_dir))


def approx_distinct_shops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_shops(*_inputs(spark, source_dir))


# Reference SQL (DuckDB) over the raw tables.

_PARSE_ZIP_SQL = r"""coalesce(CASE WHEN regexp_extract(regexp_replace(zip_text, '^\s+|\s+$', '', 'g'), '^([0-9]+)(\.0+)?$', 1) <> ''
  THEN TRY_CAST(regexp_extract(regexp_replace(zip_text, '^\s+|\s+$', '', 'g'), '^([0-9]+)(\.0+)?$', 1) AS BIGINT) END, 0)"""

ZIP_NORMALIZATION_SQL = f"""
SELECT zip_text, {_PARSE_ZIP_SQL} AS zip FROM (SELECT DISTINCT zip AS zip_text FROM ({LICENSE_ROSTER_SQL}))
"""

_PARSED_SQL = f"""
roster AS (SELECT *, zip AS zip_text FROM ({LICENSE_ROSTER_SQL})),
parsed AS (SELECT * EXCLUDE (zip), {_PARSE_ZIP_SQL} AS zip FROM roster),
lookup AS ({ZIP_LOOKUP_SQL}),
placed AS (SELECT p.*, l.county FROM parsed p JOIN lookup l ON p.zip = l.zip)
"""

SHOP_COUNTS_SQL = f"""
WITH {_PARSED_SQL}
SELECT county, year,
       count(CASE WHEN source = 'med' AND licensee IS NOT NULL THEN 1 END)::BIGINT AS med,
       count(CASE WHEN source = 'rec' AND licensee IS NOT NULL THEN 1 END)::BIGINT AS rec
FROM placed GROUP BY county, year
"""

SHOP_COUNTS_ALL_ROWS_SQL = f"""
WITH {_PARSED_SQL}
SELECT county, year, count(CASE WHEN source = 'med' THEN 1 END)::BIGINT AS med,
       count(CASE WHEN source = 'rec' THEN 1 END)::BIGINT AS rec
FROM placed GROUP BY county, year
"""

UNMATCHED_LICENSES_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_path, row_no, source, year, zip_text, zip FROM parsed
WHERE zip NOT IN (SELECT zip FROM lookup WHERE zip IS NOT NULL)
"""

LICENSE_ZIP_MATCH_SUMMARY_SQL = f"""
WITH {_PARSED_SQL}, flagged AS (
  SELECT source, year, zip IN (SELECT zip FROM lookup WHERE zip IS NOT NULL) AS listed FROM parsed
)
SELECT source, year, count(*)::BIGINT AS shop_rows,
       count(CASE WHEN listed THEN 1 END)::BIGINT AS matched_rows,
       count(CASE WHEN NOT listed THEN 1 END)::BIGINT AS unmatched_rows
FROM flagged GROUP BY source, year
"""

EXACT_DISTINCT_SHOPS_SQL = f"""
WITH {_PARSED_SQL}
SELECT county, source, year, count(DISTINCT license_num)::BIGINT AS shops
FROM placed WHERE license_num IS NOT NULL GROUP BY county, source, year
"""

SHOP_TURNOVER_SQL = f"""
WITH {_PARSED_SQL}, s AS (
  SELECT DISTINCT county, year, license_num FROM placed WHERE license_num IS NOT NULL
), pairs AS (
  SELECT coalesce(a.county, b.county) AS county, coalesce(a.year, b.year + 1) AS year,
         a.license_num IS NOT NULL AS now, b.license_num IS NOT NULL AS before
  FROM s a FULL JOIN s b ON a.county = b.county AND a.year = b.year + 1 AND a.license_num = b.license_num
), c AS (
  SELECT county, year, year - 1 IN (SELECT year FROM s) AS known, count(*) FILTER (now AND NOT before) AS new,
         count(*) FILTER (now AND before) AS kept, count(*) FILTER (before AND NOT now) AS gone
  FROM pairs WHERE year IN (SELECT year FROM s) GROUP BY county, year
)
SELECT county, year::INTEGER AS year, CASE WHEN known THEN new END::BIGINT AS new_shops,
       CASE WHEN known THEN kept END::BIGINT AS kept_shops, CASE WHEN known THEN gone END::BIGINT AS gone_shops
FROM c
"""
