"""Monthly sales and tax revenue: cleaning, pairing and yearly sums.

Sales rows are paired with the tax rows of the same county and month by a left join, and the pairs
are summed per county and year. Repeated keys multiply, as in a SQL join: two sales and two tax
rows of one county-month give four pairs. ``annual_revenue`` gets the same sums without building
the pairs: it first reduces each side to per-county-month totals and counts, so a county-month
with many repeated rows costs one row on each side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_start, whole_amount
from ..operators.relational import distinct_values, one_hot
from ..sources.catalog import load

MONTH_KEYS = ["county", "month_start"]
SALES_AMOUNTS = ["med_sales", "rec_sales"]
TAX_AMOUNTS = ["med_tax_rev", "rec_tax_rev"]


def clean_monthly(df: DataFrame, amounts: list[str]) -> DataFrame:
    """county, month_start and whole-dollar amounts; one row per input row."""
    return df.select(
        "county",
        month_start("year", "month").alias("month_start"),
        *[whole_amount(a).alias(a) for a in amounts],
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    return clean_monthly(sales, SALES_AMOUNTS)


def monthly_tax(tax: DataFrame) -> DataFrame:
    return clean_monthly(tax, TAX_AMOUNTS)


def revenue_tax_monthly(sales_m: DataFrame, tax_m: DataFrame) -> DataFrame:
    """Every sales row paired with each tax row of its county and month; sales rows kept."""
    return sales_m.join(tax_m, MONTH_KEYS, "left").select(*MONTH_KEYS, *SALES_AMOUNTS, *TAX_AMOUNTS)


def month_totals(monthly: DataFrame, amounts: list[str], count_name: str) -> DataFrame:
    """Per county-month sums of the amounts and the number of rows."""
    return monthly.groupBy(*MONTH_KEYS).agg(
        *[F.sum(a).alias(a) for a in amounts], F.count(F.lit(1)).alias(count_name)
    )


def annual_from_month_totals(sales_t: DataFrame, tax_t: DataFrame) -> DataFrame:
    """Yearly sums of the sales-to-tax pairs, from per-month totals of both sides.

    Within a county-month with s sales rows and t tax rows, each sales amount appears in
    max(t, 1) pairs and each tax amount in s pairs, so the pair sums are
    sales_total * max(t, 1) and s * tax_total.
    """
    paired = sales_t.join(tax_t, MONTH_KEYS, "left")
    fan_out = F.greatest(F.coalesce(F.col("tax_rows"), F.lit(0)), F.lit(1))
    return (
        paired.groupBy("county", F.year("month_start").alias("year"))
        .agg(
            *[F.sum(F.col(a) * fan_out).alias(a) for a in SALES_AMOUNTS],
            *[F.coalesce(F.sum(F.col(a) * F.col("sales_rows")), F.lit(0)).alias(a)
              for a in TAX_AMOUNTS],
        )
        .select("county", F.col("year").cast("int").alias("year"), *SALES_AMOUNTS, *TAX_AMOUNTS)
    )


def annual_revenue(sales: DataFrame, tax: DataFrame) -> DataFrame:
    """Yearly medical and recreational sales and tax per county, from the raw monthly tables."""
    sales_t = month_totals(monthly_revenue(sales), SALES_AMOUNTS, "sales_rows")
    tax_t = month_totals(monthly_tax(tax), TAX_AMOUNTS, "tax_rows")
    return annual_from_month_totals(sales_t, tax_t)


def full_year_revenue(sales: DataFrame, tax: DataFrame) -> DataFrame:
    """Yearly revenue per county, with that of an incomplete last year scaled to twelve months.

    The last year counts as complete up to its latest month with a row of any county. Seasons and
    growth within the year are ignored.
    """
    latest = sales.agg(F.max(F.struct("year", "month")).alias("latest")).first()["latest"]
    last_year, last_month = (latest["year"], latest["month"]) if latest else (None, 12)
    months = F.when(F.col("year") == F.lit(last_year), F.lit(last_month)).otherwise(12).cast("int")
    total = (F.col("med_sales") + F.col("rec_sales")).cast("long")
    return annual_revenue(sales, tax).select("county", "year", months.alias("months"), total.alias("total_rev")).withColumn(
        "full_year_rev", F.expr("total_rev * 12 div months")
    )


def orphan_tax_months(sales: DataFrame, tax: DataFrame) -> DataFrame:
    """Tax county-months with no sales row, which annual revenue therefore leaves out."""
    tax_t = month_totals(monthly_tax(tax), TAX_AMOUNTS, "tax_rows")
    sales_keys = monthly_revenue(sales).select(*MONTH_KEYS)
    return tax_t.join(sales_keys, MONTH_KEYS, "left_anti").select(
        *MONTH_KEYS, "tax_rows", *TAX_AMOUNTS
    )


def blank_code_indicators(sales: DataFrame, codes: dict[str, list] | None = None) -> DataFrame:
    """Replaces the two blank-code columns by one 0/1 column per code value."""
    code_cols = ["med_blank_code", "rec_blank_code"]
    base = sales.select("county", "year", "month", *SALES_AMOUNTS, *code_cols)
    if codes is None:
        codes = {c: distinct_values(sales, c) for c in code_cols}
    return one_hot(base, code_cols, codes)


def revenue_restatements(sales: DataFrame) -> DataFrame:
    """County-months delivered more than once: row count, distinct versions and release span.

    Rows are first reduced to distinct rows with their counts (nulls compare equal in grouping),
    then to keys, so both steps aggregate map-side before shuffling.
    """
    keys = ["county", "year", "month"]
    versions = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .where(F.col("row_count") >= 2)
    )


# Jobs over a folder of raw tables.

def monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue(load(spark, source_dir, "revenue_monthly"))


def monthly_tax_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_tax(load(spark, source_dir, "tax_monthly"))


def revenue_tax_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_tax_monthly(
        monthly_revenue(load(spark, source_dir, "revenue_monthly")),
        monthly_tax(load(spark, source_dir, "tax_monthly")),
    )


def annual_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_revenue(load(spark, source_dir, "revenue_monthly"), load(spark, source_dir, "tax_monthly"))


def full_year_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return full_year_revenue(load(spark, source_dir, "revenue_monthly"), load(spark, source_dir, "tax_monthly"))


def orphan_tax_months_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_tax_months(
        load(spark, source_dir, "revenue_monthly"), load(spark, source_dir, "tax_monthly")
    )


def blank_code_indicators_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return blank_code_indicators(load(spark, source_dir, "revenue_monthly"))


def revenue_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_restatements(load(spark, source_dir, "revenue_monthly"))


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.

MONTHLY_REVENUE_SQL = """
SELECT county, make_date(year, month, 1) AS month_start,
       trunc(coalesce(med_sales, 0))::BIGINT AS med_sales,
       trunc(coalesce(rec_sales, 0))::BIGINT AS rec_sales
FROM revenue_monthly
"""

MONTHLY_TAX_SQL = """
SELECT county, make_date(year, month, 1) AS month_start,
       trunc(coalesce(med_tax_rev, 0))::BIGINT AS med_tax_rev,
       trunc(coalesce(rec_tax_rev, 0))::BIGINT AS rec_tax_rev
FROM tax_monthly
"""

REVENUE_TAX_MONTHLY_SQL = f"""
WITH s AS ({MONTHLY_REVENUE_SQL}), t AS ({MONTHLY_TAX_SQL})
SELECT s.county, s.month_start, s.med_sales, s.rec_sales, t.med_tax_rev, t.rec_tax_rev
FROM s LEFT JOIN t ON s.county = t.county AND s.month_start = t.month_start
"""

ANNUAL_REVENUE_SQL = f"""
WITH p AS ({REVENUE_TAX_MONTHLY_SQL})
SELECT county, year(month_start)::INTEGER AS year,
       sum(med_sales)::BIGINT AS med_sales, sum(rec_sales)::BIGINT AS rec_sales,
       coalesce(sum(med_tax_rev), 0)::BIGINT AS med_tax_rev,
       coalesce(sum(rec_tax_rev), 0)::BIGINT AS rec_tax_rev
FROM p GROUP BY county, year(month_start)
"""

FULL_YEAR_REVENUE_SQL = f"""
WITH last AS (
  SELECT year, max(month) AS month FROM revenue_monthly
  WHERE year = (SELECT max(year) FROM revenue_monthly) GROUP BY year
), a AS (
  SELECT r.county, r.year, coalesce(last.month, 12)::INTEGER AS months, (med_sales + rec_sales)::BIGINT AS total_rev
  FROM ({ANNUAL_REVENUE_SQL}) r LEFT JOIN last USING (year)
)
SELECT county, year, months, total_rev, (total_rev * 12 // months)::BIGINT AS full_year_rev FROM a
"""

ORPHAN_TAX_MONTHS_SQL = f"""
WITH s AS ({MONTHLY_REVENUE_SQL}), t AS ({MONTHLY_TAX_SQL})
SELECT county, month_start, count(*)::BIGINT AS tax_rows,
       sum(med_tax_rev)::BIGINT AS med_tax_rev, sum(rec_tax_rev)::BIGINT AS rec_tax_rev
FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.county = t.county AND s.month_start = t.month_start)
GROUP BY county, month_start
"""

BLANK_CODE_INDICATORS_SQL = """
SELECT county, year, month, med_sales, rec_sales,
       coalesce((med_blank_code = 'C')::INTEGER, 0) AS med_blank_code_C,
       coalesce((med_blank_code = 'NR')::INTEGER, 0) AS med_blank_code_NR,
       coalesce((rec_blank_code = 'C')::INTEGER, 0) AS rec_blank_code_C,
       coalesce((rec_blank_code = 'NR')::INTEGER, 0) AS rec_blank_code_NR
FROM revenue_monthly
"""

REVENUE_RESTATEMENTS_SQL = """
WITH v AS (
  SELECT county, year, month, med_sales, rec_sales, med_blank_code, rec_blank_code,
         published_at, count(*) AS n
  FROM revenue_monthly
  GROUP BY ALL
)
SELECT county, year, month, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM v GROUP BY county, year, month HAVING sum(n) >= 2
"""
