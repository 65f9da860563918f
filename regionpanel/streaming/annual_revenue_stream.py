"""Yearly sales and tax per county, kept current while monthly rows stream in.

Both streams are reduced to per county-month totals by one stateful streaming aggregation: the
sales sums and row count, and the tax sums and row count. Those totals are all the yearly sums need
(see ``revenue.annual_from_month_totals``): a tax row that arrives before or after its sales rows
simply updates its county-month. Each micro-batch emits the updated county-months, which replace
their previous values in a stored table; the values are totals, not increments, so a replayed batch
writes the same rows again. The aggregation state lives in the stream checkpoint, so a restart
resumes without counting anything twice. After each batch the yearly results of its years are rebuilt from
the stored totals, so the result table is always current. Both tables are stored by year, and other years
are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..plans.revenue import (
    MONTH_KEYS,
    SALES_AMOUNTS,
    TAX_AMOUNTS,
    annual_from_month_totals,
    monthly_revenue,
    monthly_tax,
)
from .common import file_stream, run_to_completion

TOTALS = SALES_AMOUNTS + ["sales_rows"] + TAX_AMOUNTS + ["tax_rows"]
RESULT_SCHEMA = (
    "county string, year int, med_sales bigint, rec_sales bigint, med_tax_rev bigint, rec_tax_rev bigint"
)


def month_totals_stream(sales: DataFrame, tax: DataFrame) -> DataFrame:
    """Running per county-month totals of two monthly streams."""
    zero = F.lit(0).cast("long")
    s = monthly_revenue(sales).select(
        *MONTH_KEYS, *SALES_AMOUNTS, F.lit(1).cast("long").alias("sales_rows"),
        *[zero.alias(a) for a in TAX_AMOUNTS], zero.alias("tax_rows"),
    )
    t = monthly_tax(tax).select(
        *MONTH_KEYS, *[zero.alias(a) for a in SALES_AMOUNTS], zero.alias("sales_rows"),
        *TAX_AMOUNTS, F.lit(1).cast("long").alias("tax_rows"),
    )
    return s.unionByName(t).groupBy(*MONTH_KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS])


def annual_from_stored_totals(totals: DataFrame) -> DataFrame:
    sales_t = totals.where(F.col("sales_rows") > 0).select(*MONTH_KEYS, *SALES_AMOUNTS, "sales_rows")
    tax_t = totals.where(F.col("tax_rows") > 0).select(*MONTH_KEYS, *TAX_AMOUNTS, "tax_rows")
    return annual_from_month_totals(sales_t, tax_t)


def maintain_annual_revenue(spark: SparkSession, sales: DataFrame, tax: DataFrame, folder: str) -> DataFrame:
    """Runs the two streams to completion and returns yearly revenue over all rows so far."""
    table = f"{folder}/month_totals"
    result_table = f"{folder}/annual_revenue"

    def merge(updated: DataFrame, batch_id: int) -> None:
        # The batch is used twice; without this the stateful aggregation could run again.
        updated = updated.withColumn("year", F.year("month_start")).persist()
        years = storage.partition_values(updated, "year")
        if years:
            current = storage.read_table(spark, table)
            rows = updated if current is None else storage.of_partitions(current, "year", years).join(
                updated.select(*MONTH_KEYS), MONTH_KEYS, "left_anti").unionByName(updated)
            storage.replace_table(rows, table, "year", touched=years)
            totals = storage.of_partitions(storage.read_table(spark, table), "year", years)
            storage.replace_table(annual_from_stored_totals(totals), result_table, "year", touched=years)
        updated.unpersist()

    run_to_completion(month_totals_stream(sales, tax), merge, f"{folder}/checkpoint", output_mode="update")
    result = storage.read_table(spark, result_table)
    return result if result is not None else spark.createDataFrame([], RESULT_SCHEMA)


def annual_revenue_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = storage.job_folder(spark, "annual_revenue_stream", source_dir)
    return maintain_annual_revenue(
        spark, file_stream(spark, source_dir, "revenue_monthly"), file_stream(spark, source_dir, "tax_monthly"), folder
    )
