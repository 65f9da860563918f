"""Latest release per county-month, merged into a stored table as rows stream in.

The table is stored by year, so a batch reads and writes only the years that it holds rows of.

Monthly sales and tax rows can be restated months later with new amounts. Each micro-batch is
merged into the stored table by keeping, per (county, year, month), the row with the greatest
``published_at``. The merge is a maximum, so the result does not depend on the order or batching
of arrivals, and merging rows that were already merged changes nothing; a replayed batch after a
stop is therefore harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import storage
from ..operators.relational import latest_per_key
from ..sources.catalog import SOURCE_SCHEMAS
from .common import file_stream, run_to_completion

MONTH_KEYS = ["county", "year", "month"]
RELEASE = "published_at"


def merge_latest(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The stored rows updated with a batch: one row per key, the latest release."""
    rows = batch if stored is None else stored.unionByName(batch)
    return latest_per_key(rows, MONTH_KEYS, RELEASE)


def upsert_stream(spark: SparkSession, stream: DataFrame, name: str, table: str, checkpoint: str) -> DataFrame:
    """Merges every available batch of ``stream`` into ``table`` and returns the table."""
    schema = SOURCE_SCHEMAS[name]

    def merge(batch: DataFrame, batch_id: int) -> None:
        years = storage.partition_values(batch, "year")
        if not years:
            return
        current = storage.read_table(spark, table)
        stored = None if current is None else storage.of_partitions(current, "year", years)
        storage.replace_table(merge_latest(stored, batch), table, "year", touched=years)

    run_to_completion(stream, merge, checkpoint)
    stored = storage.read_table(spark, table)
    return stored if stored is not None else spark.createDataFrame([], schema)


def _upsert_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    folder = storage.job_folder(spark, f"{name}_upsert", source_dir)
    return upsert_stream(spark, file_stream(spark, source_dir, name), name, f"{folder}/table", f"{folder}/checkpoint")


def revenue_month_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _upsert_job(spark, source_dir, "revenue_monthly")


def tax_month_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _upsert_job(spark, source_dir, "tax_monthly")


REVENUE_MONTH_UPSERT_SQL = """
SELECT * FROM revenue_monthly
QUALIFY row_number() OVER (PARTITION BY county, year, month ORDER BY published_at DESC) = 1
"""

TAX_MONTH_UPSERT_SQL = """
SELECT * FROM tax_monthly
QUALIFY row_number() OVER (PARTITION BY county, year, month ORDER BY published_at DESC) = 1
"""
