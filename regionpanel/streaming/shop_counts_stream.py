"""Shop counts per county and year, kept current while license cell rows stream in.

A cell row's meaning depends on its file: the header row decides which cell is the zip, and a
row equal to the header is junk. Rows of one file may arrive over several batches, in any order,
so each micro-batch:

1. lands its rows in a stored cell table, partitioned by the year in the name of the file whose header
   counts (rewriting the same batch folder if the batch is replayed after a stop);
2. re-derives the roster of every file the batch touched, plus the files that use the same header,
   from all landed rows of those files (semi joins on the header's file; only their years are read);
3. replaces those files' per-(file, county, year) counts in a stored contributions table.

After each batch the results of the same years (the contributions summed per county and year) are
replaced too, so the result table always equals ``shop_counts`` over the rows landed so far. Both tables are
stored by year, and the year of a file is in its name, so work per batch grows with the years of the files
it touches, not with the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import storage
from ..operators.relational import broadcast_if_small, distinct_values
from ..plans.shops import shop_counts
from ..sources.catalog import SOURCE_SCHEMAS, load
from ..sources.licenses import file_stem, header_group, license_roster, year_of
from ..sources.zip_pages import zip_lookup
from .common import file_stream, run_to_completion

RESULT_SCHEMA = "county string, year int, med bigint, rec bigint"


def maintain_shop_counts(spark: SparkSession, cells: DataFrame, lookup: DataFrame, folder: str) -> DataFrame:
    """Runs the cell stream to completion and returns shop counts over all rows so far."""
    storage.storage_root(spark)
    landed_root = f"{folder}/landed"
    contrib_table = f"{folder}/contributions"
    result_table = f"{folder}/shop_counts"
    landed_schema = T.StructType(
        SOURCE_SCHEMAS["license_cells"].fields
        + [T.StructField("batch", T.IntegerType()), T.StructField("header_year", T.IntegerType())]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        header_year = F.coalesce(year_of(header_group()[1]), F.lit(0))
        (batch.withColumn("header_year", header_year)
         .write.mode("overwrite").partitionBy("header_year").parquet(f"{landed_root}/batch={batch_id}"))
        touched = batch.select(*header_group(), header_year.alias("header_year")).distinct()
        touched = touched.checkpoint(eager=True)
        groups = broadcast_if_small(touched.select("folder", "header_stem"))
        # Few however many files there are.
        years = distinct_values(touched, "header_year", limit=None)
        landed = (spark.read.schema(landed_schema)
                  .option("basePath", landed_root).parquet(landed_root)
                  .where(F.col("header_year").isin(years))
                  .select("file_path", "row_no", "cells", *header_group())
                  .join(groups, ["folder", "header_stem"], "left_semi")
                  .select("file_path", "row_no", "cells")
                  .dropDuplicates(["file_path", "row_no"]))
        # Counted per file, so each file's contribution can be replaced on its own.
        fresh = shop_counts(license_roster(landed), lookup, keys=("file_path", "county", "year"))
        file_years = storage.partition_values(landed.select(year_of(file_stem("file_path")).alias("year")), "year")
        current = storage.read_table(spark, contrib_table)
        if current is not None:
            kept = storage.of_partitions(current, "year", file_years).select("*", *header_group())
            fresh = kept.join(groups, ["folder", "header_stem"], "left_anti").select(*current.columns).unionByName(fresh)
        storage.replace_table(fresh, contrib_table, "year", touched=file_years)
        counted = storage.of_partitions(storage.read_table(spark, contrib_table), "year", file_years)
        storage.replace_table(county_totals(counted), result_table, "year", touched=file_years)

    run_to_completion(cells, handle, f"{folder}/checkpoint")
    result = storage.read_table(spark, result_table)
    return result if result is not None else spark.createDataFrame([], RESULT_SCHEMA)


def county_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("county", "year").agg(
        F.sum("med").cast("long").alias("med"), F.sum("rec").cast("long").alias("rec")
    )


def shop_counts_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = storage.job_folder(spark, "shop_counts_stream", source_dir)
    lookup = zip_lookup(load(spark, source_dir, "zip_pages"))
    return maintain_shop_counts(spark, file_stream(spark, source_dir, "license_cells"), lookup, folder)
