"""Reading of the text tables and the shared folder for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..storage import storage_root


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps read the written rows, so the work before is not repeated, row positions stay
    fixed, and a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    folder = f"{storage_root(spark)}/llm/{job}-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
