"""Shared pieces of the streaming jobs: file stream sources and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.catalog import SOURCE_SCHEMAS


def file_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of the Parquet files of one source in ``folder``.

    By default the table is ``<folder>/<name>.parquet``, one file or a folder of part files. With
    ``pattern``, the files of ``folder`` whose names match it are read instead. Each new file becomes
    part of a micro-batch, so rows of one table may arrive over many batches.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream needs a folder or a glob; this glob matches the table alone, be it a file or a folder.
    return reader.parquet(folder if pattern else f"{folder}/{name}.parque[t]")


def run_to_completion(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None],
                      checkpoint: str, output_mode: str = "append") -> None:
    """Processes everything available, then stops; the checkpoint makes a rerun resume.

    ``handle_batch`` must be idempotent per batch id: after a stop, the last batch may be handed
    to it again.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
