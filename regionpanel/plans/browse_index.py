"""A stored copy of a table that finds a page or a search term without reading the whole table.

The copy is sorted and cut into ranges of about ``RANGE_ROWS`` rows, each in a folder of its own, and the
number of rows of each range is stored beside it. The place of a page then tells which ranges hold it.

For searches, an index lists for each piece of ``PIECE`` letters the rows that have it in some column. A
row that contains a term has all pieces of the term, so only those rows need a closer look. Copies and index
carry the version of the table that they were made from, and are made anew when it changes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage
from ..operators.relational import page_of

RANGE_ROWS = 100_000
PIECE = 3

# Folders that the pieces are dealt to by their hash; a term reads those of its own pieces.
PIECE_FOLDERS = 64


class Ranges(NamedTuple):
    """Rows with ``range_no`` and ``row_no``, and the number of rows of each range."""

    rows: DataFrame
    counts: list[tuple[int, int]]


def _current(spark: SparkSession, table: str, state: str) -> bool:
    return storage.current_label(spark, table) == state


def sorted_ranges(df: DataFrame, order: list[Column], table: str, state: str) -> Ranges:
    """``df`` stored in ranges of ``order``, a total order. ``state``, letters and digits, names the version of ``df``."""
    spark = df.sparkSession
    counts = f"{table}_counts"
    if not (_current(spark, table, state) and _current(spark, counts, state)):
        n = -(-max(df.count(), 1) // RANGE_ROWS)
        ranged = df.repartitionByRange(n, *order).withColumn("range_no", F.spark_partition_id())
        place = F.row_number().over(Window.partitionBy("range_no").orderBy(*order))
        storage.replace_table(ranged.withColumn("row_no", place), table, "range_no", state)
        storage.replace_table(storage.read_table(spark, table).groupBy("range_no").count().coalesce(1), counts, label=state)
    held = sorted((r.range_no, r["count"]) for r in storage.read_table(spark, counts).collect())
    return Ranges(storage.read_table(spark, table), held)


def page_of_ranges(ranges: Ranges, order: list[Column], page: int, page_size: int) -> DataFrame:
    """One page of all rows, with their ``position``; only the ranges that hold it are read."""
    first, last = (page - 1) * page_size, page * page_size
    holding, before, passed = [], 0, 0
    for number, count in ranges.counts:
        if passed < last and passed + count > first:
            before = before if holding else passed
            holding.append(number)
        passed += count
    rows = ranges.rows.where(F.col("range_no").isin(holding)).drop("range_no", "row_no")
    return page_of(rows, order, page, page_size, before if holding else 0)


def _pieces(text: Column) -> Column:
    starts = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - PIECE + 1)).otherwise(F.array().cast("array<int>"))
    return F.coalesce(F.transform(starts, lambda k: F.substring(text, k, F.lit(PIECE))), F.array().cast("array<string>"))


def _folder(piece: Column) -> Column:
    return F.pmod(F.xxhash64(piece), F.lit(PIECE_FOLDERS)).cast("int")


def piece_index(ranges: Ranges, texts: list[Column], table: str, state: str) -> DataFrame:
    """``piece, range_no, row_no, folder`` for each piece of each row's ``texts``, stored by ``folder``."""
    spark = ranges.rows.sparkSession
    if not _current(spark, table, state):
        pieces = F.array_distinct(F.flatten(F.array(*map(_pieces, texts))))
        listed = ranges.rows.select("range_no", "row_no", F.explode(pieces).alias("piece"))
        storage.replace_table(listed.withColumn("folder", _folder(F.col("piece"))), table, "folder", state)
    return storage.read_table(spark, table)


def candidate_rows(ranges: Ranges, index: DataFrame, term: str) -> DataFrame:
    """The rows that have all pieces of ``term``; only their ranges and the term's parts of the index are read."""
    spark = index.sparkSession
    pieces = sorted({term[k : k + PIECE] for k in range(len(term) - PIECE + 1)})
    folders = [r[0] for r in spark.createDataFrame([(p,) for p in pieces], "piece string").select(_folder(F.col("piece"))).collect()]
    held = index.where(F.col("folder").isin(folders) & F.col("piece").isin(pieces))
    rows = held.groupBy("range_no", "row_no").count().where(F.col("count") == len(pieces)).select("range_no", "row_no")
    storage.storage_root(spark)
    rows = rows.checkpoint(eager=True)
    numbers = storage.partition_values(rows, "range_no")
    return storage.of_partitions(ranges.rows, "range_no", numbers).join(rows, ["range_no", "row_no"], "left_semi")
