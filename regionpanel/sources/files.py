"""Raw file sources: CSV folders, workbooks as cell grids, and JSON record maps.

- ``csv_catalog`` reads each CSV of a folder as its own table, all columns as text first, so the
  tokens meaning "missing" can be nulled before any typed cast.
- ``workbook_cells`` turns ``.xlsx`` workbooks into the cell-grid shape of license files
  (file_path, row_no, cells): Spark reads the files as binary rows and a pandas function decodes
  each workbook's first sheet with the standard library. A workbook cannot be split, so each file
  is one task's work.
- ``records_scan`` turns a JSON object of records (code to record) into one row per record.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing in CSV sources.
NULL_TOKENS = ("", "NA", "N/A", "null")

CELL_GRID_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _list(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in found)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """One CSV with a header row; missing tokens become null, then columns get declared types.

    Values that do not parse as the declared type become null rather than failing the job.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cleaned = raw.select(*[
        F.when(F.col(f"`{c}`").isin(*null_tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])
    if schema is None:
        return cleaned
    return cleaned.select(*[
        F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) if f.name in cleaned.columns
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def csv_catalog(spark: SparkSession, folder: str, schemas: dict[str, T.StructType] | None = None,
                null_tokens: tuple[str, ...] = NULL_TOKENS) -> dict[str, DataFrame]:
    """Each ``*.csv`` of ``folder`` as its own table, named after the file stem.

    Files are read one by one: files with different columns must never be read in one call, where
    columns would align by position.
    """
    schemas = schemas or {}
    tables = {}
    for path in _list(spark, f"{folder.rstrip('/')}/*.csv"):
        stem = path.rsplit("/", 1)[-1][: -len(".csv")]
        tables[stem] = read_csv(spark, path, schemas.get(stem), null_tokens)
    return tables


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(_REL)
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook names no first sheet")


def decode_workbook(path: str, content: bytes) -> list[tuple[str, int, list]]:
    """Rows of a workbook's first sheet as (path, 0-based row number, cells), cells placed by
    their reference; empty cells are null and rows end at their last filled cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(book.read(_first_sheet(book)))
    out = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str] = {}
        for cell in row.findall("m:c", _NS):
            kind = cell.get("t")
            if kind == "inlineStr":
                value = _text(cell)
            else:
                v = cell.find("m:v", _NS)
                if v is None or v.text is None:
                    continue
                value = shared[int(v.text)] if kind == "s" else v.text
            values[_column_index(cell.get("r"))] = value
        if not values:
            continue
        width = max(values) + 1
        out.append((path, int(row.get("r")) - 1, [values.get(i) for i in range(width)]))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(decode_workbook(path, bytes(content)))
        yield pd.DataFrame(rows, columns=["file_path", "row_no", "cells"])


def workbook_cells(spark: SparkSession, pattern: str) -> DataFrame:
    """Cell rows (file_path, row_no, cells) of the first sheet of every workbook matching
    ``pattern``; one file per task, decoded where it is read."""
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    return files.mapInPandas(_decode_batches, CELL_GRID_SCHEMA)


def records_scan(df: DataFrame, json_col: str, record_schema: T.StructType, key_name: str = "code") -> DataFrame:
    """One row per record of a JSON object mapping codes to records, with the code as a column."""
    parsed = F.from_json(F.col(json_col), T.MapType(T.StringType(), record_schema))
    return df.select(F.explode(parsed).alias(key_name, "_record")).select(key_name, "_record.*")
