"""Shop license files as cell grids: file tags, layouts, junk rows and the roster.

License files arrive as rows of cells (``file_path``, ``row_no``, ``cells``), one per sheet or
table row. Their layout depends on the file:

- ``sheet`` (workbooks): row 0 a preamble, row 1 the header, shop rows after; some headers carry an
  extra 'License Type ' column, which is dropped. A header may repeat mid-file.
- ``titled`` (tables with a title): row 0 a title, row 1 the header.
- ``titled_borrowed``: row 0 a title and no header of its own; it uses the header of the file
  named by ``header_from`` in the same folder.
- ``licensee_zip``: row 0 the header; cell 0 is 'licensee\\nzip'; page-break rows recur.
- ``licensee_block``: no header; cell 0 is 'licensee\\naddress\\ncity\\nzip'.

A file's tags and layout are pure functions of its path, computed on each row. Only the header
needs a lookup: the header rows (one per file) are broadcast to the cell rows after a size check,
so a file holding most of the rows never lands in one join task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col, recode
from ..operators.relational import fits_broadcast
from ..sources.catalog import load

ROSTER_FIELDS = ["licensee", "dba", "license_num", "address", "city", "zip"]
LICENSE_TYPE_HEADER = "License Type "


@dataclass(frozen=True)
class Layout:
    name: str
    title_row: int | None
    header_row: int | None
    header_from: str | None = None
    zip_line: int | None = None  # 1-based line of cell 0 holding the zip; -1 for the last line
    page_breaks: bool = False


LAYOUTS = {
    "sheet": Layout("sheet", title_row=0, header_row=1),
    "titled": Layout("titled", title_row=0, header_row=1),
    "titled_borrowed": Layout("titled_borrowed", title_row=0, header_row=None, header_from="med_2014"),
    "licensee_zip": Layout("licensee_zip", title_row=None, header_row=0, zip_line=2, page_breaks=True),
    "licensee_block": Layout("licensee_block", title_row=None, header_row=None, zip_line=-1),
}

# Layout of each file stem that is not a workbook; other tables default to ``titled``.
TABLE_LAYOUTS = {
    "med_2014": "titled",
    "rec_2014": "titled_borrowed",
    "rec_2015": "licensee_zip",
    "med_2015": "licensee_block",
}


def file_name(path: str | Column) -> Column:
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def file_stem(path: str | Column) -> Column:
    """File name without folders and without its extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def file_folder(path: str | Column) -> Column:
    return F.regexp_extract(col(path), r"^(.*)/[^/]*$", 1)


def source_of(stem: str | Column) -> Column:
    """First three characters of the stem, with 'ret' (retail) rewritten to 'rec'."""
    return recode(F.substring(col(stem), 1, 3), {"ret": "rec"})


def year_of(stem: str | Column) -> Column:
    """Last four characters of the stem as an int."""
    return F.right(col(stem), F.lit(4)).try_cast("int")


def file_tags(cells: DataFrame) -> DataFrame:
    """One row per distinct file: file_path, stem, source and year."""
    files = cells.select("file_path").distinct()
    stem = file_stem("file_path")
    return files.select("file_path", stem.alias("stem"), source_of(stem).alias("source"),
                        year_of(stem).alias("year"))


def _layout_of(path: Column, stem: Column, table_layouts: dict[str, str]) -> Column:
    ext = F.lower(F.regexp_extract(path, r"\.([^./]*)$", 1))
    expr = F.lit("titled")
    for s, layout in table_layouts.items():
        expr = F.when(stem == s, F.lit(layout)).otherwise(expr)
    return F.when(ext == "xlsx", F.lit("sheet")).otherwise(expr)


def _by_layout(layout: Column, attribute: str, cast: str) -> Column:
    expr = F.lit(None).cast(cast)
    for spec in LAYOUTS.values():
        value = getattr(spec, attribute)
        if value is not None:
            expr = F.when(layout == spec.name, F.lit(value).cast(cast)).otherwise(expr)
    return expr


def with_file_facts(cells: DataFrame, table_layouts: dict[str, str] | None = None) -> DataFrame:
    """Cell rows with their file's tags and layout facts, all pure functions of the path."""
    table_layouts = TABLE_LAYOUTS if table_layouts is None else table_layouts
    stem = file_stem("file_path")
    layout = _layout_of(F.col("file_path"), stem, table_layouts)
    return cells.select(
        "*",
        stem.alias("stem"),
        source_of(stem).alias("source"),
        year_of(stem).alias("year"),
        file_folder("file_path").alias("folder"),
        layout.alias("layout"),
    ).select(
        "*",
        _by_layout(F.col("layout"), "title_row", "int").alias("title_row"),
        _by_layout(F.col("layout"), "header_row", "int").alias("header_row"),
        _by_layout(F.col("layout"), "header_from", "string").alias("header_from"),
    )


def header_group(path: str | Column = "file_path") -> list[Column]:
    """``folder`` and ``header_stem`` of the file whose header a file uses: its own or a borrowed one.

    Files that agree in both depend on the same header, so their rows are derived together.
    """
    stem = file_stem(path)
    borrowed = _by_layout(_layout_of(col(path), stem, TABLE_LAYOUTS), "header_from", "string")
    return [file_folder(path).alias("folder"), F.coalesce(borrowed, stem).alias("header_stem")]


# Highest row number any layout keeps its header on; a plain bound the Parquet reader can use.
MAX_HEADER_ROW = max(l.header_row for l in LAYOUTS.values() if l.header_row is not None)


def header_rows(facts: DataFrame) -> DataFrame:
    """The header row of every file that has one: file_path, folder, stem and header cells."""
    return facts.where(
        (F.col("row_no") <= MAX_HEADER_ROW) & (F.col("row_no") == F.col("header_row"))
    ).select(
        "file_path", "folder", "stem", F.col("cells").alias("header")
    )


def with_headers(facts: DataFrame, headers: DataFrame) -> DataFrame:
    """Adds ``header``: the file's own header row, or the one it borrows from a file in its folder.

    ``headers`` has one row per file and is broadcast after a size check, so the cell rows are
    joined where they are, without a shuffle, even when one file holds most of them.
    """
    own = headers.select("file_path", F.col("header").alias("_own"))
    lent = headers.groupBy("folder", F.col("stem").alias("header_from")).agg(F.min("header").alias("_lent"))
    if fits_broadcast(headers):
        own, lent = F.broadcast(own), F.broadcast(lent)
    return (
        facts.join(own, "file_path", "left")
        .join(lent, ["folder", "header_from"], "left")
        .withColumn("header", F.coalesce(F.col("_own"), F.col("_lent")))
        .drop("_own", "_lent")
    )


def classify_rows(cells: DataFrame, table_layouts: dict[str, str] | None = None) -> DataFrame:
    """Cell rows with their file facts and ``kind``: null for a shop row, else the junk kind."""
    facts = with_file_facts(cells, table_layouts)
    rows = with_headers(facts, header_rows(facts))
    first_cell = F.get(F.col("cells"), 0)
    after_header = F.col("row_no") > F.greatest(
        F.coalesce(F.col("header_row"), F.lit(-1)), F.coalesce(F.col("title_row"), F.lit(-1))
    )
    kind = (
        F.when(F.col("row_no") == F.col("title_row"), F.lit("preamble"))
        .when(F.col("row_no") == F.col("header_row"), F.lit("header"))
        .when((F.col("layout") == "licensee_zip") & first_cell.startswith("Page "), F.lit("page_break"))
        .when(after_header & F.col("header").isNotNull() & F.col("cells").eqNullSafe(F.col("header")),
              F.lit("repeated_header"))
    )
    return rows.withColumn("kind", kind)


def junk_rows(cells: DataFrame, table_layouts: dict[str, str] | None = None) -> DataFrame:
    """Rows that are not shops (preambles, titles, headers, repeated headers, page breaks)."""
    return classify_rows(cells, table_layouts).where(F.col("kind").isNotNull()).select(
        "file_path", "row_no", "kind"
    )


def _roster_fields(layout: Column, cells: Column, header: Column) -> list[Column]:
    """The six roster fields of a shop row, by position or from the lines of cell 0."""
    drop_at = F.when(layout == "sheet", F.coalesce(F.array_position(header, LICENSE_TYPE_HEADER), F.lit(0))) \
        .otherwise(F.lit(0))
    kept = F.when(drop_at > 0, F.filter(cells, lambda _, i: i != drop_at - 1)).otherwise(cells)
    lines = F.split(F.get(cells, 0), "\n")
    zip_from_lines = (
        F.when(layout == "licensee_zip", F.get(lines, LAYOUTS["licensee_zip"].zip_line - 1))
        .when(layout == "licensee_block", F.element_at(lines, -1))
    )
    positional = layout.isin("sheet", "titled", "titled_borrowed")
    fields = []
    for i, name in enumerate(ROSTER_FIELDS):
        value = F.when(positional, F.get(kept, i))
        if name == "zip":
            value = value.otherwise(zip_from_lines)
        fields.append(value.alias(name))
    return fields


def license_roster(cells: DataFrame, table_layouts: dict[str, str] | None = None) -> DataFrame:
    """One row per listed shop: file, row, source, year and six fields, text kept as given."""
    rows = classify_rows(cells, table_layouts).where(F.col("kind").isNull())
    return rows.select(
        "file_path", "row_no", "source", "year",
        *_roster_fields(F.col("layout"), F.col("cells"), F.col("header")),
    )


def license_file_tags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_tags(load(spark, source_dir, "license_cells"))


def license_junk_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the non-shop rows to their own quarantine table and returns it."""
    from .. import storage

    table = storage.job_folder(spark, "license_junk_rows", source_dir) + "/rows"
    storage.replace_table(junk_rows(load(spark, source_dir, "license_cells")), table)
    return storage.read_table(spark, table)


def license_roster_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return license_roster(load(spark, source_dir, "license_cells"))


# Reference SQL (DuckDB) over the raw tables.

LICENSE_FILE_TAGS_SQL = r"""
WITH f AS (SELECT DISTINCT file_path FROM license_cells),
s AS (SELECT file_path, regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') AS stem FROM f)
SELECT file_path, stem,
       CASE WHEN substr(stem, 1, 3) = 'ret' THEN 'rec' ELSE substr(stem, 1, 3) END AS source,
       TRY_CAST(right(stem, 4) AS INTEGER) AS year
FROM s
"""

_FILES_SQL = rf"""
files AS (
  SELECT t.*, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
    CASE WHEN lower(regexp_extract(file_path, '\.([^./]*)$', 1)) = 'xlsx' THEN 'sheet'
         WHEN stem = 'rec_2014' THEN 'titled_borrowed' WHEN stem = 'rec_2015' THEN 'licensee_zip'
         WHEN stem = 'med_2015' THEN 'licensee_block' ELSE 'titled' END AS layout
  FROM ({LICENSE_FILE_TAGS_SQL}) t
), files2 AS (
  SELECT *, CASE WHEN layout IN ('sheet', 'titled', 'titled_borrowed') THEN 0 END AS title_row,
         CASE WHEN layout IN ('sheet', 'titled') THEN 1 WHEN layout = 'licensee_zip' THEN 0 END AS header_row,
         CASE WHEN layout = 'titled_borrowed' THEN 'med_2014' END AS header_from
  FROM files
), own AS (
  SELECT f.folder, f.stem, c.cells AS header FROM files2 f
  JOIN license_cells c ON c.file_path = f.file_path AND c.row_no = f.header_row
), info AS (
  SELECT f.*, coalesce(o.header, l.header) AS header FROM files2 f
  LEFT JOIN own o ON o.folder = f.folder AND o.stem = f.stem
  LEFT JOIN own l ON l.folder = f.folder AND l.stem = f.header_from
), classified AS (
  SELECT c.file_path, c.row_no, c.cells, i.source, i.year, i.layout, i.header,
    CASE WHEN c.row_no = i.title_row THEN 'preamble'
         WHEN c.row_no = i.header_row THEN 'header'
         WHEN i.layout = 'licensee_zip' AND starts_with(c.cells[1], 'Page ') THEN 'page_break'
         WHEN c.row_no > greatest(coalesce(i.header_row, -1), coalesce(i.title_row, -1))
              AND i.header IS NOT NULL AND c.cells IS NOT DISTINCT FROM i.header THEN 'repeated_header'
    END AS kind
  FROM license_cells c JOIN info i ON c.file_path = i.file_path
)"""

LICENSE_JUNK_ROWS_SQL = f"""
WITH {_FILES_SQL}
SELECT file_path, row_no, kind FROM classified WHERE kind IS NOT NULL
"""

LICENSE_ROSTER_SQL = f"""
WITH {_FILES_SQL}, shop AS (
  SELECT *, CASE WHEN layout = 'sheet' THEN coalesce(list_position(header, 'License Type '), 0) ELSE 0 END AS p
  FROM classified WHERE kind IS NULL
), kept AS (
  SELECT *, CASE WHEN p > 0 THEN list_concat(cells[1:p-1], cells[p+1:]) ELSE cells END AS k,
         string_split(cells[1], chr(10)) AS lines
  FROM shop
)
SELECT file_path, row_no, source, year,
  CASE WHEN layout IN ('sheet','titled','titled_borrowed') THEN k[1] END AS licensee,
  CASE WHEN layout IN ('sheet','titled','titled_borrowed') THEN k[2] END AS dba,
  CASE WHEN layout IN ('sheet','titled','titled_borrowed') THEN k[3] END AS license_num,
  CASE WHEN layout IN ('sheet','titled','titled_borrowed') THEN k[4] END AS address,
  CASE WHEN layout IN ('sheet','titled','titled_borrowed') THEN k[5] END AS city,
  CASE WHEN layout IN ('sheet','titled','titled_borrowed') THEN k[6]
       WHEN layout = 'licensee_zip' THEN lines[2]
       WHEN layout = 'licensee_block' THEN lines[-1] END AS zip
FROM kept
"""
