"""Views of the panel for people: the landing-page preview and the searchable table.

Both order the whole panel with a total order (the sort column, then every column ascending) and
use distributed top-k scans: each partition keeps only the rows that can reach the requested
places, so the panel is never gathered into one task.

The table is served from a stored copy of the panel, sorted and cut into ranges (see ``browse_index``), so
a page far down reads one range and a search reads only rows that can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..functions.columns import as_text
from ..operators.relational import first_and_last, page_of
from . import browse_index
from .panel import current_panel, panel_table

PREVIEW_ROWS = 50
PAGE_SIZE = 10


def _all_columns(df: DataFrame, descending: bool = False):
    return [
        (F.col(f"`{c}`").desc_nulls_last() if descending else F.col(f"`{c}`").asc_nulls_first())
        for c in df.columns
    ]


def preview(panel: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first and last ``rows`` rows by county, year and then every other column."""
    storage.storage_root(panel.sparkSession)
    return first_and_last(panel, _all_columns(panel), _all_columns(panel, descending=True), rows)


def row_matches(df: DataFrame, term: str) -> "F.Column":
    """True when the lower-cased term is a substring of some column's text, lower-cased."""
    needle = F.lit(term.lower())
    texts = F.array(*[F.lower(as_text(f"`{c}`")) for c in df.columns])
    return F.exists(texts, lambda t: F.coalesce(t.contains(needle), F.lit(False)))


def browse(panel: DataFrame, term: str = "", sort: str = "county", ascending: bool = True,
           page: int = 1, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of the panel rows matching ``term``, sorted by ``sort``, with 1-based positions."""
    rows = panel.where(row_matches(panel, term)) if term else panel
    return page_of(rows, table_order(panel, sort, ascending), page, page_size)


def table_order(panel: DataFrame, sort: str, ascending: bool) -> "list[F.Column]":
    """The order of the table's rows: by ``sort``, and then by every other column ascending."""
    if sort not in panel.columns:
        raise ValueError(f"unknown sort column {sort}")
    first = F.col(f"`{sort}`")
    first = first.asc_nulls_first() if ascending else first.desc_nulls_last()
    return [first] + [F.col(f"`{c}`").asc_nulls_first() for c in panel.columns if c != sort]


def preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview(current_panel(spark, source_dir))


def browse_job(spark: SparkSession, source_dir: str, term: str = "", sort: str = "county",
               ascending: bool = True, page: int = 1) -> DataFrame:
    panel = current_panel(spark, source_dir)
    state = storage.current_version(spark, panel_table(spark, source_dir)).replace("-", "")
    folder = storage.job_folder(spark, "browse", source_dir)
    order = table_order(panel, sort, ascending)
    if len(term) < browse_index.PIECE:
        if term:
            return browse(panel, term, sort, ascending, page)
        layout = browse_index.sorted_ranges(panel, order, f"{folder}/{sort}_{'up' if ascending else 'down'}", state)
        return browse_index.page_of_ranges(layout, order, page, PAGE_SIZE)
    layout = browse_index.sorted_ranges(panel, table_order(panel, "county", True), f"{folder}/county_up", state)
    texts = [F.lower(as_text(f"`{c}`")) for c in panel.columns]
    index = browse_index.piece_index(layout, texts, f"{folder}/pieces", state)
    candidates = browse_index.candidate_rows(layout, index, term.lower()).select(*panel.columns)
    return browse(candidates, term, sort, ascending, page)


def _preview_sql() -> str:
    from .panel import COUNTY_PANEL_SQL, PANEL_SQL_VALUES

    order = ", ".join(["county", "year"] + PANEL_SQL_VALUES)

    return f"""
WITH p AS ({COUNTY_PANEL_SQL}),
o AS (SELECT row_number() OVER (ORDER BY {order})::BIGINT AS position, * FROM p),
n AS (SELECT count(*) AS total FROM p)
SELECT o.* FROM o, n WHERE n.total <= 100 OR position <= 50 OR position > n.total - 50
"""


def _browse_sql() -> str:
    from .panel import COUNTY_PANEL_SQL, PANEL_SQL_VALUES

    order = ", ".join(["county", "year"] + PANEL_SQL_VALUES)

    return f"""
WITH p AS ({COUNTY_PANEL_SQL}),
o AS (SELECT row_number() OVER (ORDER BY {order})::BIGINT AS position, * FROM p)
SELECT * FROM o WHERE position <= 10
"""


PREVIEW_SQL = _preview_sql()
BROWSE_SQL = _browse_sql()
