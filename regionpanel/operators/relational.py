"""Relational operators over DataFrames: joins, reshaping, ranking and paging.

They build lazy plans and collect nothing but small, explicitly bounded value lists (category
values that become column names), each behind a cap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import storage_root

# Largest number of rows a side may have to be broadcast by ``broadcast_if_small``.
BROADCAST_ROW_LIMIT = 200_000

# Largest number of distinct values a column may have to become one column per value.
VALUE_COLUMN_LIMIT = 1_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; one cheap job over ``df``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check is one cheap job over ``df`` (a lookup or header table). A larger side is returned
    unmarked, so the join falls back to a shuffle join, where adaptive execution can still split
    skewed keys.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def distinct_values(df: DataFrame, column: str, limit: int | None = VALUE_COLUMN_LIMIT) -> list:
    """The sorted distinct non-null values of ``column``, failing beyond ``limit`` values if it is given."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    found = [r[0] for r in (values if limit is None else values.limit(limit + 1)).collect()]
    if limit is not None and len(found) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(found)


def one_hot(df: DataFrame, columns: list[str], values: dict[str, list] | None = None) -> DataFrame:
    """Replaces each category column by one 0/1 int column per value, named ``<column>_<value>``.

    A null category gives 0 in all its columns. Values not given are discovered (sorted).
    """
    values = dict(values or {})
    out = df
    for c in columns:
        vals = values[c] if c in values else distinct_values(df, c)
        indicators = {
            f"{c}_{v}": F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)) for v in vals
        }
        position = out.columns.index(c)
        kept = [F.col(f"`{n}`") for n in out.columns]
        new_cols = kept[:position] + [e.alias(n) for n, e in indicators.items()] + kept[position + 1:]
        out = out.select(*new_cols)
    return out


def outer_join_all(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Folds the frames, in order, with full outer joins on equal ``keys``.

    A key repeated in one input yields one row per repeat, as in SQL.
    """
    return reduce(lambda left, right: left.join(right, keys, "full"), frames)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns, so the result is deterministic. The
    plan is a single hash aggregation with a map-side partial step, so a hot key is reduced before
    the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in [order_col] + rest]
    ).select(*df.columns)


def first_and_last(df: DataFrame, order: list[Column], reverse: list[Column], n: int) -> DataFrame:
    """The first ``n`` and last ``n`` rows of ``df`` in ``order``, with their 1-based ``position``.

    With at most 2n rows all are returned. ``df`` is first written to the session's checkpoint
    folder, so the count and both ends read it instead of recomputing it. Both ends are
    distributed top-k scans (each partition keeps n rows), so no task ever sees the whole table.
    """
    storage_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    total = df.count()
    head = df.orderBy(*order).limit(n)
    head = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    if total <= 2 * n:
        rest = df.orderBy(*order).offset(n)
        rest = rest.withColumn(
            "position", (F.row_number().over(Window.orderBy(*order)) + F.lit(n)).cast("long")
        )
    else:
        rest = df.orderBy(*reverse).limit(n)
        rest = rest.withColumn(
            "position",
            (F.lit(total + 1) - F.row_number().over(Window.orderBy(*reverse))).cast("long"),
        )
    cols = ["position"] + df.columns
    return head.select(*cols).unionByName(rest.select(*cols))


def page_of(df: DataFrame, order: list[Column], page: int, page_size: int, before: int = 0) -> DataFrame:
    """Rows at places (page-1)*page_size+1 .. page*page_size of ``order``, with ``position``.

    ``before`` rows that come first in the order may be missing in ``df``.
    """
    if page < 1:
        raise ValueError("page is 1-based")
    skip = (page - 1) * page_size
    rows = df.orderBy(*order).offset(skip - before).limit(page_size)
    rows = rows.withColumn(
        "position", (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("long")
    )
    return rows.select("position", *df.columns)


def union_tagged(named: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Unions frames with different columns by name, recording each row's source in ``tag_col``."""
    tagged = [df.withColumn(tag_col, F.lit(name)) for name, df in named.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def normalize_headers(df: DataFrame, cut_at: str | None = None) -> DataFrame:
    """Column names lower-cased with spaces as '_'; with ``cut_at``, each name is first cut
    before that text. Names that collide after the change are rejected."""
    names = []
    for c in df.columns:
        name = c.split(cut_at, 1)[0] if cut_at else c
        names.append(name.lower().replace(" ", "_"))
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def project_by_position(df: DataFrame, start: int, stop: int | None = None,
                        names: list[str] | None = None) -> DataFrame:
    """The columns at positions ``start:stop`` (Python slice rules), renamed to ``names`` if given."""
    picked = df.select(*[F.col(f"`{c}`") for c in df.columns[start:stop]])
    return picked.toDF(*names) if names else picked


def project_by_pattern(df: DataFrame, contains: str | None = None, exclude: tuple[str, ...] = ()) -> DataFrame:
    """The columns whose name contains ``contains`` (all when None), without those in ``exclude``."""
    cols = [c for c in df.columns if (contains is None or contains in c) and c not in exclude]
    return df.select(*[F.col(f"`{c}`") for c in cols])


def left_join_suffixed(left: DataFrame, right: DataFrame, on: list[str],
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join on equal ``on`` columns; other names present on both sides get the suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lx = left.select(*[F.col(f"`{c}`").alias(c + suffixes[0] if c in clash else c) for c in left.columns])
    ry = right.select(*[F.col(f"`{c}`").alias(c + suffixes[1] if c in clash else c) for c in right.columns])
    return lx.join(ry, on, "left")
