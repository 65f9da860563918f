"""Which counties border each other, and whether a neighbour has recreational shops.

Two outlines are neighbours when they share a point: their borders touch or cross, or one lies inside
the other. Comparing all edges with each other would grow with the square of their number. Instead each
edge is filed in a grid whose cells are as large as the edge, so that it lies in four cells at most, and
looked up in the grids of all larger edges. Only edges that meet in a cell are compared. Outlines whose
borders don't meet are then tested for lying inside each other, with the boxes of their rings in the
same kind of grid.

Coordinates are taken in whole steps of a millionth of a degree, so that the comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import distinct_values
from ..sources.catalog import load
from ..sources.licenses import license_roster
from ..sources.zip_pages import zip_lookup
from .mapping import DEFAULT_YEAR, shape_vertices
from .shops import SHOP_COUNTS_SQL, shop_counts

STEPS_PER_DEGREE = 1_000_000
BOX = ["x_min", "x_max", "y_min", "y_max"]
CELL = ["level", "cell_x", "cell_y"]


def outline_edges(shapes: DataFrame) -> DataFrame:
    """``shape_id, ring, x1, y1, x2, y2`` of each edge; a ring's last vertex leads back to its first.

    Vertices with a missing coordinate are left out. A ring of one vertex has one edge without length.
    """
    step = lambda c: F.round(F.col(c) * STEPS_PER_DEGREE).cast("long")
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    points = shape_vertices(shapes).where(known("lon") & known("lat")).select(
        "shape_id", "ring", "vertex_no", step("lon").alias("x1"), step("lat").alias("y1")
    )
    order = Window.partitionBy("shape_id", "ring").orderBy("vertex_no")
    following = F.coalesce(F.lead(F.struct("x1", "y1")).over(order), F.first(F.struct("x1", "y1")).over(order))
    return points.withColumn("to", following).select(
        "shape_id", "ring", "vertex_no", "x1", "y1", F.col("to.x1").alias("x2"), F.col("to.y1").alias("y2")
    )


def _boxed(edges: DataFrame) -> DataFrame:
    return edges.select(
        "*", F.least("x1", "x2").alias("x_min"), F.greatest("x1", "x2").alias("x_max"),
        F.least("y1", "y2").alias("y_min"), F.greatest("y1", "y2").alias("y_max"),
    )


def _with_level(boxes: DataFrame) -> DataFrame:
    """Adds the ``level`` whose cells, 2^level steps wide, are at least as large as the box."""
    extent = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min"), F.lit(1))
    return boxes.withColumn("level", F.ceil(F.log2(extent.cast("double"))).cast("int"))


def _filed(boxes: DataFrame, level: Column) -> DataFrame:
    """One row for each cell of ``level`` that a box lies in."""
    cells = lambda low, high: F.explode(F.sequence(
        F.floor(F.col(low) / F.pow(F.lit(2.0), F.col("level"))), F.floor(F.col(high) / F.pow(F.lit(2.0), F.col("level")))
    ))
    return (
        boxes.withColumn("level", level).withColumn("cell_x", cells("x_min", "x_max")).withColumn("cell_y", cells("y_min", "y_max"))
    )


def _met(filed: DataFrame, asking: DataFrame, levels: list[int]) -> DataFrame:
    """Pairs of boxes of different shapes that overlap, columns of ``asking`` prefixed by ``other_``.

    ``filed`` has a ``level`` and is met by boxes of ``asking`` of the same or a lower level.
    """
    larger = F.explode(F.filter(F.array(*map(F.lit, levels)), lambda v: v >= F.col("level")))
    asked = _filed(asking, larger)
    asked = asked.select(*CELL, *[F.col(c).alias(f"other_{c}") for c in asking.columns if c != "level"])
    overlap = (
        (F.col("x_min") <= F.col("other_x_max")) & (F.col("other_x_min") <= F.col("x_max"))
        & (F.col("y_min") <= F.col("other_y_max")) & (F.col("other_y_min") <= F.col("y_max"))
    )
    return _filed(filed, F.col("level")).join(asked, CELL).where((F.col("shape_id") != F.col("other_shape_id")) & overlap)


def _side(x1: str, y1: str, x2: str, y2: str, x: str, y: str) -> Column:
    """Positive if the point lies left of the edge, 0 if it is in line with it."""
    c = F.col
    return F.signum((c(x2) - c(x1)) * (c(y) - c(y1)) - (c(y2) - c(y1)) * (c(x) - c(x1)))


def bordering(edges: DataFrame) -> DataFrame:
    """Pairs ``shape_id, other_shape_id`` of outlines whose borders share a point, in either order."""
    boxes = _with_level(_boxed(edges.drop("ring", "vertex_no")))
    levels = distinct_values(boxes, "level")
    if not levels:
        return edges.select("shape_id", F.col("shape_id").alias("other_shape_id")).limit(0)
    own, other = ["x1", "y1", "x2", "y2"], ["other_x1", "other_y1", "other_x2", "other_y2"]
    crosses = (
        (_side(*own, *other[:2]) * _side(*own, *other[2:]) <= 0) & (_side(*other, *own[:2]) * _side(*other, *own[2:]) <= 0)
    )
    return _both_ways(_met(boxes, boxes, levels).where(crosses))


def _both_ways(pairs: DataFrame) -> DataFrame:
    a, b = F.col("shape_id"), F.col("other_shape_id")
    return pairs.select(a, b).unionAll(pairs.select(b, a)).distinct()


def enclosed(edges: DataFrame, apart_from: DataFrame) -> DataFrame:
    """Pairs of outlines of which one has a ring inside a ring of the other, without the pairs ``apart_from``.

    For outlines whose borders don't meet, one point of a ring tells where all of it lies.
    """
    rings = edges.groupBy("shape_id", "ring").agg(
        F.min("x1").alias("x_min"), F.max("x1").alias("x_max"), F.min("y1").alias("y_min"), F.max("y1").alias("y_max"),
        F.min(F.struct("vertex_no", "x1", "y1")).alias("first"),
    )
    boxes = _with_level(rings.drop("first"))
    levels = distinct_values(boxes, "level")
    if not levels:
        return apart_from.limit(0)
    x, y = F.col("first.x1"), F.col("first.y1")
    points = rings.select("shape_id", "ring", x.alias("x_min"), x.alias("x_max"), y.alias("y_min"), y.alias("y_max"), F.lit(0).alias("level"))
    pair = ["shape_id", "other_shape_id"]
    near = _met(boxes, points, levels).join(apart_from, pair, "left_anti").select(
        *pair, "ring", "other_ring", F.col("other_x_min").alias("x"), F.col("other_y_min").alias("y")
    )
    side = _side("x1", "y1", "x2", "y2", "x", "y")
    up = (F.col("y1") <= F.col("y")) & (F.col("y2") > F.col("y")) & (side > 0)
    down = (F.col("y1") > F.col("y")) & (F.col("y2") <= F.col("y")) & (side < 0)
    turns = near.join(edges, ["shape_id", "ring"]).groupBy(*pair, "ring", "other_ring").agg(
        F.sum(up.cast("int") - down.cast("int")).alias("turns")
    )
    return _both_ways(turns.where("turns != 0"))


def neighbours(shapes: DataFrame) -> DataFrame:
    """Pairs ``shape_id, other_shape_id`` of neighbouring outlines, each pair in both orders."""
    edges = outline_edges(shapes)
    borders = bordering(edges)
    return borders.unionAll(enclosed(edges, borders))


def access_score(shapes: DataFrame, counts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """For each outline its recreational shops, its neighbours, and how many of these have such shops.

    ``counts`` are shop counts by county and year; an outline takes those of the county with its exact name,
    or 0.
    """
    rec = counts.where(F.col("year") == year).groupBy(F.col("county").alias("name")).agg(F.sum("rec").cast("long").alias("rec"))
    named = shapes.select("shape_id", "name").join(rec, "name", "left").select("shape_id", "name", F.coalesce("rec", F.lit(0)).alias("rec"))
    with_rec = named.select(F.col("shape_id").alias("other_shape_id"), (F.col("rec") > 0).cast("long").alias("has_rec"))
    around = neighbours(shapes).join(with_rec, "other_shape_id").groupBy("shape_id").agg(
        F.count("*").alias("neighbours"), F.sum("has_rec").alias("neighbours_with_rec")
    )
    counted = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("neighbours", "neighbours_with_rec")]
    return named.join(around, "shape_id", "left").select("shape_id", "name", "rec", *counted).withColumn(
        "has_access", F.col("neighbours_with_rec") > 0
    )


def access_score_job(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    counts = shop_counts(license_roster(load(spark, source_dir, "license_cells")), zip_lookup(load(spark, source_dir, "zip_pages")))
    return access_score(load(spark, source_dir, "county_shapes"), counts, year)


# Reference SQL (DuckDB): every edge against every other edge.

_SIDE = "sign(({0}.x2 - {0}.x1) * ({1}y{2} - {0}.y1) - ({0}.y2 - {0}.y1) * ({1}x{2} - {0}.x1))"

NEIGHBOURS_SQL = f"""
WITH p AS (
  SELECT shape_id, unnest(generate_series(1, least(len(lons), len(lats)))) AS i, lons, lats FROM county_shapes
), v AS (
  SELECT shape_id, i, lons[i] AS lon, lats[i] AS lat,
         sum((isnan(lons[i]) AND isnan(lats[i]))::INTEGER) OVER (PARTITION BY shape_id ORDER BY i) AS ring FROM p
), k AS (
  SELECT shape_id, ring, i, round(lon * 1000000)::BIGINT AS x1, round(lat * 1000000)::BIGINT AS y1
  FROM v WHERE NOT isnan(lon) AND NOT isnan(lat)
), e AS (
  SELECT *, coalesce(lead(x1) OVER w, first_value(x1) OVER w) AS x2, coalesce(lead(y1) OVER w, first_value(y1) OVER w) AS y2
  FROM k WINDOW w AS (PARTITION BY shape_id, ring ORDER BY i)
), crossing AS (
  SELECT DISTINCT a.shape_id AS a, b.shape_id AS b FROM e a JOIN e b ON a.shape_id <> b.shape_id
    AND least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
    AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
  WHERE {_SIDE.format("a", "b.", "1")} * {_SIDE.format("a", "b.", "2")} <= 0
    AND {_SIDE.format("b", "a.", "1")} * {_SIDE.format("b", "a.", "2")} <= 0
), inside AS (
  SELECT DISTINCT a, b FROM (
    SELECT e.shape_id AS a, q.shape_id AS b, e.ring, q.ring,
           sum(CASE WHEN e.y1 <= q.y1 AND e.y2 > q.y1 AND {_SIDE.format("e", "q.", "1")} > 0 THEN 1
                    WHEN e.y1 > q.y1 AND e.y2 <= q.y1 AND {_SIDE.format("e", "q.", "1")} < 0 THEN -1 ELSE 0 END) AS turns
    FROM e JOIN (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY shape_id, ring ORDER BY i) = 1) q
      ON e.shape_id <> q.shape_id
    GROUP BY e.shape_id, q.shape_id, e.ring, q.ring
  ) WHERE turns <> 0
)
SELECT a, b FROM crossing UNION SELECT a, b FROM inside UNION SELECT b, a FROM inside
"""

ACCESS_SCORE_SQL = f"""
WITH s AS (SELECT county, rec FROM ({SHOP_COUNTS_SQL}) WHERE year = 2018),
r AS (SELECT shape_id, name, coalesce(rec, 0)::BIGINT AS rec FROM county_shapes LEFT JOIN s ON county = name),
n AS (SELECT a, count(*) AS neighbours, count(*) FILTER (rec > 0) AS with_rec
      FROM ({NEIGHBOURS_SQL}) JOIN r ON b = shape_id GROUP BY a)
SELECT shape_id, name, rec, coalesce(neighbours, 0)::BIGINT AS neighbours,
       coalesce(with_rec, 0)::BIGINT AS neighbours_with_rec, coalesce(with_rec, 0) > 0 AS has_access
FROM r LEFT JOIN n ON a = shape_id
"""
