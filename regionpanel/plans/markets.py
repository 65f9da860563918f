"""Comparison of markets: the shops that a county can carry, segments of similar counties, filled features.

All steps work at county-year grain, on the stored panel or on reduced tables.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage
from ..sources.catalog import load
from .modeling import TEST_YEAR, frozen
from .panel import FEATURES, KEYS, MODEL_COLUMNS, market_features_job
from .population import CONSUMER_ESTIMATES_SQL, consumer_estimates
from .shops import SHOP_COUNTS_SQL, shop_counts_job

FILLED = ["median_household_income", "per_capita_personal_income", "unemprate"]
SEGMENTS = 5


def shop_capacity(consumers: DataFrame, counts: DataFrame) -> DataFrame:
    """Shops that each county would have at the usual number of consumers for one shop.

    That number comes from the counties with shops in the same year, so over these the supported shops add
    up to the shops there are. Years without shops are left out; without any consumers the result is null.
    """
    shops = counts.select(*KEYS, (F.col("med") + F.col("rec")).alias("shops"))
    rows = frozen(
        consumers.join(shops, KEYS, "left").select(*KEYS, "total_expected_consumers", F.coalesce("shops", F.lit(0)).alias("shops"))
    )
    served = rows.where("shops > 0").groupBy("year").agg(
        F.sum("shops").alias("_shops"), F.sum("total_expected_consumers").alias("_consumers")
    )
    # Years with shops only in counties without people, too; one row for each year.
    years = shops.where("shops > 0").select("year").distinct().join(served, "year", "left")
    supported = F.when(F.col("_consumers") != 0, F.col("total_expected_consumers") * F.col("_shops") / F.col("_consumers"))
    return rows.join(F.broadcast(years), "year").select(
        *KEYS, "total_expected_consumers", "shops", supported.cast("double").alias("supported_shops")
    )


def imputed_features(features: DataFrame) -> DataFrame:
    """The model columns with missing incomes and unemployment rates (0) filled from earlier years.

    A value comes from the latest year up to the row's own in which the county has one, the greatest if it
    has several; without one, 0 stays. The window holds the years of one county.
    """
    known = Window.partitionBy("county").orderBy("year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {
        c: F.when(F.col(c) != 0, F.col(c)).otherwise(
            F.coalesce(F.max(F.when(F.col(c) != 0, F.struct("year", F.col(c).alias("value")))).over(known)["value"], F.col(c))
        )
        for c in FILLED
    }
    return features.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in MODEL_COLUMNS])


def market_segments(features: DataFrame, year: int = TEST_YEAR, segments: int = SEGMENTS, rounds: int = 200) -> DataFrame:
    """The county rows of a year in ``segments`` groups of similar markets, with their features scaled to 0-1.

    K-means runs until its centres stand still. Equal rows share a segment.
    """
    rows = features.where(F.col("year") == year)
    ends = rows.agg(F.struct(*[f(c).cast("double").alias(f"{n}_{c}") for c in FEATURES for n, f in (("lo", F.min), ("hi", F.max))]))
    rows = rows.withColumn("_ends", ends.scalar())
    scaled = frozen(rows.select(*KEYS, *[
        F.when(F.col(f"_ends.hi_{c}") == F.col(f"_ends.lo_{c}"), 0.0)
        .otherwise((F.col(c) - F.col(f"_ends.lo_{c}")) / (F.col(f"_ends.hi_{c}") - F.col(f"_ends.lo_{c}"))).alias(c)
        for c in FEATURES
    ]))
    if scaled.isEmpty():
        return scaled.select(*KEYS, F.lit(1).alias("segment"), *FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scaled)
    model = KMeans(k=segments, seed=42, maxIter=rounds, tol=0.0, predictionCol="segment").fit(vectors)
    return model.transform(vectors).select(*KEYS, (F.col("segment") + 1).alias("segment"), *FEATURES)


def shop_capacity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop_capacity(consumer_estimates(load(spark, source_dir, "pop_by_age")), shop_counts_job(spark, source_dir))


def imputed_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the filled features as the new version of their stored table and returns it."""
    table = storage.job_folder(spark, "imputed_features", source_dir) + "/rows"
    storage.replace_table(imputed_features(market_features_job(spark, source_dir)), table)
    return storage.read_table(spark, table)


def market_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_segments(market_features_job(spark, source_dir))


# Reference SQL (DuckDB) over the raw tables.

SHOP_CAPACITY_SQL = f"""
WITH s AS (SELECT county, year, med + rec AS shops FROM ({SHOP_COUNTS_SQL})),
r AS (SELECT c.county, c.year, c.total_expected_consumers, coalesce(s.shops, 0)::BIGINT AS shops
      FROM ({CONSUMER_ESTIMATES_SQL}) c LEFT JOIN s USING (county, year)),
d AS (SELECT year, sum(shops) AS s, sum(total_expected_consumers) AS c FROM r WHERE shops > 0 GROUP BY year)
SELECT r.*, CASE WHEN d.c <> 0 THEN r.total_expected_consumers::DOUBLE * d.s / d.c END AS supported_shops
FROM r LEFT JOIN d USING (year) WHERE r.year IN (SELECT year FROM s WHERE shops > 0)
"""


def _imputed_sql() -> str:
    from .panel import MARKET_FEATURES_SQL

    known = ", ".join(
        f"CASE WHEN {c} <> 0 THEN {c} ELSE coalesce((SELECT arg_max(e.{c}, (e.year, e.{c})) FROM f e WHERE e.county = f.county"
        f" AND e.year <= f.year AND e.{c} <> 0), 0) END AS {c}" for c in FILLED
    )
    return f"""
WITH f AS (SELECT {", ".join(MODEL_COLUMNS)} FROM ({MARKET_FEATURES_SQL}))
SELECT {", ".join(MODEL_COLUMNS)} FROM (SELECT * EXCLUDE ({", ".join(FILLED)}), {known} FROM f)
"""


IMPUTED_FEATURES_SQL = _imputed_sql()
