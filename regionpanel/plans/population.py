"""Population by age: bands, the wide county-year profile, consumer estimates and checks.

``pop_by_age`` is the largest source and one county may hold a large share of its rows. Every job
here reads it once and reduces it with a single hash aggregation (partial sums map-side, so a hot
county is pre-aggregated before the shuffle). The reduced rows are written to the checkpoint folder,
and the grid of counties and years and all joins start from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage
from ..functions.columns import AGE_BANDS, USAGE_RATES, age_band, exact_product
from ..operators.relational import distinct_values
from ..sources.catalog import load

MEASURES = ["malePopulation", "femalePopulation", "totalPopulation"]
BAND_LABELS = [label for label, _, _, _ in AGE_BANDS]
SUFFIX = {label: suffix for label, suffix, _, _ in AGE_BANDS}


def county_year_grid(pop: DataFrame) -> DataFrame:
    """Every county occurring in ``pop`` paired with every year occurring in it.

    The years are a short list however large the table is, so the grid is an ``explode`` per
    county rather than a join.
    """
    years = distinct_values(pop, "year", limit=None)
    return pop.select("county").distinct().withColumn(
        "year", F.explode(F.array(*[F.lit(y).cast("int") for y in years]))
    )


def banded_sums(pop: DataFrame) -> DataFrame:
    """Sums of the three measures per (county, year, band), written once.

    Rows whose age has no band are summed under a null band, so that the result names every county
    and year of ``pop``.
    """
    sums = (
        pop.select("county", "year", age_band("age").alias("band"), *MEASURES)
        .groupBy("county", "year", "band")
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )
    storage.storage_root(pop.sparkSession)
    return sums.checkpoint(eager=True)


def age_bands(pop: DataFrame) -> DataFrame:
    """Population per county, year and band on the full county x year x band grid."""
    sums = banded_sums(pop)
    grid = county_year_grid(sums).withColumn("band", F.explode(F.array(*map(F.lit, BAND_LABELS))))
    return grid.join(sums, ["county", "year", "band"], "left").select(
        "county", "year", "band", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MEASURES]
    )


def band_sums(pop: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """Per county-year sums of each measure in each band, as ``<measure>_<suffix>`` columns.

    The (county, year, band) sums are spread to columns by a second aggregation over those few
    rows; county-years with no banded row are filled in from the grid (by default the
    county x year grid of ``pop``) with zeros.
    """
    names = [f"{m}_{SUFFIX[label]}" for m in MEASURES for label in BAND_LABELS]
    sums = banded_sums(pop)
    wide = sums.groupBy("county", "year").agg(*[
        F.sum(F.when(F.col("band") == label, F.col(m))).alias(f"{m}_{SUFFIX[label]}")
        for m in MEASURES
        for label in BAND_LABELS
    ])
    grid = county_year_grid(sums) if grid is None else grid
    return grid.join(wide, ["county", "year"], "left").select(
        "county", "year", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names]
    )


def _expected(label: str) -> Column:
    total = F.col(f"totalPopulation_{SUFFIX[label]}")
    return exact_product(total, USAGE_RATES[label]).cast("long")


def population_profile(pop: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """Wide profile per county-year: expected consumers, population by sex and band, total.

    ``grid`` names the county-years to report; by default every county of ``pop`` in every year.
    """
    sums = band_sums(pop, grid)
    expected = [_expected(label).alias(f"expected_consumers_{SUFFIX[label]}") for label in BAND_LABELS]
    by_sex = [
        F.col(f"{m}_{SUFFIX[label]}")
        for m in ["femalePopulation", "malePopulation", "totalPopulation"]
        for label in BAND_LABELS
    ]
    total = sum((F.col(f"totalPopulation_{SUFFIX[b]}") for b in BAND_LABELS), F.lit(0).cast("long"))
    return sums.select("county", "year", *expected, *by_sex, total.alias("global_total_pop"))


def consumer_estimates(pop: DataFrame) -> DataFrame:
    """Expected consumers truncated per band then summed, beside the exact total truncated once."""
    sums = band_sums(pop)
    per_band = sum((_expected(b) for b in BAND_LABELS), F.lit(0).cast("long"))
    exact = sum(
        (exact_product(F.col(f"totalPopulation_{SUFFIX[b]}"), USAGE_RATES[b]) for b in BAND_LABELS),
        F.lit(0).cast("decimal(20,0)"),
    )
    return sums.select(
        "county", "year",
        per_band.alias("total_expected_consumers"),
        exact.cast("long").alias("weighted_total"),
    )


def quarantine_reason(pop: DataFrame) -> Column:
    """The first rule a population row breaks, or null."""
    age = F.col("age")
    male, female, total = (F.col(m) for m in ["malePopulation", "femalePopulation", "totalPopulation"])
    return (
        F.when(age.isNull() | ~age.between(0, 120), F.lit("age"))
        .when(male.isNull() | female.isNull(), F.lit("missing_count"))
        .when(~(male + female).eqNullSafe(total), F.lit("sum"))
    )


def population_quarantine(pop: DataFrame) -> DataFrame:
    """Population rows that cannot be banded or whose counts are incomplete or inconsistent."""
    return pop.withColumn("reason", quarantine_reason(pop)).where(F.col("reason").isNotNull())


def approx_median_age(pop: DataFrame) -> DataFrame:
    """Median age per county-year from single-year-of-age counts.

    Counts are first summed per (county, year, age), at most 101 rows per county-year, and the
    median is the first age whose running total reaches half the population. That is the exact
    weighted median, well inside the allowed rank error of 1%.
    """
    per_age = (
        pop.where(F.col("age").between(0, 100) & F.col("totalPopulation").isNotNull())
        .groupBy("county", "year", "age")
        .agg(F.sum("totalPopulation").alias("n"))
    )
    group = Window.partitionBy("county", "year")
    running = group.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_age.select(
        "county", "year", "age",
        F.sum("n").over(running).alias("below_or_at"),
        F.sum("n").over(group).alias("total"),
    )
    return ranked.groupBy("county", "year").agg(
        F.min(F.when((F.col("total") > 0) & (F.col("below_or_at") * 2 >= F.col("total")), F.col("age")))
        .cast("int")
        .alias("median_age")
    )


# Jobs over a folder of raw tables.

def age_bands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_bands(load(spark, source_dir, "pop_by_age"))


def population_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return population_profile(load(spark, source_dir, "pop_by_age"))


def consumer_estimates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return consumer_estimates(load(spark, source_dir, "pop_by_age"))


def population_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the quarantined rows as their own stored table and returns that table."""
    table = storage.job_folder(spark, "population_quarantine", source_dir) + "/rows"
    storage.replace_table(population_quarantine(load(spark, source_dir, "pop_by_age")), table)
    return storage.read_table(spark, table)


def approx_median_age_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_median_age(load(spark, source_dir, "pop_by_age"))


# Reference SQL (DuckDB) over the raw tables.

_BAND_SQL = """CASE WHEN age BETWEEN 0 AND 18 THEN '<18' WHEN age BETWEEN 19 AND 29 THEN '18-29'
  WHEN age BETWEEN 30 AND 49 THEN '30-49' WHEN age BETWEEN 50 AND 65 THEN '50-64'
  WHEN age BETWEEN 66 AND 120 THEN '65+' END"""

AGE_BANDS_SQL = f"""
WITH grid AS (
  SELECT c.county, y.year, b.band
  FROM (SELECT DISTINCT county FROM pop_by_age) c,
       (SELECT DISTINCT year FROM pop_by_age) y,
       (VALUES ('<18'), ('18-29'), ('30-49'), ('50-64'), ('65+')) b(band)
), sums AS (
  SELECT county, year, {_BAND_SQL} AS band, sum(malePopulation) AS m, sum(femalePopulation) AS f,
         sum(totalPopulation) AS t
  FROM pop_by_age GROUP BY ALL
)
SELECT g.county, g.year, g.band, coalesce(m, 0)::BIGINT AS malePopulation,
       coalesce(f, 0)::BIGINT AS femalePopulation, coalesce(t, 0)::BIGINT AS totalPopulation
FROM grid g LEFT JOIN sums s ON g.county = s.county AND g.year = s.year AND g.band = s.band
"""

_WIDE_COLUMNS = ",\n".join(
    f"  sum(CASE WHEN band = '{label}' THEN {m} ELSE 0 END)::BIGINT AS {m}_{suffix}"
    for m in ["malePopulation", "femalePopulation", "totalPopulation"]
    for label, suffix, _, _ in AGE_BANDS
)

_BAND_SUMS_SQL = f"""
SELECT county, year,
{_WIDE_COLUMNS}
FROM ({AGE_BANDS_SQL}) GROUP BY county, year
"""

POPULATION_PROFILE_SQL = "SELECT county, year,\n" + ",\n".join(
    [
        f"  trunc(totalPopulation_{suffix} * {USAGE_RATES[label]}::DECIMAL(4,2))::BIGINT"
        f" AS expected_consumers_{suffix}"
        for label, suffix, _, _ in AGE_BANDS
    ]
    + [f"  {m}_{suffix}" for m in ["femalePopulation", "malePopulation", "totalPopulation"]
       for _, suffix, _, _ in AGE_BANDS]
    + ["  (" + " + ".join(f"totalPopulation_{s}" for _, s, _, _ in AGE_BANDS) + ")::BIGINT AS global_total_pop"]
) + f"\nFROM ({_BAND_SUMS_SQL})"

CONSUMER_ESTIMATES_SQL = "SELECT county, year,\n  (" + " + ".join(
    f"trunc(totalPopulation_{s} * {USAGE_RATES[label]}::DECIMAL(4,2))::BIGINT"
    for label, s, _, _ in AGE_BANDS
) + ")::BIGINT AS total_expected_consumers,\n  trunc(" + " + ".join(
    f"totalPopulation_{s}::DECIMAL(20,0) * {USAGE_RATES[label]}::DECIMAL(4,2)"
    for label, s, _, _ in AGE_BANDS
) + f")::BIGINT AS weighted_total\nFROM ({_BAND_SUMS_SQL})"

POPULATION_QUARANTINE_SQL = """
SELECT *, CASE
  WHEN age IS NULL OR age NOT BETWEEN 0 AND 120 THEN 'age'
  WHEN malePopulation IS NULL OR femalePopulation IS NULL THEN 'missing_count'
  WHEN malePopulation + femalePopulation IS DISTINCT FROM totalPopulation THEN 'sum' END AS reason
FROM pop_by_age
WHERE (age IS NULL OR age NOT BETWEEN 0 AND 120) OR malePopulation IS NULL
   OR femalePopulation IS NULL OR malePopulation + femalePopulation IS DISTINCT FROM totalPopulation
"""

APPROX_MEDIAN_AGE_SQL = """
WITH a AS (
  SELECT county, year, age, sum(totalPopulation) AS n FROM pop_by_age
  WHERE age BETWEEN 0 AND 100 AND totalPopulation IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY county, year ORDER BY age) AS cum,
         sum(n) OVER (PARTITION BY county, year) AS total FROM a
)
SELECT county, year, min(CASE WHEN total > 0 AND cum * 2 >= total THEN age END)::INTEGER AS median_age
FROM r GROUP BY county, year
"""
