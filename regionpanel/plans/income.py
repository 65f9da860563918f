"""Personal income: choosing the measures and spreading them per county (or state) and year.

The three measures are the most frequent income descriptions after the year filter, counted over
all area types. Their descriptions are a bounded list of three, so the spread is one conditional
aggregation with the measures as literals: the filter reaches the Parquet scan and no pivot value
discovery runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import strip_token
from ..sources.catalog import load

FIRST_YEAR_AFTER = 1989
GROUP_KEYS = ["stateabbrv", "areatyname", "areaname", "area", "periodyear"]


def measure_name(incdesc: str) -> str:
    """Column name of a measure: its description before ' -', lower-cased, spaces as '_'."""
    return incdesc.split(" -", 1)[0].lower().replace(" ", "_")


def income_measure_counts(income: DataFrame, after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """Rows per measure description after the year filter, all area types."""
    return (
        income.where((F.col("periodyear") > after_year) & F.col("incdesc").isNotNull())
        .groupBy("incdesc")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def top_income_measures(income: DataFrame, k: int = 3, after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """The k most frequent descriptions, ties broken by description ascending."""
    order = [F.col("row_count").desc(), F.col("incdesc").asc()]
    top = income_measure_counts(income, after_year).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "incdesc", "row_count"
    )


def chosen_measures(income: DataFrame, k: int = 3, after_year: int = FIRST_YEAR_AFTER) -> dict[str, str]:
    """Column name to description of the chosen measures, sorted by column name."""
    descs = [r["incdesc"] for r in top_income_measures(income, k, after_year).collect()]
    names = {}
    for d in descs:
        name = measure_name(d)
        if name in names:
            raise ValueError(f"measures {names[name]!r} and {d!r} share the column name {name}")
        names[name] = d
    return dict(sorted(names.items()))


def income_by_area(income: DataFrame, area_type: str, measures: dict[str, str],
                   after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """Income sums per area group and year, one column per measure.

    A group's measure is the sum of its non-null incomes (0 when all are null), or null when the
    group has no row of that measure.
    """
    descs = list(measures.values())
    rows = income.where(
        (F.col("periodyear") > after_year)
        & F.col("incdesc").isin(descs)
        & (F.col("areatyname") == area_type)
    )
    aggs = []
    for name, desc in measures.items():
        hit = F.col("incdesc") == desc
        aggs.append(
            F.when(F.count(F.when(hit, F.lit(1))) > 0, F.coalesce(F.sum(F.when(hit, F.col("income"))), F.lit(0)))
            .cast("long")
            .alias(name)
        )
    return rows.groupBy(*GROUP_KEYS).agg(*aggs)


def income_profile(income: DataFrame, k: int = 3, measures: dict[str, str] | None = None) -> DataFrame:
    """The chosen income measures per county and year.

    ``measures`` (column name to description) defaults to the top k descriptions of ``income``.
    """
    measures = chosen_measures(income, k) if measures is None else measures
    return income_by_area(income, "County", measures).select(
        strip_token("areaname").alias("county"), F.col("periodyear").alias("year"), *measures
    )


def state_income_profile(income: DataFrame, k: int = 3) -> DataFrame:
    """The chosen income measures per state and year."""
    measures = chosen_measures(income, k)
    return income_by_area(income, "State", measures).select(
        "stateabbrv", F.col("periodyear").alias("year"), *measures
    )


def income_measure_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return income_measure_counts(load(spark, source_dir, "personal_income"))


def top_income_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_income_measures(load(spark, source_dir, "personal_income"))


def income_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return income_profile(load(spark, source_dir, "personal_income"))


def state_income_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_income_profile(load(spark, source_dir, "personal_income"))


# Reference SQL (DuckDB) over the raw tables.

INCOME_MEASURE_COUNTS_SQL = """
SELECT incdesc, count(*)::BIGINT AS row_count FROM personal_income
WHERE periodyear > 1989 AND incdesc IS NOT NULL GROUP BY incdesc
"""

TOP_INCOME_MEASURES_SQL = f"""
SELECT (row_number() OVER (ORDER BY row_count DESC, incdesc))::INTEGER AS rank, incdesc, row_count
FROM ({INCOME_MEASURE_COUNTS_SQL}) ORDER BY row_count DESC, incdesc LIMIT 3
"""

_SPREAD_SQL = f"""
WITH top AS ({TOP_INCOME_MEASURES_SQL}),
g AS (
  SELECT stateabbrv, areatyname, areaname, area, periodyear, incdesc,
         coalesce(sum(income), 0) AS income
  FROM personal_income WHERE periodyear > 1989 AND incdesc IN (SELECT incdesc FROM top)
  GROUP BY ALL
)
SELECT stateabbrv, areatyname, areaname, area, periodyear,
  max(CASE WHEN incdesc LIKE 'Median Household Income -%' THEN income END)::BIGINT AS median_household_income,
  max(CASE WHEN incdesc LIKE 'Per Capita Personal Income -%' THEN income END)::BIGINT AS per_capita_personal_income,
  max(CASE WHEN incdesc LIKE 'Total Personal Income -%' THEN income END)::BIGINT AS total_personal_income
FROM g GROUP BY ALL
"""

_COUNTY_SQL = r"regexp_replace(replace(areaname, 'County', ''), '^\s+|\s+$', '', 'g')"

INCOME_PROFILE_SQL = f"""
SELECT {_COUNTY_SQL} AS county, periodyear AS year,
       median_household_income, per_capita_personal_income, total_personal_income
FROM ({_SPREAD_SQL}) WHERE areatyname = 'County'
"""

STATE_INCOME_PROFILE_SQL = f"""
SELECT stateabbrv, periodyear AS year,
       median_household_income, per_capita_personal_income, total_personal_income
FROM ({_SPREAD_SQL}) WHERE areatyname = 'State'
"""
