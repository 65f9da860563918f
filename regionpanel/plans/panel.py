"""The county-by-year panel, its market features and the model set.

The panel joins five subject tables, each already reduced to county-year grain, with full outer
joins on (county, year) in a fixed order: population, income, revenue, unemployment and shop
counts. Their raw inputs can be large, but the joins run on reduced tables of a few rows per
county and year. Every remaining null becomes 0.

``county_panel`` and ``model_set`` store their results as replaceable tables (see ``storage``);
``refresh`` rebuilds both from the raw tables. Jobs that only read the panel use the stored one for as
long as the raw tables' files are the ones it was built from.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage
from ..functions.columns import row_sum, safe_ratio, strip_token
from ..operators.relational import broadcast_if_small, outer_join_all
from ..sources.catalog import load, source_state
from ..sources.licenses import license_roster
from ..sources.zip_pages import zip_lookup
from . import income, population, revenue, shops, unemployment

PANEL_SOURCES = ["pop_by_age", "revenue_monthly", "tax_monthly", "personal_income",
                 "unemployment_rates", "license_cells", "zip_pages"]
KEYS = ["county", "year"]
SUBJECTS = ["population", "income", "revenue", "unemployment", "shops"]
FLOAT_COLUMNS = {"unemprate"}
FEATURES = [
    "global_total_pop", "median_household_income", "per_capita_personal_income", "unemprate",
    "total_expected_consumers", "med", "rec",
]
LABEL = "total_rev"
MODEL_COLUMNS = KEYS + FEATURES + [LABEL]
DERIVED = ["total_expected_consumers", "total_rev", "rec_sales_per_shop", "med_sales_per_shop",
           "total_sales_per_shop"]
BAND_PREFIX = "expected_consumers_"


def panel_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five subject tables at county-year grain, from a folder of raw tables.

    Building a subject can run small preparatory jobs (the year list of the population grid, the
    income measure choice, the size checks before broadcasting lookups). They do not depend on
    each other, so the subjects are built from separate driver threads and Spark runs those jobs
    side by side.
    """
    builders = {
        "population": lambda: population.population_profile(load(spark, source_dir, "pop_by_age")),
        "income": lambda: income.income_profile(load(spark, source_dir, "personal_income")),
        "revenue": lambda: revenue.annual_revenue(
            load(spark, source_dir, "revenue_monthly"), load(spark, source_dir, "tax_monthly")
        ),
        "unemployment": lambda: unemployment.unemployment_profile(load(spark, source_dir, "unemployment_rates")),
        "shops": lambda: shops.shop_counts(
            license_roster(load(spark, source_dir, "license_cells")),
            zip_lookup(load(spark, source_dir, "zip_pages")),
        ),
    }
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        # Each thread carries the caller's job group and local properties, so cancelling the
        # caller's jobs cancels these too.
        futures = {name: pool.submit(inheritable_thread_target(spark)(build)) for name, build in builders.items()}
        return {name: futures[name].result() for name in SUBJECTS}


def county_panel(inputs: dict[str, DataFrame]) -> DataFrame:
    """Full outer join of the five subjects on (county, year), nulls filled with 0."""
    frames = [inputs[s] for s in SUBJECTS]
    joined = outer_join_all(frames, KEYS)
    values = [c for f in frames for c in f.columns if c not in KEYS]
    filled = [
        F.coalesce(F.col(c), F.lit(0.0 if c in FLOAT_COLUMNS else 0))
        .cast("double" if c in FLOAT_COLUMNS else "long")
        .alias(c)
        for c in values
    ]
    return joined.select(F.col("county"), F.col("year").cast("int"), *filled)


def panel_duplicate_keys(panel: DataFrame) -> DataFrame:
    """County-years occurring more than once in the panel."""
    return panel.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)


def panel_coverage(inputs: dict[str, DataFrame]) -> DataFrame:
    """For each county-year of any subject, which subjects have a row for it.

    One union of the five key sets and one aggregation: a single shuffle on (county, year).
    """
    flags = [f"has_{s}" for s in SUBJECTS]
    tagged = [
        inputs[s].select(*KEYS, *[F.lit(s == other).alias(f"has_{other}") for other in SUBJECTS])
        for s in SUBJECTS
    ]
    return reduce(DataFrame.unionAll, tagged).groupBy(*KEYS).agg(
        *[F.max(f).alias(f) for f in flags]
    )


def market_features(panel: DataFrame) -> DataFrame:
    """Replaces the band consumer columns by their total and adds revenue and per-shop sales.

    Applying it to its own output changes nothing: with no band columns left, the existing
    total is kept and the other derived columns are recomputed to the same values.
    """
    bands = [c for c in panel.columns if c.startswith(BAND_PREFIX)]
    total_consumers = row_sum(*bands) if bands else F.col("total_expected_consumers")
    base = [c for c in panel.columns if c not in bands and c not in DERIVED]
    staged = panel.select(
        *base,
        total_consumers.cast("long").alias("total_expected_consumers"),
        row_sum("med_sales", "rec_sales").alias("total_rev"),
        (F.coalesce(F.col("rec"), F.lit(0)) + F.coalesce(F.col("med"), F.lit(0))).alias("_shops"),
    )
    return staged.select(
        *base, "total_expected_consumers", "total_rev",
        safe_ratio("rec_sales", "rec").alias("rec_sales_per_shop"),
        safe_ratio("med_sales", "med").alias("med_sales_per_shop"),
        safe_ratio("total_rev", "_shops").alias("total_sales_per_shop"),
    )


def model_set(features: DataFrame) -> DataFrame:
    """County-years with revenue and the ten modelling columns (keys, seven features, label)."""
    return features.where(F.col(LABEL) > 0).select(*MODEL_COLUMNS)


def unserved_markets(features: DataFrame) -> DataFrame:
    """County-years without revenue, with the features needed to estimate their revenue."""
    return features.where(F.col(LABEL) == 0).select(*KEYS, *FEATURES)


def market_totals_by_year(features: DataFrame) -> DataFrame:
    """Yearly totals across counties, and how many counties there are and have revenue."""
    sums = ["total_rev", "med_sales", "rec_sales", "med", "rec", "total_expected_consumers",
            "global_total_pop"]
    return features.groupBy("year").agg(
        F.count_distinct("county").alias("counties"),
        F.count_distinct(F.when(F.col(LABEL) > 0, F.col("county"))).alias("counties_with_revenue"),
        *[F.sum(c).cast("long").alias(c) for c in sums],
    )


def top_sales_per_shop(features: DataFrame, k: int = 5) -> DataFrame:
    """The k counties with the highest sales per shop in each year, ties by county name."""
    best = (
        features.where(F.col("med") + F.col("rec") > 0)
        .groupBy("year", "county")
        .agg(F.max("total_sales_per_shop").alias("total_sales_per_shop"))
    )
    order = Window.partitionBy("year").orderBy(F.col("total_sales_per_shop").desc(), F.col("county").asc())
    return (
        best.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("year", "rank", "county", "total_sales_per_shop")
    )


def county_growth(features: DataFrame) -> DataFrame:
    """Year-over-year change per county in expected consumers, total revenue and shops.

    Repeated panel rows of one county-year carry the same consumers, revenue and shop counts, so
    each county-year is first reduced to one row (the largest value). A year is compared with the
    year just before it; when that year is missing the changes are null. The window holds one
    county's years, a few dozen rows.
    """
    per_year = features.groupBy(*KEYS).agg(
        F.max("total_expected_consumers").alias("total_expected_consumers"),
        F.max("total_rev").alias("total_rev"),
        F.max(F.col("med") + F.col("rec")).alias("shops"),
    )
    by_year = Window.partitionBy("county").orderBy("year")
    measures = ["total_expected_consumers", "total_rev", "shops"]
    prior = per_year.select(
        "*",
        F.lag("year").over(by_year).alias("_prev_year"),
        *[F.lag(m).over(by_year).alias(f"_prev_{m}") for m in measures],
    )
    consecutive = F.col("_prev_year") == F.col("year") - 1
    return prior.select(
        *KEYS, *measures,
        *[F.when(consecutive, F.col(m) - F.col(f"_prev_{m}")).alias(f"{m}_change") for m in measures],
    )


def revenue_per_capita(features: DataFrame) -> DataFrame:
    """Revenue per resident and per expected consumer for each panel row.

    A ratio is null when its divisor is 0 (no population or no expected consumers).
    """
    rev = F.col("total_rev").cast("double")
    return features.select(
        *KEYS, "total_rev", "global_total_pop", "total_expected_consumers",
        F.when(F.col("global_total_pop") != 0, rev / F.col("global_total_pop")).alias("revenue_per_resident"),
        F.when(F.col("total_expected_consumers") != 0, rev / F.col("total_expected_consumers"))
        .alias("revenue_per_consumer"),
    )


STATE_SUMS = ["global_total_pop", "total_expected_consumers", "total_rev", "med_sales", "rec_sales",
              "med_tax_rev", "rec_tax_rev", "med", "rec"]
LABOUR = ["laborforce", "emplab", "unemp", "unemprate"]


def county_states(income_rows: DataFrame) -> DataFrame:
    """Each county's state, from the county rows of the income table (one state per county)."""
    return (
        income_rows.where(F.col("areatyname") == "County")
        .select(strip_token("areaname").alias("county"), "stateabbrv")
        .groupBy("county").agg(F.min("stateabbrv").alias("stateabbrv"))
    )


def state_labour(rates: DataFrame) -> DataFrame:
    """Final annual state labour rows, the latest benchmark version of each state-year."""
    rows = rates.where((F.col("periodtype") == 1) & (F.col("areatyname") == "State") & (F.col("prelim") == 0))
    latest = rows.groupBy("stateabbrv", F.col("periodyear").alias("year")).agg(
        F.max(F.struct("benchmark", *LABOUR)).alias("_latest")
    )
    return latest.select("stateabbrv", "year", *[F.col(f"_latest.{c}").alias(c) for c in LABOUR])


def state_panel(features: DataFrame, states: DataFrame, state_income: DataFrame, labour: DataFrame) -> DataFrame:
    """The panel rolled up to state and year, beside the state income and labour figures.

    County rows are summed per state (counties without a known state, such as lumped
    remainder-of-state rows, are left out; repeated rows of a county-year count once); the state-level
    income measures and labour rows are joined on (stateabbrv, year) with full outer joins.
    """
    per_year = features.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in STATE_SUMS])
    sums = (
        per_year.join(broadcast_if_small(states), "county", "inner")
        .groupBy("stateabbrv", "year")
        .agg(F.count_distinct("county").alias("counties"), *[F.sum(c).cast("long").alias(c) for c in STATE_SUMS])
    )
    measures = [c for c in state_income.columns if c not in ("stateabbrv", "year")]
    income_by_state = state_income.groupBy("stateabbrv", "year").agg(*[F.max(c).alias(c) for c in measures])
    return (
        sums.join(income_by_state, ["stateabbrv", "year"], "full")
        .join(labour, ["stateabbrv", "year"], "full")
        .select("stateabbrv", F.col("year").cast("int"), "counties", *STATE_SUMS, *measures, *LABOUR)
    )


# Stored tables. The panel is stored partitioned by year: views of one year (maps, colour
# classes) read only that year's files.
PANEL_PARTITION = "year"

# Part of the stored panel's label. A change in how the panel is computed needs a new number, so that
# panels stored before are built anew.
PANEL_RULES = 1


def panel_state(spark: SparkSession, source_dir: str) -> str:
    """What a stored panel depends on: the raw files and the rules of its computation."""
    return f"{source_state(spark, source_dir, PANEL_SOURCES)}r{PANEL_RULES}"


def panel_table(spark: SparkSession, source_dir: str) -> str:
    return storage.job_folder(spark, "panel", source_dir) + "/county_panel"


def model_set_table(spark: SparkSession, source_dir: str) -> str:
    return storage.job_folder(spark, "panel", source_dir) + "/model_set"


def refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilds the stored panel and model set from the raw tables and replaces both.

    The panel version is written first and the model set is computed from that written version,
    so the two always agree and the model set's plan does not repeat the panel's. Each table is
    switched to its new version by one new pointer file.
    """
    panel_path = panel_table(spark, source_dir)
    state = panel_state(spark, source_dir)
    panel = county_panel(panel_inputs(spark, source_dir))
    panel_version = storage.write_version(panel, panel_path, PANEL_PARTITION, state)
    written = storage.read_version(spark, panel_path, panel_version)
    model_path = model_set_table(spark, source_dir)
    model_version = storage.write_version(model_set(market_features(written)), model_path)
    storage.commit_version(spark, panel_path, panel_version)
    storage.commit_version(spark, model_path, model_version)
    return storage.read_table(spark, model_path)


# Jobs over a folder of raw tables.

def county_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the panel, stores it as the new version of the panel table and returns it."""
    state = panel_state(spark, source_dir)
    panel = county_panel(panel_inputs(spark, source_dir))
    storage.replace_table(panel, panel_table(spark, source_dir), PANEL_PARTITION, state)
    return stored_panel(spark, source_dir)


def stored_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current stored panel, partitioned by year, so a year filter reads only that year."""
    return storage.read_table(spark, panel_table(spark, source_dir))


def current_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored panel, built anew first if a file of the raw tables has changed since."""
    if storage.current_label(spark, panel_table(spark, source_dir)) != panel_state(spark, source_dir):
        return county_panel_job(spark, source_dir)
    return stored_panel(spark, source_dir)


def panel_duplicate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_duplicate_keys(current_panel(spark, source_dir))


def panel_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_coverage(panel_inputs(spark, source_dir))


def market_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_features(current_panel(spark, source_dir))


def model_set_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the model set, stores it as the new version of its table and returns it."""
    path = model_set_table(spark, source_dir)
    storage.replace_table(model_set(market_features_job(spark, source_dir)), path)
    return storage.read_table(spark, path)


def refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh(spark, source_dir)


def unserved_markets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unserved_markets(market_features_job(spark, source_dir))


def market_totals_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_totals_by_year(market_features_job(spark, source_dir))


def revenue_per_capita_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_per_capita(market_features_job(spark, source_dir))


def state_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    inc = load(spark, source_dir, "personal_income")
    return state_panel(
        market_features_job(spark, source_dir), county_states(inc), income.state_income_profile(inc),
        state_labour(load(spark, source_dir, "unemployment_rates")),
    )


def county_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return county_growth(market_features_job(spark, source_dir))


def top_sales_per_shop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_sales_per_shop(market_features_job(spark, source_dir))


# Reference SQL (DuckDB) over the raw tables.

_BANDS = ["under_18", "18_29", "30_49", "50_64", "65_plus"]
# Value columns of the panel as the reference SQL builds them, in table order.
PANEL_SQL_VALUES = (
    [f"expected_consumers_{b}" for b in _BANDS]
    + [f"{m}_{b}" for m in ["femalePopulation", "malePopulation", "totalPopulation"] for b in _BANDS]
    + ["global_total_pop", "median_household_income", "per_capita_personal_income",
       "total_personal_income", "med_sales", "rec_sales", "med_tax_rev", "rec_tax_rev",
       "laborforce", "emplab", "unemp", "unemprate", "med", "rec"]
)


def _panel_sql() -> str:
    from ..plans.income import INCOME_PROFILE_SQL
    from ..plans.population import POPULATION_PROFILE_SQL
    from ..plans.revenue import ANNUAL_REVENUE_SQL
    from ..plans.shops import SHOP_COUNTS_SQL
    from ..plans.unemployment import UNEMPLOYMENT_PROFILE_SQL

    values = PANEL_SQL_VALUES
    filled = ",\n  ".join(
        f"coalesce({c}, 0)::DOUBLE AS {c}" if c == "unemprate" else f"coalesce({c}, 0)::BIGINT AS {c}"
        for c in values
    )
    return f"""
WITH p AS ({POPULATION_PROFILE_SQL}), i AS ({INCOME_PROFILE_SQL}), r AS ({ANNUAL_REVENUE_SQL}),
u AS ({UNEMPLOYMENT_PROFILE_SQL}), s AS ({SHOP_COUNTS_SQL})
SELECT county, year::INTEGER AS year,
  {filled}
FROM p FULL JOIN i USING (county, year) FULL JOIN r USING (county, year)
  FULL JOIN u USING (county, year) FULL JOIN s USING (county, year)
"""


COUNTY_PANEL_SQL = _panel_sql()

PANEL_DUPLICATE_KEYS_SQL = f"""
SELECT county, year, count(*)::BIGINT AS row_count FROM ({COUNTY_PANEL_SQL})
GROUP BY county, year HAVING count(*) >= 2
"""

MARKET_FEATURES_SQL = f"""
SELECT * EXCLUDE (expected_consumers_under_18, expected_consumers_18_29, expected_consumers_30_49,
                  expected_consumers_50_64, expected_consumers_65_plus),
  (expected_consumers_under_18 + expected_consumers_18_29 + expected_consumers_30_49
   + expected_consumers_50_64 + expected_consumers_65_plus)::BIGINT AS total_expected_consumers,
  (med_sales + rec_sales)::BIGINT AS total_rev,
  CASE WHEN rec = 0 THEN 0 ELSE rec_sales // rec END::BIGINT AS rec_sales_per_shop,
  CASE WHEN med = 0 THEN 0 ELSE med_sales // med END::BIGINT AS med_sales_per_shop,
  CASE WHEN rec + med = 0 THEN 0 ELSE (med_sales + rec_sales) // (rec + med) END::BIGINT AS total_sales_per_shop
FROM ({COUNTY_PANEL_SQL})
"""

MODEL_SET_SQL = f"""
SELECT county, year, global_total_pop, median_household_income, per_capita_personal_income,
       unemprate, total_expected_consumers, med, rec, total_rev
FROM ({MARKET_FEATURES_SQL}) WHERE total_rev > 0
"""

REFRESH_SQL = MODEL_SET_SQL

UNSERVED_MARKETS_SQL = f"""
SELECT county, year, global_total_pop, median_household_income, per_capita_personal_income,
       unemprate, total_expected_consumers, med, rec
FROM ({MARKET_FEATURES_SQL}) WHERE total_rev = 0
"""

MARKET_TOTALS_BY_YEAR_SQL = f"""
SELECT year, count(DISTINCT county)::BIGINT AS counties,
       count(DISTINCT CASE WHEN total_rev > 0 THEN county END)::BIGINT AS counties_with_revenue,
       sum(total_rev)::BIGINT AS total_rev, sum(med_sales)::BIGINT AS med_sales,
       sum(rec_sales)::BIGINT AS rec_sales, sum(med)::BIGINT AS med, sum(rec)::BIGINT AS rec,
       sum(total_expected_consumers)::BIGINT AS total_expected_consumers,
       sum(global_total_pop)::BIGINT AS global_total_pop
FROM ({MARKET_FEATURES_SQL}) GROUP BY year
"""

TOP_SALES_PER_SHOP_SQL = f"""
WITH b AS (
  SELECT year, county, max(total_sales_per_shop) AS v FROM ({MARKET_FEATURES_SQL})
  WHERE med + rec > 0 GROUP BY year, county
), r AS (
  SELECT year, (row_number() OVER (PARTITION BY year ORDER BY v DESC, county))::INTEGER AS rank,
         county, v::BIGINT AS total_sales_per_shop FROM b
)
SELECT * FROM r WHERE rank <= 5
"""


def _coverage_sql() -> str:
    from ..plans.income import INCOME_PROFILE_SQL
    from ..plans.population import POPULATION_PROFILE_SQL
    from ..plans.revenue import ANNUAL_REVENUE_SQL
    from ..plans.shops import SHOP_COUNTS_SQL
    from ..plans.unemployment import UNEMPLOYMENT_PROFILE_SQL

    parts = {"population": POPULATION_PROFILE_SQL, "income": INCOME_PROFILE_SQL,
             "revenue": ANNUAL_REVENUE_SQL, "unemployment": UNEMPLOYMENT_PROFILE_SQL,
             "shops": SHOP_COUNTS_SQL}
    unions = "\nUNION ALL\n".join(
        f"SELECT county, year, " + ", ".join(f"{str(s == o).upper()} AS has_{o}" for o in SUBJECTS)
        + f" FROM ({sql})"
        for s, sql in parts.items()
    )
    flags = ", ".join(f"bool_or(has_{o}) AS has_{o}" for o in SUBJECTS)
    return f"SELECT county, year, {flags} FROM ({unions}) GROUP BY county, year"


PANEL_COVERAGE_SQL = _coverage_sql()

COUNTY_GROWTH_SQL = f"""
WITH y AS (
  SELECT county, year, max(total_expected_consumers) AS total_expected_consumers,
         max(total_rev) AS total_rev, max(med + rec) AS shops
  FROM ({MARKET_FEATURES_SQL}) GROUP BY county, year
), p AS (
  SELECT *, lag(year) OVER w AS py, lag(total_expected_consumers) OVER w AS pc,
         lag(total_rev) OVER w AS pr, lag(shops) OVER w AS ps
  FROM y WINDOW w AS (PARTITION BY county ORDER BY year)
)
SELECT county, year, total_expected_consumers, total_rev, shops,
       CASE WHEN py = year - 1 THEN total_expected_consumers - pc END AS total_expected_consumers_change,
       CASE WHEN py = year - 1 THEN total_rev - pr END AS total_rev_change,
       CASE WHEN py = year - 1 THEN shops - ps END AS shops_change
FROM p
"""

REVENUE_PER_CAPITA_SQL = f"""
SELECT county, year, total_rev, global_total_pop, total_expected_consumers,
       CASE WHEN global_total_pop <> 0 THEN total_rev::DOUBLE / global_total_pop END AS revenue_per_resident,
       CASE WHEN total_expected_consumers <> 0 THEN total_rev::DOUBLE / total_expected_consumers END
         AS revenue_per_consumer
FROM ({MARKET_FEATURES_SQL})
"""


def _state_panel_sql() -> str:
    from .income import STATE_INCOME_PROFILE_SQL

    sums = ", ".join(f"sum({c})::BIGINT AS {c}" for c in STATE_SUMS)
    largest = ", ".join(f"max({c}) AS {c}" for c in STATE_SUMS)
    return f"""
WITH states AS (
  SELECT regexp_replace(replace(areaname, 'County', ''), '^\\s+|\\s+$', '', 'g') AS county, min(stateabbrv) AS stateabbrv
  FROM personal_income WHERE areatyname = 'County' GROUP BY 1
), s AS (
  SELECT stateabbrv, year, count(DISTINCT f.county)::BIGINT AS counties, {sums}
  FROM (SELECT county, year, {largest} FROM ({MARKET_FEATURES_SQL}) GROUP BY county, year) f JOIN states USING (county) GROUP BY stateabbrv, year
), i AS (
  SELECT stateabbrv, year, max(median_household_income) AS median_household_income,
         max(per_capita_personal_income) AS per_capita_personal_income,
         max(total_personal_income) AS total_personal_income
  FROM ({STATE_INCOME_PROFILE_SQL}) GROUP BY stateabbrv, year
), l AS (
  SELECT stateabbrv, periodyear AS year, arg_max(laborforce, benchmark) AS laborforce,
         arg_max(emplab, benchmark) AS emplab, arg_max(unemp, benchmark) AS unemp,
         arg_max(unemprate, benchmark) AS unemprate
  FROM unemployment_rates WHERE periodtype = 1 AND areatyname = 'State' AND prelim = 0
  GROUP BY stateabbrv, periodyear
)
SELECT stateabbrv, year::INTEGER AS year, counties, {", ".join(STATE_SUMS)},
       median_household_income, per_capita_personal_income, total_personal_income,
       laborforce, emplab, unemp, unemprate
FROM s FULL JOIN i USING (stateabbrv, year) FULL JOIN l USING (stateabbrv, year)
"""


STATE_PANEL_SQL = _state_panel_sql()
