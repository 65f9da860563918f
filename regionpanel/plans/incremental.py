"""Keeping the stored panel current as batches of raw rows land.

Every batch is first landed: its rows are written under ``landed/<table>/batch=<id>``, so the landed
tables always hold every row received so far. Each of the panel's five subjects is a stored table of its
own at county-year grain, and a batch recomputes only the subjects that its tables feed, and of these only
the county-years that can change:

- those named by its rows, for population, income, revenue and unemployment;
- new cells of the population grid, when a county or year occurs for the first time;
- the years of its license files and of files that use the same headers, for shops;
- the whole subject, when the income measure choice or the zip directory changes.

The changed county-years of the panel are then joined anew from the subject tables and merged into the
stored panel as one new version, which is labelled with the batch. A batch that was merged before is left
alone; one that stopped half way is applied again, which lands and computes the same rows.

Landed rows and stored tables lie in folders by year. A batch for one year reads the landed rows of that
year and writes its part of the tables; new versions share all other years with the ones before. License
rows land without a year, as files can use each other's headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import storage
from ..functions.columns import strip_token
from ..operators.relational import broadcast_if_small, distinct_values
from ..sources.catalog import SOURCE_SCHEMAS
from ..sources.licenses import MAX_HEADER_ROW, file_stem, header_group, license_roster, year_of
from ..sources.zip_pages import zip_lookup
from . import income, population, revenue, shops, unemployment
from .panel import KEYS, PANEL_SOURCES, SUBJECTS, county_panel

SUBJECT_SOURCES = {
    "population": ["pop_by_age"], "income": ["personal_income"], "revenue": ["revenue_monthly", "tax_monthly"],
    "unemployment": ["unemployment_rates"], "shops": ["license_cells", "zip_pages"],
}


# The year by which rows land, where a batch can be limited to some years.
LANDED_YEAR = {"pop_by_age": "year", "revenue_monthly": "year", "tax_monthly": "year",
               "personal_income": "periodyear", "unemployment_rates": "periodyear"}


def landed_path(folder: str, name: str) -> str:
    return f"{folder}/landed/{name}"


def panel_path(folder: str) -> str:
    return f"{folder}/panel"


def subject_path(folder: str, subject: str) -> str:
    return f"{folder}/subjects/{subject}"


def landed_rows(spark: SparkSession, folder: str, name: str, before_batch: int | None = None,
                years: list | None = None) -> DataFrame:
    """Every landed row of one raw table, or only those of batches before ``before_batch`` or of some ``years``."""
    schema = SOURCE_SCHEMAS[name]
    path = landed_path(folder, name)
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(schema.fields + [T.StructField(c, T.IntegerType()) for c in ("batch", "landed_year")])
    rows = spark.read.schema(with_batch).option("basePath", path).parquet(path)
    if before_batch is not None:
        rows = rows.where(F.col("batch") < before_batch)
    if years is not None:
        rows = storage.of_partitions(rows, "landed_year", years)
    return rows.select(*schema.fieldNames())


def _named(rows: DataFrame, county: str | Column = "county", year: str = "year") -> DataFrame:
    """The county-years that raw rows name."""
    county = F.col(county) if isinstance(county, str) else county
    return rows.select(county.alias("county"), F.col(year).cast("int").alias("year")).distinct()


def _within(df: DataFrame, keys: DataFrame, county: str | Column = "county", year: str = "year") -> DataFrame:
    """The rows of ``df`` whose county and year are in ``keys``."""
    county = F.col(county) if isinstance(county, str) else county
    marked = df.withColumn("_county", county).withColumn("_year", F.col(year).cast("int"))
    keys = broadcast_if_small(keys.select(F.col("county").alias("_county"), F.col("year").alias("_year")))
    return marked.join(keys, ["_county", "_year"], "left_semi").select(*df.columns)


def _written(df: DataFrame) -> DataFrame:
    storage.storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _changes(spark: SparkSession, folder: str, subject: str, batch_id: int, batch: dict[str, DataFrame],
             panel: DataFrame | None) -> tuple[DataFrame | None, DataFrame]:
    """The county-years of a subject that a batch can change (None for all), and their new rows.

    What was there before is taken from ``panel``, which only changes once the batch is done.
    """
    rows = {name: landed_rows(spark, folder, name) for name in SUBJECT_SOURCES[subject]}

    def touched(name: str, keys: DataFrame, county: str | Column = "county") -> DataFrame:
        """The landed rows of the county-years ``keys``."""
        years = storage.partition_values(keys, "year")
        return _within(landed_rows(spark, folder, name, years=years), keys, county, LANDED_YEAR[name])

    if subject == "population":
        if panel is None:
            return None, population.population_profile(rows["pop_by_age"])
        named = _named(batch["pop_by_age"])
        stored = storage.read_table(spark, subject_path(folder, subject))
        grid = population.county_year_grid(_written(stored.select(*KEYS).unionByName(named)))
        keys = _written(named.unionByName(grid.join(panel.select(*KEYS), KEYS, "left_anti")).distinct())
        return keys, population.population_profile(touched("pop_by_age", keys), keys)
    if subject == "income":
        measures = income.chosen_measures(rows["personal_income"])
        earlier = landed_rows(spark, folder, "personal_income", before_batch=batch_id)
        if panel is None or income.chosen_measures(earlier) != measures:
            return None, income.income_profile(rows["personal_income"], measures=measures)
        name = strip_token("areaname")
        keys = _written(_named(batch["personal_income"], name, "periodyear"))
        return keys, income.income_profile(touched("personal_income", keys, name), measures=measures)
    if subject == "revenue":
        if panel is None:
            return None, revenue.annual_revenue(rows["revenue_monthly"], rows["tax_monthly"])
        landed = [_named(batch[name]) for name in SUBJECT_SOURCES[subject] if name in batch]
        keys = _written((landed[0].unionByName(landed[1]) if len(landed) > 1 else landed[0]).distinct())
        return keys, revenue.annual_revenue(touched("revenue_monthly", keys), touched("tax_monthly", keys))
    if subject == "unemployment":
        if panel is None:
            return None, unemployment.unemployment_profile(rows["unemployment_rates"])
        name = strip_token("areaname")
        keys = _written(_named(batch["unemployment_rates"], name, "periodyear"))
        return keys, unemployment.unemployment_profile(touched("unemployment_rates", keys, name))
    cells, lookup = rows["license_cells"], zip_lookup(rows["zip_pages"])
    if panel is None or "zip_pages" in batch:
        return None, shops.shop_counts(license_roster(cells), lookup)
    touched = batch["license_cells"].select(*header_group()).distinct()
    files = cells.select("file_path").distinct().select("file_path", *header_group())
    tagged = files.join(touched, ["folder", "header_stem"], "left_semi").select(year_of(file_stem("file_path")).alias("year"))
    # Few however many files there are.
    years = distinct_values(tagged, "year", limit=None)
    # Header rows of other years stay, as files may borrow them.
    needed = cells.where(year_of(file_stem("file_path")).isin(years) | (F.col("row_no") <= MAX_HEADER_ROW))
    fresh = _written(shops.shop_counts(license_roster(needed), lookup).where(F.col("year").isin(years)))
    keys = panel.where(F.col("year").isin(years)).select(*KEYS).unionByName(fresh.select(*KEYS)).distinct()
    return _written(keys), fresh


def _merge(table: str, current: DataFrame | None, keys: DataFrame | None, fresh: DataFrame, label: str) -> None:
    """Replaces the rows of ``keys`` in a stored table by ``fresh``; other years stay as they are."""
    years = None
    if keys is not None and current is not None:
        years = storage.partition_values(keys, "year")
        stored = storage.of_partitions(current, "year", years)
        fresh = stored.join(broadcast_if_small(keys), KEYS, "left_anti").select(*current.columns).unionByName(fresh)
    storage.replace_table(fresh, table, "year", label, years)


def apply_batch(spark: SparkSession, folder: str, batch_id: int, batch: dict[str, DataFrame]) -> DataFrame:
    """Lands one batch of raw rows, merges the panel rows it changes and returns the whole panel.

    Batches have ascending ids. Tables that the panel doesn't use are landed only.
    """
    unknown = set(batch) - set(SOURCE_SCHEMAS)
    if unknown:
        raise ValueError(f"unknown tables {sorted(unknown)}")
    table = panel_path(folder)
    merged = storage.current_label(spark, table)
    if merged is not None and int(merged) >= batch_id:
        return storage.read_table(spark, table)
    for name, rows in batch.items():
        year = F.col(LANDED_YEAR[name]).cast("int") if name in LANDED_YEAR else F.lit(0)
        landed = rows.select(*SOURCE_SCHEMAS[name].fieldNames(), year.alias("landed_year"))
        landed.hint("rebalance", F.col("landed_year")).write.mode("overwrite").partitionBy("landed_year").parquet(
            f"{landed_path(folder, name)}/batch={batch_id}"
        )
    panel = storage.read_table(spark, table)
    label = str(batch_id)
    changed: list[DataFrame | None] = []
    for subject in SUBJECTS:
        if panel is None or set(SUBJECT_SOURCES[subject]) & set(batch):
            keys, fresh = _changes(spark, folder, subject, batch_id, batch, panel)
            path = subject_path(folder, subject)
            _merge(path, storage.read_table(spark, path), keys, fresh, label)
            changed.append(keys)
    subjects = {s: storage.read_table(spark, subject_path(folder, s)) for s in SUBJECTS}
    if any(keys is None for keys in changed):
        _merge(table, None, None, county_panel(subjects), label)
    elif changed:
        keys = changed[0]
        for more in changed[1:]:
            keys = keys.unionByName(more)
        keys = _written(keys.distinct())
        _merge(table, panel, keys, county_panel({s: _within(rows, keys) for s, rows in subjects.items()}), label)
    return storage.read_table(spark, table)
