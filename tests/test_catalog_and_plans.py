import os
import tempfile

import pytest
from pyspark.sql import functions as F

from regionpanel import storage
from regionpanel.plans import income, panel, population, shops
from regionpanel.sources import catalog
from regionpanel.sources.licenses import license_roster
from regionpanel.sources.zip_pages import zip_lookup

from .conftest import assert_same_rows, duck


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_counts_and_views(spark, sf_small):
    assert_same_rows(catalog.source_catalog(spark, sf_small), duck(sf_small), catalog.SOURCE_CATALOG_SQL)
    assert spark.table("license_cells").count() == duck(sf_small).execute(
        "SELECT count(*) FROM license_cells").fetchone()[0]


def test_catalog_rejects_schema_drift(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in catalog.SOURCE_SCHEMAS:
        df = spark.read.parquet(catalog.source_path(sf_small, name))
        if name == "tax_monthly":
            df = df.withColumn("month", F.col("month").cast("string"))
        if name == "zip_pages":
            df = df.drop("fetched_at")
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(ValueError, match="tax_monthly"):
        catalog.source_catalog(spark, folder)
    problems = catalog.schema_mismatches(
        spark.read.parquet(os.path.join(folder, "zip_pages.parquet")).schema, catalog.SOURCE_SCHEMAS["zip_pages"]
    )
    assert problems == ["missing column fetched_at"]


def test_stored_table_switches_whole_versions(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    assert storage.read_table(spark, table) is None
    storage.replace_table(spark.range(3), table)
    staged = storage.write_version(spark.range(10), table)
    assert storage.read_table(spark, table).count() == 3
    storage.commit_version(spark, table, staged)
    assert storage.read_table(spark, table).count() == 10


def test_lookups_are_broadcast_and_filters_reach_the_scan(spark, sf_small):
    counts = shops.shop_counts(license_roster(catalog.load(spark, sf_small, "license_cells")),
                               zip_lookup(catalog.load(spark, sf_small, "zip_pages")))
    plan = _plan(counts)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    inc = income.income_profile(catalog.load(spark, sf_small, "personal_income"))
    assert "GreaterThan(periodyear,1989)" in _plan(inc)
    pop = population.population_profile(catalog.load(spark, sf_small, "pop_by_age"))
    # The raw table was read once, when its sums were written; the grid and all joins start from these.
    assert "FileScan" not in _plan(pop)
    assert "FileScan" not in _plan(population.age_bands(catalog.load(spark, sf_small, "pop_by_age")))


def test_python_runs_only_in_the_entity_decoder(spark, sf_small):
    plan = _plan(panel.county_panel(panel.panel_inputs(spark, sf_small)))
    python_nodes = [line for line in plan.splitlines() if "EvalPython" in line]
    assert python_nodes and "BatchEvalPython" not in plan
    assert all("decode_entities" in line for line in python_nodes)


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    pop = catalog.load(spark, sf_small, "pop_by_age")
    a = population.population_profile(pop)
    b = population.population_profile(pop.repartition(13, "tract"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_band_totals_add_up_to_population(spark, sf_small):
    profile = population.population_profile(catalog.load(spark, sf_small, "pop_by_age"))
    bands = population.age_bands(catalog.load(spark, sf_small, "pop_by_age"))
    total = bands.groupBy("county", "year").agg(F.sum("totalPopulation").alias("t"))
    joined = profile.join(total, ["county", "year"])
    assert joined.where(F.col("t") != F.col("global_total_pop")).count() == 0
    assert joined.count() == profile.count()


def test_matched_and_unmatched_add_up(spark, sf_small):
    summary = shops.license_zip_match_summary_job(spark, sf_small)
    assert summary.where(F.col("shop_rows") != F.col("matched_rows") + F.col("unmatched_rows")).count() == 0
    lost = shops.unmatched_licenses_job(spark, sf_small).count()
    assert summary.agg(F.sum("unmatched_rows")).first()[0] == lost


def test_panel_keys_are_the_union_of_input_keys(spark, sf_small):
    inputs = panel.panel_inputs(spark, sf_small)
    keys = None
    for df in inputs.values():
        k = df.select("county", "year")
        keys = k if keys is None else keys.union(k)
    built = panel.county_panel(inputs).select("county", "year").distinct()
    union = keys.distinct()
    assert built.exceptAll(union).count() == 0 and union.exceptAll(built).count() == 0


def test_stored_panel_prunes_years(spark, sf_small):
    panel.county_panel_job(spark, sf_small)
    one_year = panel.stored_panel(spark, sf_small).where(F.col("year") == 2018)
    plan = _plan(one_year)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert one_year.count() == panel.county_panel(panel.panel_inputs(spark, sf_small)).where("year = 2018").count()
