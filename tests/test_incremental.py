import tempfile

from pyspark.sql import functions as F

from regionpanel.plans import incremental, panel
from regionpanel.sources.catalog import SOURCE_SCHEMAS, load

from .conftest import rows_of_spark


def test_batches_merge_to_the_full_panel(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = {name: load(spark, sf_small, name) for name in SOURCE_SCHEMAS}
    pop_early = (F.col("year") < 2015) & (F.col("county") != "Grey Harbor")
    cutoff = t["revenue_monthly"].agg(F.percentile_approx("published_at", 0.7)).first()[0]
    cells_a, cells_b = t["license_cells"].randomSplit([0.5, 0.5], seed=11)
    inc_a, inc_b = t["personal_income"].randomSplit([0.7, 0.3], seed=12)
    first = {
        "pop_by_age": t["pop_by_age"].where(pop_early),
        "revenue_monthly": t["revenue_monthly"].where(F.col("published_at") < cutoff),
        "tax_monthly": t["tax_monthly"].where(F.col("year") < 2020),
        "personal_income": inc_a,
        "unemployment_rates": t["unemployment_rates"],
        "license_cells": cells_a,
        "zip_pages": t["zip_pages"],
    }
    second = {
        "pop_by_age": t["pop_by_age"].where(~pop_early),
        "revenue_monthly": t["revenue_monthly"].where(F.col("published_at") >= cutoff),
        "license_cells": cells_b,
    }
    third = {"tax_monthly": t["tax_monthly"].where(F.col("year") >= 2020), "personal_income": inc_b}
    incremental.apply_batch(spark, folder, 0, first)
    incremental.apply_batch(spark, folder, 1, second)
    incremental.apply_batch(spark, folder, 1, second)
    out = incremental.apply_batch(spark, folder, 2, third)
    want = panel.county_panel(panel.panel_inputs(spark, sf_small))
    assert out.columns == want.columns
    assert rows_of_spark(out) == rows_of_spark(want)


def test_touched_rows_only_when_nothing_spans(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = {name: load(spark, sf_small, name) for name in SOURCE_SCHEMAS}
    late = F.col("county") == "Aladale"
    base = {name: t[name] for name in incremental.PANEL_SOURCES}
    base["revenue_monthly"] = t["revenue_monthly"].where(~late)
    incremental.apply_batch(spark, folder, 0, base)
    out = incremental.apply_batch(spark, folder, 1, {"revenue_monthly": t["revenue_monthly"].where(late)})
    want = panel.county_panel(panel.panel_inputs(spark, sf_small))
    assert rows_of_spark(out) == rows_of_spark(want)
