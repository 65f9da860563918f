import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from regionpanel.plans import browse_index, panel, views
from regionpanel.plans.panel import current_panel
from regionpanel.sources.catalog import load


def test_pages_come_from_the_stored_panel_until_a_raw_table_changes(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in panel.PANEL_SOURCES:
        os.symlink(f"{sf_small}/{name}.parquet", f"{folder}/{name}.parquet")
    os.unlink(f"{folder}/revenue_monthly.parquet")
    sales = load(spark, sf_small, "revenue_monthly")
    sales.write.parquet(f"{folder}/revenue_monthly.parquet")
    views.browse_job(spark, folder).collect()
    second = views.browse_job(spark, folder, page=2)
    assert second.inputFiles() and all("/browse/" in path for path in second.inputFiles())
    assert second.count() == 10

    before = panel.market_features_job(spark, folder).agg(F.sum("total_rev")).first()[0]
    # One more made-up sales row.
    extra = sales.where("med_sales > 1000").limit(1).withColumn("county", F.lit("Newly Landed"))
    extra.write.mode("append").parquet(f"{folder}/revenue_monthly.parquet")
    assert panel.market_features_job(spark, folder).agg(F.sum("total_rev")).first()[0] > before
    assert views.browse_job(spark, folder, term="newly landed").count() == 1


@pytest.fixture(scope="module")
def small_ranges():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(browse_index, "RANGE_ROWS", 40)
        yield


@pytest.mark.parametrize("asked", [
    {"page": 1}, {"page": 7}, {"page": 1_000}, {"page": 3, "sort": "unemprate", "ascending": False},
    {"term": "GREY h"}, {"term": "201", "page": 2, "sort": "year"}, {"term": "ñ"}, {"term": "no such text"}, {"term": ".5"},
])
def test_stored_ranges_and_index_give_the_same_pages(spark, sf_small, small_ranges, asked):
    want = views.browse(current_panel(spark, sf_small), **asked)
    got = views.browse_job(spark, sf_small, **asked)
    assert got.columns == want.columns and got.collect() == want.collect()


def test_a_page_and_a_term_read_few_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(browse_index, "RANGE_ROWS", 100)
    rows = spark.range(2_000).select(F.format_string("name %05d", "id").alias("name"), "id")
    order = [F.col("name").asc_nulls_first(), F.col("id").asc_nulls_first()]
    ranges = browse_index.sorted_ranges(rows, order, str(tmp_path / "t"), "a1")
    assert len(ranges.counts) == 20 and sum(n for _, n in ranges.counts) == 2_000
    page = browse_index.page_of_ranges(ranges, order, 150, 10)
    assert [(r.position, r.id) for r in page.collect()] == [(k + 1, k) for k in range(1_490, 1_500)]
    read = re.search(r"range_no#\d+ (?:= (\d+)|IN \(([\d,]+)\))", page._jdf.queryExecution().optimizedPlan().toString())
    assert len((read[1] or read[2]).split(",")) <= 2
    index = browse_index.piece_index(ranges, [F.col("name"), F.col("id").cast("string")], str(tmp_path / "p"), "a1")
    found = browse_index.candidate_rows(ranges, index, "e 01234")
    assert [r.id for r in found.collect()] == [1_234]
    # A new state of the table replaces the copy.
    fewer = browse_index.sorted_ranges(rows.where("id < 50"), order, str(tmp_path / "t"), "a2")
    assert [n for _, n in fewer.counts] == [50]
