import pytest
from pyspark.sql import functions as F

from regionpanel import storage
from regionpanel.plans import mapping, panel, views

from .conftest import assert_same_rows, duck

CASES = [
    (panel.county_panel_job, panel.COUNTY_PANEL_SQL),
    (panel.panel_duplicate_keys_job, panel.PANEL_DUPLICATE_KEYS_SQL),
    (panel.panel_coverage_job, panel.PANEL_COVERAGE_SQL),
    (panel.market_features_job, panel.MARKET_FEATURES_SQL),
    (panel.model_set_job, panel.MODEL_SET_SQL),
    (panel.refresh_job, panel.REFRESH_SQL),
    (panel.unserved_markets_job, panel.UNSERVED_MARKETS_SQL),
    (panel.market_totals_by_year_job, panel.MARKET_TOTALS_BY_YEAR_SQL),
    (panel.top_sales_per_shop_job, panel.TOP_SALES_PER_SHOP_SQL),
    (panel.county_growth_job, panel.COUNTY_GROWTH_SQL),
    (panel.revenue_per_capita_job, panel.REVENUE_PER_CAPITA_SQL),
    (panel.state_panel_job, panel.STATE_PANEL_SQL),
    (mapping.log_bins_job, mapping.LOG_BINS_SQL),
    (mapping.map_feed_job, mapping.MAP_FEED_SQL),
    (mapping.shape_vertices_job, mapping.SHAPE_VERTICES_SQL),
    (mapping.unmatched_shapes_job, mapping.UNMATCHED_SHAPES_SQL),
    (views.preview_job, views.PREVIEW_SQL),
    (views.browse_job, views.BROWSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def test_panel_schema(spark, sf_small):
    df = panel.county_panel_job(spark, sf_small)
    types = dict(df.dtypes)
    assert types.pop("county") == "string" and types.pop("year") == "int"
    assert types.pop("unemprate") == "double"
    assert set(types.values()) == {"bigint"}
    assert len(df.columns) == 36


def test_features_are_idempotent(spark, sf_small):
    once = panel.market_features_job(spark, sf_small)
    twice = panel.market_features(once)
    assert once.columns == twice.columns
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_ratios_are_zero_without_shops(spark):
    df = spark.createDataFrame(
        [(100, 0, 0, 0), (0, 0, 0, 0), (7, 0, 2, 0)],
        "med_sales long, rec_sales long, med long, rec long",
    ).withColumn("expected_consumers_18_29", F.lit(1).cast("long"))
    rows = panel.market_features(df).select("med_sales_per_shop", "total_sales_per_shop").collect()
    assert [tuple(r) for r in rows] == [(0, 0), (0, 0), (3, 3)]


def test_refresh_replaces_both_tables(spark, sf_small):
    first = panel.refresh_job(spark, sf_small).count()
    panel_path = panel.panel_table(spark, sf_small)
    before = storage.current_version(spark, panel_path)
    again = panel.refresh_job(spark, sf_small).count()
    after = storage.current_version(spark, panel_path)
    assert first == again and before != after
    stored_panel = storage.read_table(spark, panel_path)
    assert stored_panel.count() == panel.county_panel(panel.panel_inputs(spark, sf_small)).count()


def test_log_classes():
    import math

    lo, hi = 1.0, 1_000_000.0
    def klass(v):
        if v is None or v <= 0:
            return None
        return min(6, max(1, math.floor((math.log(v) - math.log(lo)) / (math.log(hi) - math.log(lo)) * 6) + 1))
    assert [klass(v) for v in [0, 1, 50, 1_000_000]] == [None, 1, 2, 6]


def test_log_bins_edges(spark):
    df = spark.createDataFrame([("a", 2018, v) for v in [0, 1000, 50000, 1_000_000_000, None]],
                               "county string, year int, total_expected_consumers long")
    got = sorted((r.customers, r.color_class) for r in mapping.log_bins(df).collect() if r.customers is not None)
    assert got == [(0.0, None), (1.0, 1), (50.0, 2), (1_000_000.0, 6)]


def test_preview_positions(spark):
    df = spark.range(250).select(F.lit("c").alias("county"), F.col("id").cast("int").alias("year"))
    rows = views.preview(df).collect()
    assert len(rows) == 100
    assert [r.position for r in rows][:3] == [1, 2, 3] and max(r.position for r in rows) == 250
    assert all(r.year == r.position - 1 for r in rows)


def test_browse_search_and_pages(spark):
    df = spark.createDataFrame([(f"C{i:02d}", 2000 + i, 5.0) for i in range(25)] + [("Grey", 1999, 12.5)],
                               "county string, year int, unemprate double")
    assert [r.county for r in views.browse(df, term="grey").collect()] == ["Grey"]
    assert views.browse(df, term="12.5").count() == 1
    assert views.browse(df, term="5.0").count() == 10
    assert [r.position for r in views.browse(df, term="5.0", page=3).collect()] == list(range(21, 26))
    page3 = views.browse(df, page=3).collect()
    assert [r.position for r in page3] == list(range(21, 27))
    desc = views.browse(df, sort="year", ascending=False).collect()
    assert desc[0].year == 2024 and desc[0].position == 1


def test_shape_rings(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [("s", "A", "A", "qa", [0.0, 1.0, nan, 2.0, 3.0], [0.0, 1.0, nan, 2.0])],
        "shape_id string, name string, detailed_name string, state string, lons array<double>, lats array<double>",
    )
    got = [(r.ring, r.vertex_no) for r in mapping.shape_vertices(df).orderBy("vertex_no").collect()]
    assert got == [(0, 0), (0, 1), (1, 3)]


def test_growth_needs_the_year_before(spark):
    df = spark.createDataFrame(
        [("a", 2017, 10, 100, 1, 1), ("a", 2018, 15, 90, 2, 1), ("a", 2020, 20, 50, 0, 0),
         ("a", 2018, 15, 90, 2, 1)],
        "county string, year int, total_expected_consumers long, total_rev long, med long, rec long",
    )
    got = {r.year: (r.total_expected_consumers_change, r.total_rev_change, r.shops_change)
           for r in panel.county_growth(df).collect()}
    assert got == {2017: (None, None, None), 2018: (5, -10, 1), 2020: (None, None, None)}
