"""Edge rules of the panel, license and map jobs, on small made-up tables."""

from pyspark.sql import functions as F

from regionpanel.plans import mapping, panel, unemployment
from regionpanel.sources import licenses
from regionpanel.sources.catalog import SOURCE_SCHEMAS

def test_ratios_of_nonfinite_cases_are_zero(spark):
    df = spark.createDataFrame(
        [(100, 0, 0, 0), (0, 0, 0, 0), (-100, 0, 0, 0), (7, 0, 2, 0)],
        "med_sales long, rec_sales long, med long, rec long",
    ).withColumn("expected_consumers_18_29", F.lit(0).cast("long"))
    got = [r.med_sales_per_shop for r in panel.market_features(df).collect()]
    assert got == [0, 0, 0, 3]

def test_two_annual_labour_rows_give_two_panel_rows(spark):
    rates = spark.createDataFrame(
        [("QA", "County", "A County", 1, 2018, 1, "County", 1, "Annual", 0, 0, 0, b, 100, 95, 5, 5.0)
         for b in (2019, 2020)],
        SOURCE_SCHEMAS["unemployment_rates"],
    )
    empty = lambda cols: spark.createDataFrame([], cols)
    inputs = {
        "population": empty("county string, year int, global_total_pop long"),
        "income": empty("county string, year int, median_household_income long"),
        "revenue": empty("county string, year int, med_sales long"),
        "unemployment": unemployment.unemployment_profile(rates),
        "shops": empty("county string, year int, med long, rec long"),
    }
    built = panel.county_panel(inputs)
    assert built.count() == 2
    assert [tuple(r) for r in panel.panel_duplicate_keys(built).collect()] == [("A", 2018, 2)]

def test_repeated_header_is_found_under_any_partitioning(spark):
    header = ["Licensee", "DBA", "License #", "Street Address", "City", "ZIP"]
    # Made-up roster rows around a header repeated midway.
    rows = [("licenses/xx/rec_2021.xlsx", 0, ["Preamble"]), ("licenses/xx/rec_2021.xlsx", 1, header)]
    rows += [("licenses/xx/rec_2021.xlsx", i, [f"Shop {i}", None, f"403R-{i}", "1 Main", "Town", "10001"])
             for i in range(2, 40)]
    rows.append(("licenses/xx/rec_2021.xlsx", 40, header))
    cells = spark.createDataFrame(rows, SOURCE_SCHEMAS["license_cells"])
    for shuffled in (cells, cells.repartition(7), cells.repartition(3, "row_no")):
        junk = {(r.row_no, r.kind) for r in licenses.junk_rows(shuffled).collect()}
        assert junk == {(0, "preamble"), (1, "header"), (40, "repeated_header")}

def test_map_values_stay_with_their_county(spark):
    features = spark.createDataFrame(
        [("A", 2018, 1.0, 1000), ("B", 2018, 2.0, 50000)],
        "county string, year int, unemprate double, total_expected_consumers long",
    )
    shape = lambda name, sid: (sid, name, name, "qa", [0.0], [0.0])
    forward = spark.createDataFrame([shape("A", "qa:1"), shape("B", "qa:2")], SOURCE_SCHEMAS["county_shapes"])
    backward = spark.createDataFrame([shape("B", "qa:2"), shape("A", "qa:1")], SOURCE_SCHEMAS["county_shapes"])
    for shapes in (forward, backward.coalesce(1)):
        got = {r.county: (r.shape_id, r.unemprate, r.customers) for r in mapping.map_feed(features, shapes).collect()}
        assert got == {"A": ("qa:1", 1.0, 1.0), "B": ("qa:2", 2.0, 50.0)}
