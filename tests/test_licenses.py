import pytest

from regionpanel.functions.columns import parse_zip
from regionpanel.plans import shops
from regionpanel.sources import licenses, zip_pages
from regionpanel.sources.catalog import SOURCE_SCHEMAS

from .conftest import assert_same_rows, duck

CASES = [
    (licenses.license_file_tags_job, licenses.LICENSE_FILE_TAGS_SQL),
    (licenses.license_junk_rows_job, licenses.LICENSE_JUNK_ROWS_SQL),
    (licenses.license_roster_job, licenses.LICENSE_ROSTER_SQL),
    (zip_pages.zip_lookup_job, zip_pages.ZIP_LOOKUP_SQL),
    (zip_pages.zip_county_conflicts_job, zip_pages.ZIP_COUNTY_CONFLICTS_SQL),
    (shops.zip_normalization_job, shops.ZIP_NORMALIZATION_SQL),
    (shops.shop_counts_job, shops.SHOP_COUNTS_SQL),
    (shops.shop_counts_all_rows_job, shops.SHOP_COUNTS_ALL_ROWS_SQL),
    (shops.unmatched_licenses_job, shops.UNMATCHED_LICENSES_SQL),
    (shops.license_zip_match_summary_job, shops.LICENSE_ZIP_MATCH_SUMMARY_SQL),
    (shops.shop_turnover_job, shops.SHOP_TURNOVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def test_distinct_shop_estimates_within_five_percent(spark, sf_mid):
    got = {(r[0], r[1], r[2]): r[3] for r in shops.approx_distinct_shops_job(spark, sf_mid).collect()}
    want = {(r[0], r[1], r[2]): r[3] for r in duck(sf_mid).execute(shops.EXACT_DISTINCT_SHOPS_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_zip_parsing(spark):
    texts = ["10012", "10012.0", " 10012 ", "10012-0457", "n/a", "", None, "10012.5", "1d", "Zip"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_zip("t")).collect()]
    assert got == [10012, 10012, 10012, 0, 0, 0, 0, 0, 0, 0]


def _cells(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["license_cells"])


def test_layouts_and_junk(spark):
    # Shop rows, names and zips below are made up for the test.
    header = ["Licensee", "DBA", "License Type ", "License #", "Street Address", "City", "ZIP"]
    shop = ["A Co", "A", "Center", "402M-1", "1 Main", "Town", "10001"]
    rows = [
        ("licenses/xx/med_2016.xlsx", 0, ["Preamble"]),
        ("licenses/xx/med_2016.xlsx", 1, header),
        ("licenses/xx/med_2016.xlsx", 2, shop),
        ("licenses/xx/med_2016.xlsx", 3, header),
        ("licenses/xx/med_2014.pdf", 0, ["Title", None]),
        ("licenses/xx/med_2014.pdf", 1, ["Licensee", "DBA", "License #", "Street Address", "City", "ZIP"]),
        ("licenses/xx/rec_2014.pdf", 0, ["Title", None]),
        ("licenses/xx/rec_2014.pdf", 1, ["B Co", "B", "403R-1", "2 Main", "Town", "10002.0"]),
        ("licenses/xx/rec_2015.pdf", 0, ["Licensee\nZip", "License"]),
        ("licenses/xx/rec_2015.pdf", 1, ["B Co\n10002", "403R-1"]),
        ("licenses/xx/rec_2015.pdf", 2, ["Page 1 of records\ncontinued", None]),
        ("licenses/xx/med_2015.pdf", 0, ["C Co\n3 Main\nTown\n10003", "402M-2"]),
        ("licenses/xx/retail_aug_2019.xlsx", 0, ["Preamble"]),
    ]
    cells = _cells(spark, rows)
    kinds = {(r.file_path.rsplit("/", 1)[1], r.row_no): r.kind for r in licenses.junk_rows(cells).collect()}
    assert kinds == {
        ("med_2016.xlsx", 0): "preamble", ("med_2016.xlsx", 1): "header",
        ("med_2016.xlsx", 3): "repeated_header", ("med_2014.pdf", 0): "preamble",
        ("med_2014.pdf", 1): "header", ("rec_2014.pdf", 0): "preamble",
        ("rec_2015.pdf", 0): "header", ("rec_2015.pdf", 2): "page_break",
        ("retail_aug_2019.xlsx", 0): "preamble",
    }
    roster = {r.file_path.rsplit("/", 1)[1]: r for r in licenses.license_roster(cells).collect()}
    assert set(roster) == {"med_2016.xlsx", "rec_2014.pdf", "rec_2015.pdf", "med_2015.pdf"}
    assert roster["med_2016.xlsx"].license_num == "402M-1" and roster["med_2016.xlsx"].zip == "10001"
    assert roster["rec_2014.pdf"].zip == "10002.0" and roster["rec_2014.pdf"].licensee == "B Co"
    assert roster["rec_2015.pdf"].zip == "10002" and roster["rec_2015.pdf"].licensee is None
    assert roster["med_2015.pdf"].zip == "10003" and roster["med_2015.pdf"].city is None
    tags = {r.stem: (r.source, r.year) for r in licenses.file_tags(cells).collect()}
    assert tags["retail_aug_2019"] == ("rec", 2019)


def test_count_rows_and_null_licensees(spark):
    # Made-up roster rows without licensees, as in files that list only zips.
    roster = spark.createDataFrame(
        [("f", i, "med", 2015, None, None, None, None, None, "10001") for i in range(3)],
        "file_path string, row_no int, source string, year int, licensee string, dba string, "
        "license_num string, address string, city string, zip string",
    )
    lookup = spark.createDataFrame([(10001, "Town", "A")], "zip bigint, city string, county string")
    assert [tuple(r) for r in shops.shop_counts(roster, lookup).collect()] == [("A", 2015, 0, 0)]
    assert [tuple(r) for r in shops.shop_counts(roster, lookup, count_rows=True).collect()] == [("A", 2015, 3, 0)]


def test_zip_lookup_uses_latest_fetch_and_decodes(spark):
    import datetime as dt

    # A made-up directory page with the same table layout as the fetched pages.
    def page(county):
        return ("<html><table><tr><td>t</td></tr><tr><td>n</td></tr><tr><td>h</td></tr>"
                f"<tr><td><a href='x'>10001</a></td><td> Town </td><td>{county}</td><td>m</td></tr>"
                "</table><table><tr><td>99999</td></tr></table></html>")
    pages = spark.createDataFrame(
        [("u", dt.datetime(2020, 1, 1), page("Old")), ("u", dt.datetime(2020, 2, 1), page("A &amp; B"))],
        SOURCE_SCHEMAS["zip_pages"],
    )
    assert [tuple(r) for r in zip_pages.zip_lookup(pages).collect()] == [(10001, "Town", "A & B")]


def test_turnover_between_years(spark):
    # Made-up roster rows: shop 1 stays, shop 2 closes, shop 3 opens, shop 4 has no number.
    rows = [("f", 0, "med", 2017, "x", None, "1", None, None, "10001"),
            ("f", 1, "med", 2017, "x", None, "2", None, None, "10001"),
            ("g", 0, "med", 2018, "x", None, "1", None, None, "10001"),
            ("g", 1, "med", 2018, "x", None, "3", None, None, "10001"),
            ("g", 2, "med", 2018, "x", None, None, None, None, "10001")]
    roster = spark.createDataFrame(
        rows, "file_path string, row_no int, source string, year int, licensee string, dba string, "
              "license_num string, address string, city string, zip string")
    lookup = spark.createDataFrame([(10001, "Town", "A")], "zip bigint, city string, county string")
    got = {r.year: (r.new_shops, r.kept_shops, r.gone_shops) for r in shops.shop_turnover(roster, lookup).collect()}
    assert got == {2017: (None, None, None), 2018: (1, 1, 1)}


def test_turnover_when_the_last_shop_closes(spark):
    # Made-up roster rows: county B loses its only shop, and no file of 2019 lists numbers.
    rows = [("f", 0, "med", 2017, "1", "10001"), ("f", 1, "med", 2017, "2", "10002"),
            ("g", 0, "med", 2018, "1", "10001"), ("h", 0, "med", 2019, None, "10001")]
    roster = spark.createDataFrame(rows, "file_path string, row_no int, source string, year int, license_num string, zip string")
    lookup = spark.createDataFrame([(10001, "Town", "A"), (10002, "Town", "B")], "zip bigint, city string, county string")
    got = {(r.county, r.year): (r.new_shops, r.kept_shops, r.gone_shops) for r in shops.shop_turnover(roster, lookup).collect()}
    unknown = (None, None, None)
    assert got == {("A", 2017): unknown, ("B", 2017): unknown, ("A", 2018): (0, 1, 0), ("B", 2018): (0, 0, 1)}


def test_estimates_hold_for_thousands_of_small_groups(spark):
    # Made-up license numbers: about 15 shops in each of 3,000 counties.
    rows = spark.range(45_000).selectExpr(
        "'f' AS file_path", "cast(id AS int) AS row_no", "'med' AS source", "2018 AS year",
        "concat('402M-', id) AS license_num", "cast(10000 + pmod(xxhash64(id), 3000) AS string) AS zip")
    lookup = spark.range(3000).selectExpr("10000 + id AS zip", "'Town' AS city", "concat('C', id) AS county")
    want = {f"C{int(r.zip) - 10000}": r["count"] for r in rows.groupBy("zip").count().collect()}
    got = {r.county: r.shops for r in shops.approx_distinct_shops(rows, lookup).collect()}
    assert got.keys() == want.keys() and all(abs(got[c] - want[c]) <= 0.05 * want[c] for c in want)
