import datetime as dt

import pytest
from pyspark.sql import types as T

from regionpanel.plans import revenue
from regionpanel.sources.catalog import SOURCE_SCHEMAS

from .conftest import assert_same_rows, duck

CASES = [
    (revenue.monthly_revenue_job, revenue.MONTHLY_REVENUE_SQL),
    (revenue.monthly_tax_job, revenue.MONTHLY_TAX_SQL),
    (revenue.revenue_tax_monthly_job, revenue.REVENUE_TAX_MONTHLY_SQL),
    (revenue.annual_revenue_job, revenue.ANNUAL_REVENUE_SQL),
    (revenue.full_year_revenue_job, revenue.FULL_YEAR_REVENUE_SQL),
    (revenue.orphan_tax_months_job, revenue.ORPHAN_TAX_MONTHS_SQL),
    (revenue.blank_code_indicators_job, revenue.BLANK_CODE_INDICATORS_SQL),
    (revenue.revenue_restatements_job, revenue.REVENUE_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def _sales(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["revenue_monthly"])


def _tax(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["tax_monthly"])


def test_truncates_each_month_before_summing(spark):
    at = dt.datetime(2020, 1, 1)
    sales = _sales(spark, [("A", 2019, 1, 1.9, None, None, "NR", at), ("A", 2019, 2, 1.9, None, None, "NR", at)])
    tax = _tax(spark, [])
    row = revenue.annual_revenue(sales, tax).collect()[0]
    assert (row.med_sales, row.rec_sales, row.med_tax_rev) == (2, 0, 0)


def test_repeated_keys_multiply_and_orphan_tax_is_lost(spark):
    at = dt.datetime(2020, 1, 1)
    sales = _sales(spark, [("A", 2019, 1, 10.0, 1.0, None, None, at)] * 2)
    tax = _tax(spark, [("A", 2019, 1, 3.0, 1.0, None, None, None, None, at)] * 2
               + [("A", 2019, 2, 5.0, 5.0, None, None, None, None, at),
                  ("B", 2019, 1, 5.0, 5.0, None, None, None, None, at)])
    pairs = revenue.revenue_tax_monthly(revenue.monthly_revenue(sales), revenue.monthly_tax(tax))
    assert pairs.count() == 4
    row = revenue.annual_revenue(sales, tax).collect()
    assert len(row) == 1
    assert (row[0].med_sales, row[0].med_tax_rev, row[0].rec_tax_rev) == (40, 12, 4)
    orphans = {(r.county, r.month_start.month) for r in revenue.orphan_tax_months(sales, tax).collect()}
    assert orphans == {("A", 2), ("B", 1)}


def test_bad_month_fails(spark):
    sales = _sales(spark, [("A", 2019, 13, 1.0, 1.0, None, None, dt.datetime(2020, 1, 1))])
    with pytest.raises(Exception):
        revenue.monthly_revenue(sales).collect()


def test_blank_codes_null_gives_zeros(spark):
    at = dt.datetime(2020, 1, 1)
    sales = _sales(spark, [("A", 2019, 1, None, None, "NR", None, at), ("A", 2019, 2, 1.0, None, None, "C", at)])
    out = revenue.blank_code_indicators(sales)
    assert out.columns == ["county", "year", "month", "med_sales", "rec_sales",
                           "med_blank_code_NR", "rec_blank_code_C"]
    rows = {r.month: r.asDict() for r in out.collect()}
    assert rows[1]["med_blank_code_NR"] == 1 and rows[2]["med_blank_code_NR"] == 0
    assert rows[2]["rec_blank_code_C"] == 1 and rows[1]["rec_blank_code_C"] == 0
    assert dict(out.dtypes)["med_blank_code_NR"] == "int"
    assert isinstance(out.schema["rec_blank_code_C"].dataType, T.IntegerType)
