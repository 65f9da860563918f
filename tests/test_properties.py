"""Property checks: jobs against brute-force Python over random small tables with odd rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regionpanel.functions.columns import AGE_BANDS, USAGE_RATES
from regionpanel.plans import population, revenue
from regionpanel.sources.catalog import SOURCE_SCHEMAS

COUNTIES = st.sampled_from(["A", "B", "Ñu", "a"])
AMOUNT = st.one_of(st.none(), st.floats(min_value=-50, max_value=1e6, allow_nan=False))
AT = dt.datetime(2020, 1, 1)

month_rows = st.lists(st.tuples(COUNTIES, st.sampled_from([2018, 2019]), st.integers(1, 3), AMOUNT, AMOUNT),
                      max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(sales=month_rows, tax=month_rows)
def test_annual_revenue_equals_pairwise_sums(spark, sales, tax):
    s_df = spark.createDataFrame([(c, y, m, a, b, None, None, AT) for c, y, m, a, b in sales],
                                 SOURCE_SCHEMAS["revenue_monthly"])
    t_df = spark.createDataFrame([(c, y, m, a, b, None, None, None, None, AT) for c, y, m, a, b in tax],
                                 SOURCE_SCHEMAS["tax_monthly"])
    whole = lambda v: int(v) if v is not None else 0  # truncation toward zero, missing as 0
    want = defaultdict(lambda: [0, 0, 0, 0])
    for c, y, m, a, b in sales:
        matches = [t for t in tax if (t[0], t[1], t[2]) == (c, y, m)]
        for t in matches or [None]:
            row = want[(c, y)]
            row[0] += whole(a)
            row[1] += whole(b)
            if t is not None:
                row[2] += whole(t[3])
                row[3] += whole(t[4])
    got = {(r.county, r.year): [r.med_sales, r.rec_sales, r.med_tax_rev, r.rec_tax_rev]
           for r in revenue.annual_revenue(s_df, t_df).collect()}
    assert got == dict(want)


pop_rows = st.lists(
    st.tuples(COUNTIES, st.sampled_from([2010, 2011]), st.one_of(st.none(), st.integers(-1, 125)),
              st.one_of(st.none(), st.integers(0, 500)), st.one_of(st.none(), st.integers(0, 500)),
              st.integers(0, 1000)),
    min_size=1, max_size=15)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=pop_rows)
def test_population_profile_equals_brute_force(spark, rows):
    df = spark.createDataFrame([(c, "t", y, a, m, f, t) for c, y, a, m, f, t in rows], SOURCE_SCHEMAS["pop_by_age"])
    counties = {r[0] for r in rows}
    years = {r[1] for r in rows}
    want = {}
    for c in counties:
        for y in years:
            totals = {}
            for label, suffix, lo, hi in AGE_BANDS:
                cell = [r for r in rows if r[0] == c and r[1] == y and r[2] is not None and lo <= r[2] <= hi]
                totals[suffix] = (sum(r[3] or 0 for r in cell), sum(r[4] or 0 for r in cell), sum(r[5] for r in cell))
            expected = {suffix: int(Decimal(totals[suffix][2]) * Decimal(USAGE_RATES[label]))
                        for label, suffix, _, _ in AGE_BANDS}
            want[(c, y)] = (
                sum(expected.values()),
                sum(v[2] for v in totals.values()),
                totals["18_29"][0],
            )
    got = {}
    for r in population.population_profile(df).collect():
        expected = sum(r[f"expected_consumers_{s}"] for _, s, _, _ in AGE_BANDS)
        got[(r.county, r.year)] = (expected, r.global_total_pop, r["malePopulation_18_29"])
    assert got == want
