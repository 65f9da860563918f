import pytest

from regionpanel.plans import income, population, unemployment
from regionpanel.sources.catalog import SOURCE_SCHEMAS

from .conftest import assert_same_rows, duck

CASES = [
    (population.age_bands_job, population.AGE_BANDS_SQL),
    (population.population_profile_job, population.POPULATION_PROFILE_SQL),
    (population.consumer_estimates_job, population.CONSUMER_ESTIMATES_SQL),
    (population.population_quarantine_job, population.POPULATION_QUARANTINE_SQL),
    (population.approx_median_age_job, population.APPROX_MEDIAN_AGE_SQL),
    (income.income_measure_counts_job, income.INCOME_MEASURE_COUNTS_SQL),
    (income.top_income_measures_job, income.TOP_INCOME_MEASURES_SQL),
    (income.income_profile_job, income.INCOME_PROFILE_SQL),
    (income.state_income_profile_job, income.STATE_INCOME_PROFILE_SQL),
    (unemployment.unemployment_profile_job, unemployment.UNEMPLOYMENT_PROFILE_SQL),
    (unemployment.monthly_unemployment_job, unemployment.MONTHLY_UNEMPLOYMENT_SQL),
    (unemployment.unemployment_revisions_job, unemployment.UNEMPLOYMENT_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def _pop(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["pop_by_age"])


def test_band_edges(spark):
    ages = [-1, 0, 18, 19, 65, 66, 120, 121, None]
    pop = _pop(spark, [("A", "t", 2017, a, 1, 1, 2) for a in ages])
    bands = {r.band: r.totalPopulation for r in population.age_bands(pop).collect()}
    assert bands == {"<18": 4, "18-29": 2, "30-49": 0, "50-64": 2, "65+": 4}


def test_grid_is_full(spark):
    pop = _pop(spark, [("A", "t", 2017, 30, 1, 1, 2), ("B", "t", 2018, 30, 1, 1, 2)])
    assert population.age_bands(pop).count() == 20
    assert population.population_profile(pop).count() == 4


def test_consumers_truncate_per_band(spark):
    pop = _pop(spark, [("A", "t", 2017, 20, 2, 2, 4), ("A", "t", 2017, 40, 3, 4, 7)])
    row = population.consumer_estimates(pop).collect()[0]
    assert (row.total_expected_consumers, row.weighted_total) == (0, 1)
    profile = population.population_profile(pop).collect()[0]
    assert profile["totalPopulation_under_18"] == 0 and profile.global_total_pop == 11
    assert not [c for c in population.population_profile(pop).columns if "fraction" in c]


def test_quarantine_reasons(spark):
    pop = _pop(spark, [
        ("A", "t", 2017, -1, 1, 1, 2), ("A", "t", 2017, 5, None, 1, 2),
        ("A", "t", 2017, 5, 1, 1, 3), ("A", "t", 2017, 5, 1, 1, 2),
    ])
    reasons = sorted(r.reason for r in population.population_quarantine(pop).collect())
    assert reasons == ["age", "missing_count", "sum"]


def test_top_measures_break_ties_by_name(spark):
    rows = []
    for desc, n in [("a - x", 3), ("b - x", 2), ("c - x", 1), ("d - x", 1)]:
        rows += [("ST", "County", "A County", 1, 2000 + i, desc, 1, None, None) for i in range(n)]
    inc = spark.createDataFrame(rows, SOURCE_SCHEMAS["personal_income"])
    assert [r.incdesc for r in income.top_income_measures(inc).collect()] == ["a - x", "b - x", "c - x"]


def test_county_name_cleaning(spark):
    rows = [("ST", "County", "El Paso County\t", 1, 2000, "a - x", None, None, None)]
    inc = spark.createDataFrame(rows, SOURCE_SCHEMAS["personal_income"])
    out = income.income_profile(inc, k=1).collect()
    assert out[0].county == "El Paso" and out[0].a == 0
