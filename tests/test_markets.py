import pytest
from pyspark.sql import functions as F

from regionpanel.plans import markets, modeling, panel, unemployment

from .conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def features(spark, sf_small):
    return panel.market_features_job(spark, sf_small)


@pytest.fixture(scope="module")
def split_df(features):
    return modeling.frozen(modeling.holdout_split(panel.model_set(features)))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    con = duck(folder)
    assert_same_rows(unemployment.employment_stability_job(spark, folder), con, unemployment.EMPLOYMENT_STABILITY_SQL)
    assert_same_rows(markets.shop_capacity_job(spark, folder), con, markets.SHOP_CAPACITY_SQL)
    assert_same_rows(markets.imputed_features_job(spark, folder), con, markets.IMPUTED_FEATURES_SQL)


def test_supported_shops_follow_the_density_of_the_year(spark):
    consumers = spark.createDataFrame([("a", 1, 100), ("b", 1, 300), ("c", 1, 200), ("c", 2, 9)], "county string, year int, total_expected_consumers long")
    counts = spark.createDataFrame([("a", 1, 1, 0), ("b", 1, 1, 2)], "county string, year int, med long, rec long")
    got = {r.county: r.supported_shops for r in markets.shop_capacity(consumers, counts).collect()}
    assert got == {"a": 1.0, "b": 3.0, "c": 2.0}


def test_filling_again_changes_nothing(features):
    once = markets.imputed_features(features)
    again = markets.imputed_features(once)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_rows_lie_nearest_to_the_centre_of_their_segment(features):
    rows = markets.market_segments(features, segments=3).toPandas()
    columns = panel.FEATURES
    assert sorted(rows.segment.unique()) == [1, 2, 3]
    assert rows[columns].min().min() >= 0 and rows[columns].max().max() <= 1
    centres = rows.groupby("segment")[columns].mean()
    for _, row in rows.iterrows():
        away = ((centres - row[columns].astype(float)) ** 2).sum(axis=1) ** 0.5
        assert away[row.segment] <= away.min() + 1e-9


def test_next_shop_gain_ranks_every_county_once(features, split_df):
    rows = modeling.next_shop_gain(split_df, features, trees=10).toPandas().sort_values("rank")
    assert len(rows) == features.where("year = 2018").select("county").distinct().count()
    assert list(rows["rank"]) == list(range(1, len(rows) + 1))
    assert rows.gain.is_monotonic_decreasing
    assert (rows.gain == rows.estimated_rev_next - rows.estimated_rev).all()
    least, most = split_df.where("split = 'train'").agg(F.min("total_rev"), F.max("total_rev")).first()
    assert rows.estimated_rev.between(least - 1e-3, most + 1e-3).all()


def test_projection_grows_people_and_keeps_flat_counties(features, split_df):
    rows = modeling.revenue_projection(split_df, features).toPandas()
    assert len(rows) == 2 * features.where("year = 2018").select("county").distinct().count()
    assert set(rows.year) == {2023, 2028}
    people = {(r.county, r.year): r.global_total_pop for r in features.select("county", "year", "global_total_pop").collect()}
    first = min(year for _, year in people if people[_, year] > 0)
    row = rows[(rows.county == "Grey Harbor") & (rows.years_ahead == 5)].iloc[0]
    now, then = people["Grey Harbor", 2018], people["Grey Harbor", first]
    assert row.global_total_pop == pytest.approx(now * (now / then) ** (5 / (2018 - first)))


def test_backtest_only_learns_from_earlier_years(features):
    models = panel.model_set(features).where("year <= 2017")
    rows = {r.year: r for r in modeling.revenue_backtest(models, trees=5).collect()}
    sizes = {r.year: r["count"] for r in models.groupBy("year").count().collect()}
    assert sorted(rows) == sorted(sizes)[1:]
    for year, row in rows.items():
        assert row.test_rows == sizes[year] and row.train_rows == sum(n for y, n in sizes.items() if y < year)
        assert row.forest_rmse >= 0


def test_map_has_actual_revenue_or_an_estimate(spark, sf_small, features, split_df):
    from regionpanel.sources.catalog import load

    rows = modeling.estimate_map(split_df, features, load(spark, sf_small, "county_shapes"), trees=5).toPandas()
    assert len(rows) and (rows.revenue > 0).all()
    assert (rows.estimated == (rows.total_rev == 0)).all()
    assert (rows.revenue == rows.total_rev)[~rows.estimated].all()
