import numpy as np
import pytest
from pyspark.sql import functions as F

from regionpanel.plans import modeling
from regionpanel.plans.panel import FEATURES

from .conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def split_df(spark, sf_small):
    return modeling.split_job_input(spark, sf_small)


def test_holdout_split_matches_sql(spark, sf_small):
    assert_same_rows(modeling.holdout_split_job(spark, sf_small), duck(sf_small), modeling.HOLDOUT_SPLIT_SQL)


def test_minmax_matches_sql(spark, sf_small):
    assert_same_rows(modeling.minmax_scale_job(spark, sf_small), duck(sf_small), modeling.MINMAX_SCALE_SQL)


def test_minmax_does_not_clip_and_zeroes_constants(spark):
    rows = [("a", 1, "train", 10, 5), ("b", 2, "train", 20, 5), ("c", 3, "test", 25, 5)]
    df = spark.createDataFrame(rows, "county string, year int, split string, x long, k long")
    got = {r.county: (r.x, r.k) for r in modeling.minmax_scale(df, ["x", "k"]).collect()}
    assert got == {"a": (0.0, 0.0), "b": (1.0, 0.0), "c": (1.5, 0.0)}


def test_past_only(spark):
    df = spark.createDataFrame([("a", y) for y in (2017, 2018, 2019)], "county string, year int")
    for c in FEATURES + ["total_rev"]:
        df = df.withColumn(c, F.lit(1).cast("long"))
    default = {r.year: r.split for r in modeling.holdout_split(df).collect()}
    past = {r.year: r.split for r in modeling.holdout_split(df, past_only=True).collect()}
    assert default == {2017: "train", 2018: "test", 2019: "train"}
    assert past == {2017: "train", 2018: "test"}


def test_linear_fit_matches_numpy(spark, split_df):
    train = split_df.where("split = 'train'").select(*FEATURES, "total_rev").toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in FEATURES])
    want, *_ = np.linalg.lstsq(x, train["total_rev"].astype(float).to_numpy(), rcond=None)
    got = {r.term: r.coefficient for r in modeling.linear_coefficients(split_df).collect()}
    fitted = np.array([got["intercept"]] + [got[c] for c in FEATURES])
    residual_ours = np.sum((x @ fitted - train["total_rev"]) ** 2)
    residual_best = np.sum((x @ want - train["total_rev"]) ** 2)
    assert residual_ours <= residual_best * (1 + 1e-6)
    assert np.allclose(fitted, want, rtol=1e-4, atol=1e-6 * np.abs(want).max())


def test_rmse_and_predictions(spark, split_df):
    preds = modeling.linear_predictions(split_df)
    assert preds.count() == split_df.count()
    test = preds.where("split = 'test'").toPandas()
    row = modeling.holdout_rmse(preds).first()
    assert row.test_rows == len(test)
    assert row.rmse == pytest.approx(float(np.sqrt(np.mean((test.actual - test.predicted) ** 2))))


def test_forest_recovers_planted_signal(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(120):
        values = rng.integers(0, 1000, size=len(FEATURES))
        label = int(values[FEATURES.index("total_expected_consumers")] * 10)
        rows.append((f"c{i}", 2000 + i % 10, "train", *map(int, values[:3]), float(values[3]),
                     *map(int, values[4:]), label))
    schema = ("county string, year int, split string, global_total_pop long, median_household_income long, "
              "per_capita_personal_income long, unemprate double, total_expected_consumers long, med long, "
              "rec long, total_rev long")
    df = spark.createDataFrame(rows, schema)
    imp = modeling.feature_importances(df, trees=20).collect()
    assert imp[0].feature == "total_expected_consumers"
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    preds = modeling.predictions(modeling.fit_forest(df, trees=20), df).toPandas()
    assert preds.predicted.between(df.agg(F.min("total_rev")).first()[0], df.agg(F.max("total_rev")).first()[0]).all()
    cv = modeling.forest_cv_score(df, trees=20).first()
    assert cv.rows == 120 and cv.r2 > 0.8


def test_score_unserved_only_scores_the_year(spark):
    schema = ("county string, year int, global_total_pop long, median_household_income long, "
              "per_capita_personal_income long, unemprate double, total_expected_consumers long, med long, "
              "rec long, total_rev long")
    feats = spark.createDataFrame(
        [("a", 2017, 1, 1, 1, 1.0, 1, 0, 0, 0), ("b", 2018, 1, 1, 1, 1.0, 1, 0, 0, 0),
         ("c", 2018, 1, 1, 1, 1.0, 1, 1, 1, 100)] + [(f"t{i}", 2016, i, 1, 1, 1.0, i, 1, 1, 10 * i) for i in range(10)],
        schema,
    )
    split_df = modeling.holdout_split(modeling.model_set(feats))
    got = [(r.county, r.year) for r in modeling.score_unserved(split_df, feats, 2018, trees=5).collect()]
    assert got == [("b", 2018)]
