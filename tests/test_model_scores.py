"""Out-of-bag scores and the yearly test of the linear model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionpanel.plans import modeling
from regionpanel.plans.panel import FEATURES, market_features_job, model_set

SCHEMA = ("county string, year int, split string, global_total_pop long, median_household_income long, "
          "per_capita_personal_income long, unemprate double, total_expected_consumers long, med long, "
          "rec long, total_rev long")


def made_up(spark, n, noise):
    dice = np.random.default_rng(7)
    rows = []
    for i in range(n):
        values = dice.integers(0, 1000, size=len(FEATURES))
        label = int(values[4] * 1_000_000 + noise * dice.normal())
        rows.append((f"c{i}", 2000 + i % 10, "train", *map(int, values[:3]), float(values[3]), *map(int, values[4:]), label))
    return spark.createDataFrame(rows + rows[:3] + [("held", 2018, "test", 1, 1, 1, 1.0, 1, 1, 1, 10**12)], SCHEMA)


def test_rows_are_scored_by_trees_that_never_saw_them(spark):
    signal = modeling.forest_oob_score(made_up(spark, 150, 0)).collect()
    assert len(signal) == 153 and len({r.r2 for r in signal}) == 1 and signal[0].r2 > 0.97
    assert all(30 <= r.unseen_trees <= 120 for r in signal)
    assert 65 < np.mean([r.unseen_trees for r in signal]) < 82
    low, high = min(r.actual for r in signal), max(r.actual for r in signal)
    assert all(low <= r.predicted <= high for r in signal)
    errors = sum((r.actual - r.predicted) ** 2 for r in signal)
    actual = np.array([r.actual for r in signal])
    assert signal[0].r2 == pytest.approx(1 - errors / ((actual - actual.mean()) ** 2).sum())


def test_pure_noise_scores_nothing(spark):
    # A row that a tree saw would be estimated well even here.
    noise = made_up(spark, 120, 0).where("county != 'held'").dropDuplicates(["county"]).withColumn(
        "total_rev", F.pmod(F.xxhash64("county"), F.lit(1_000_003)))
    assert modeling.forest_oob_score(noise, trees=60).first().r2 < 0.1


def test_few_rows(spark):
    one = made_up(spark, 1, 0).where("county = 'c0'").limit(1)
    row, = modeling.forest_oob_score(one, trees=20).collect()
    assert row.predicted == row.actual and row.r2 is None
    assert modeling.forest_oob_score(one.limit(0), trees=20).collect() == []


def test_yearly_linear_errors_equal_separate_fits(spark, sf_small):
    models = modeling.frozen(model_set(market_features_job(spark, sf_small)))
    got = {r.year: r for r in modeling.linear_backtest(models).collect()}
    years = sorted(r.year for r in models.select("year").distinct().collect())
    assert sorted(got) == years[1:]
    for year in (years[3], years[-1]):
        split = modeling.holdout_split(models, year, past_only=True)
        want = modeling.linear_holdout_rmse(split).first()
        assert (got[year].train_rows, got[year].test_rows) == (split.where("split = 'train'").count(), want.test_rows)
        assert got[year].linear_rmse == pytest.approx(want.rmse, rel=1e-5)
