"""Revenue models: hold-out split, scaling, least squares, random forest and scoring.

The model set (county-years with revenue) is split by year: one year is held out as the test set
and every other year trains. Both models fit the seven unscaled features, least squares with MLlib and
the random forest with ``operators.forest``, so the fits are distributed jobs; the split frame is checkpointed to the session's checkpoint folder first, so
every pass of a fit reads it back instead of recomputing the panel.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark import inheritable_thread_target

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage
from ..operators.forest import Forest
from ..operators.relational import distinct_values
from ..sources.catalog import load
from ..storage import frozen
from .panel import FEATURES, KEYS, LABEL, market_features_job, model_set

TEST_YEAR = 2018
TREES = 200
# Forests with different seeds draw different samples.
SEED = 0
# With one row per leaf allowed, the trees nearly always end pure before this depth.
MAX_DEPTH = 30
# Values of a feature that a split can tell apart; further ones share a bin.
MAX_BINS = 256
FOLDS = 3


def holdout_split(models: DataFrame, test_year: int = TEST_YEAR, past_only: bool = False) -> DataFrame:
    """Marks each row 'test' when its year is the test year and 'train' otherwise.

    With ``past_only`` only earlier years train; later years are left out.
    """
    rows = models.where(F.col("year") <= test_year) if past_only else models
    split = F.when(F.col("year") == test_year, F.lit("test")).otherwise(F.lit("train"))
    return rows.select(*KEYS, split.alias("split"), *FEATURES, LABEL)


def minmax_scale(split_df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Scales each column to 0-1 by its least and greatest training value; 0 when they are equal.

    The ranges are one aggregation over the training rows, a single row of bounds read back to
    the driver; held-out rows use the same bounds and are not clipped.
    """
    columns = columns or FEATURES + [LABEL]
    train = split_df.where(F.col("split") == "train")
    bounds = train.agg(
        *[F.min(c).cast("double").alias(f"lo_{c}") for c in columns],
        *[F.max(c).cast("double").alias(f"hi_{c}") for c in columns],
    ).first()
    scaled = []
    for c in columns:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is None:
            expr = F.lit(None).cast("double")
        elif hi == lo:
            expr = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            expr = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
        scaled.append(expr.alias(c))
    return split_df.select(*KEYS, "split", *scaled)


def assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df).withColumn(
        "label", F.col(LABEL).cast("double")
    )


def fit_linear(train: DataFrame):
    """Ordinary least squares with an intercept, no penalty, solved by the normal equations."""
    lr = LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted",
                          solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True)
    return lr.fit(assembled(train))


def fit_forest(train: DataFrame, trees: int = TREES, seed: int = SEED, max_bins: int = MAX_BINS) -> Forest:
    """Random forest regression considering every feature at each split, with trees that grow until pure.

    Splits are exact while no feature has more than ``max_bins`` distinct training values.
    """
    return Forest(train, FEATURES, LABEL, KEYS, trees, MAX_DEPTH, max_bins, seed)


def _train(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == "train")


def linear_coefficients(split_df: DataFrame) -> DataFrame:
    """One row per term of the least-squares fit on training rows: intercept and each feature."""
    model = fit_linear(_train(split_df))
    terms = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(FEATURES, model.coefficients.toArray())
    ]
    return split_df.sparkSession.createDataFrame(terms, "term string, coefficient double")


def predictions(model, split_df: DataFrame) -> DataFrame:
    return model.transform(assembled(split_df)).select(
        *KEYS, "split", F.col("label").alias("actual"), F.col("predicted").cast("double")
    )


def linear_predictions(split_df: DataFrame) -> DataFrame:
    """Actual against predicted revenue of the linear model, training and held-out rows."""
    return predictions(fit_linear(_train(split_df)), split_df)


def holdout_rmse(preds: DataFrame) -> DataFrame:
    """Number of held-out rows and their root mean squared error (null when there are none)."""
    test = preds.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("predicted"), 2))).alias("rmse"),
    )


def linear_holdout_rmse(split_df: DataFrame) -> DataFrame:
    return holdout_rmse(linear_predictions(split_df))


def forest_predictions(split_df: DataFrame, trees: int = TREES) -> DataFrame:
    """Forest predictions for the held-out year."""
    model = fit_forest(_train(split_df), trees)
    return predictions(model, split_df.where(F.col("split") == "test"))


def r_squared(preds: DataFrame) -> DataFrame:
    """R squared of predictions, with a numerically stable variance of the actual values."""
    return preds.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(1.0) - F.sum(F.pow(F.col("actual") - F.col("predicted"), 2))
         / (F.var_pop("actual") * F.count(F.lit(1)))).alias("r2"),
    )


def forest_cv_score(split_df: DataFrame, folds: int = FOLDS, trees: int = TREES) -> DataFrame:
    """Out-of-fold R squared of the forest over the training rows.

    Rows are assigned to folds by a hash of their keys, so the assignment does not depend on
    partitioning; each fold is predicted by a forest fitted on the other folds.
    """
    train = _train(split_df).withColumn("fold", F.pmod(F.xxhash64(*KEYS), F.lit(folds)).cast("int"))
    train = frozen(train)
    spark = train.sparkSession

    def fold_predictions(k: int) -> DataFrame:
        model = fit_forest(train.where(F.col("fold") != k), trees)
        return predictions(model, train.where(F.col("fold") == k))

    # The fold fits are independent; from separate driver threads their jobs run side by side.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        scored = list(pool.map(inheritable_thread_target(spark)(fold_predictions), range(folds)))
    out_of_fold = reduce(DataFrame.unionByName, scored)
    return r_squared(out_of_fold).select(F.lit(folds).alias("folds"), "rows", "r2")


def forest_oob_score(split_df: DataFrame, trees: int = TREES) -> DataFrame:
    """Each training row with the mean estimate of the trees that never saw it, and the R squared of these estimates.

    How often a tree's sample holds a row comes from a hash of both, so the trees that lack it are known.
    ``predicted`` is null for a row that every sample holds.
    """
    train = _train(split_df)
    if train.isEmpty():
        empty = "county string, year int, actual double, unseen_trees int, predicted double, r2 double"
        return split_df.sparkSession.createDataFrame([], empty)
    forest = fit_forest(train, trees)
    low, high = forest.train.agg(F.min(LABEL).cast("double"), F.max(LABEL).cast("double")).first()
    row = [*KEYS, "copy"]
    unseen = forest.estimates(forest.sampled().where("weight = 0"), row).groupBy(*row).agg(
        F.count("*").cast("int").alias("unseen_trees"), F.greatest(F.lit(low), F.least(F.lit(high), F.avg("estimate"))).alias("predicted")
    )
    scored = frozen(forest.train.join(unseen, row, "left").select(
        *KEYS, F.col(LABEL).cast("double").alias("actual"), F.coalesce("unseen_trees", F.lit(0)).alias("unseen_trees"), "predicted"
    ))
    known = scored.where("predicted is not null")
    errors = F.sum(F.pow(F.col("actual") - F.col("predicted"), 2))
    around = F.var_pop("actual") * F.count("*")
    r2 = known.agg(F.when(around > 0, 1 - errors / around)).first()[0]
    return scored.withColumn("r2", F.lit(r2).cast("double"))


def feature_importances(split_df: DataFrame, trees: int = TREES) -> DataFrame:
    """One importance per feature from the forest fitted on training rows, largest first."""
    model = fit_forest(_train(split_df), trees)
    pairs = sorted(zip(FEATURES, model.importances), key=lambda p: (-p[1], p[0]))
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(pairs)]
    return split_df.sparkSession.createDataFrame(rows, "rank int, feature string, importance double")


def unserved_rows(features: DataFrame, year: int) -> DataFrame:
    return features.where((F.col(LABEL) == 0) & (F.col("year") == year)).select(*KEYS, *FEATURES)


def score_unserved(split_df: DataFrame, features: DataFrame, year: int = TEST_YEAR,
                   trees: int = TREES) -> DataFrame:
    """Forest estimates of revenue for the county-years of ``year`` that have none."""
    model = fit_forest(_train(split_df), trees)
    rows = unserved_rows(features, year).withColumn(LABEL, F.lit(0).cast("long"))
    return model.transform(assembled(rows)).select(
        *KEYS, *FEATURES, F.col("predicted").alias("estimated_revenue")
    )


def revenue_forecast(split_df: DataFrame, features: DataFrame, year: int = TEST_YEAR,
                     trees: int = TREES) -> DataFrame:
    """The whole modelling job: both models fitted, evaluated on the held-out year, and used to
    estimate revenue for the county-years of ``year`` that have none.

    ``row_kind`` is ``estimate`` for such a county-year, with both estimates, and ``evaluation`` for the one
    row with both models' held-out RMSE, which is there also when no county needs an estimate.
    """
    train = _train(split_df)
    linear = fit_linear(train)
    forest = fit_forest(train, trees)
    linear_rmse = holdout_rmse(predictions(linear, split_df)).first()["rmse"]
    forest_rmse = holdout_rmse(predictions(forest, split_df.where(F.col("split") == "test"))).first()["rmse"]
    rows = assembled(unserved_rows(features, year).withColumn(LABEL, F.lit(0).cast("long")))
    scored = forest.transform(linear.transform(rows).withColumnRenamed("predicted", "linear_estimate"))
    estimates = scored.select(
        F.lit("estimate").alias("row_kind"), *KEYS,
        F.col("linear_estimate").cast("double"), F.col("predicted").cast("double").alias("forest_estimate"),
    )
    evaluation = split_df.sparkSession.createDataFrame(
        [("evaluation", year, linear_rmse, forest_rmse)],
        "row_kind string, year int, linear_holdout_rmse double, forest_holdout_rmse double",
    )
    return estimates.unionByName(evaluation, allowMissingColumns=True)


def next_shop_gain(split_df: DataFrame, features: DataFrame, year: int = TEST_YEAR, trees: int = TREES) -> DataFrame:
    """Counties of a year by the revenue that the forest expects from one more recreational shop.

    Repeated rows of a county count once, with the mean of their estimates. The gain can be 0 or negative,
    as the forest only knows markets like those it was fitted on.
    """
    model = fit_forest(_train(split_df), trees)
    rows = features.where(F.col("year") == year).select(*KEYS, *FEATURES, F.lit(0).alias(LABEL), F.col("rec").alias("_shops"))
    both = rows.withColumn("_more", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("rec", F.col("rec") + F.col("_more"))
    estimate = lambda more: F.avg(F.when(F.col("_more") == more, F.col("predicted")))
    gains = model.transform(assembled(both)).groupBy(*KEYS).agg(
        F.max("med").alias("med"), F.max("_shops").alias("rec"),
        estimate(0).alias("estimated_rev"), estimate(1).alias("estimated_rev_next"),
    ).withColumn("gain", F.col("estimated_rev_next") - F.col("estimated_rev"))
    # One row for each county of one year.
    order = Window.orderBy(F.col("gain").desc(), "county")
    return gains.select(F.row_number().over(order).alias("rank"), *gains.columns)


def revenue_projection(split_df: DataFrame, features: DataFrame, year: int = TEST_YEAR, ahead: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Revenue of each county some years ahead, if its population goes on growing as it did.

    Growth is the yearly factor since the first year with people, or 1 if that is the base year. It applies
    to people and expected consumers; the linear model gives the revenue. Repeated rows of a county count
    once, with the mean of their estimates.
    """
    model = fit_linear(_train(split_df))
    people = features.where((F.col("global_total_pop") > 0) & (F.col("year") < year))
    first = people.groupBy("county").agg(F.min(F.struct("year", "global_total_pop")).alias("_first"))
    growth = F.when(F.col("_first").isNotNull(), F.pow(
        F.col("global_total_pop") / F.col("_first.global_total_pop"), 1 / (F.lit(year) - F.col("_first.year"))
    )).otherwise(1.0)
    rows = features.where(F.col("year") == year).select(*KEYS, *FEATURES, LABEL).join(first, "county", "left")
    steps = rows.withColumn("_growth", growth).withColumn("years_ahead", F.explode(F.array(*map(F.lit, (0, *ahead)))))
    factor = F.pow("_growth", "years_ahead")
    grown = steps.withColumns({c: F.col(c) * factor for c in ("global_total_pop", "total_expected_consumers")})
    estimates = model.transform(assembled(grown)).groupBy("county", "years_ahead").agg(
        F.max("global_total_pop").alias("global_total_pop"), F.max(LABEL).alias("base_rev"), F.avg("predicted").alias("projected_rev")
    )
    estimates = frozen(estimates)
    base = estimates.where("years_ahead = 0").select("county", F.col("projected_rev").alias("base_estimate"))
    return estimates.where("years_ahead > 0").join(base, "county").select(
        "county", "years_ahead", (F.col("years_ahead") + year).alias("year"), "global_total_pop", "base_rev", "base_estimate", "projected_rev"
    )


def linear_backtest(models: DataFrame) -> DataFrame:
    """``year, train_rows, test_rows, linear_rmse`` for each year that has earlier ones, trained on these alone.

    Least squares only needs sums of products of the columns. One pass adds them up by year; the sums of all
    earlier years then give the fit for a year, and a second pass applies each fit to its year. Columns are
    scaled to 0-1 first, which leaves the estimates as they are and keeps the sums exact enough.
    """
    columns = [*FEATURES, LABEL]
    bounds = models.agg(*[f(c).cast("double") for c in columns for f in (F.min, F.max)]).first()
    scaled = []
    for k, c in enumerate(columns):
        low, high = bounds[2 * k] or 0.0, bounds[2 * k + 1] or 0.0
        scaled.append((F.col(c).cast("double") - low) / ((high - low) or 1.0))
    terms = [F.lit(1.0), *scaled]
    products = list(combinations_with_replacement(range(len(terms)), 2))
    sums = models.groupBy("year").agg(*[F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in products]).orderBy("year").collect()
    total, fits = np.zeros((len(terms), len(terms))), []
    for row in sums:
        if fits or total[0, 0]:
            fit, *_ = np.linalg.lstsq(total[:-1, :-1], total[:-1, -1], rcond=1e-14)
            fits.append((row["year"], round(total[0, 0]), fit.tolist()))
        for (i, j), value in zip(products, row[1:]):
            total[i, j] += value
            total[j, i] = total[i, j]
    fitted = models.sparkSession.createDataFrame(fits, "year int, train_rows long, fit array<double>")
    estimate = reduce(lambda a, b: a + b, [F.col("fit")[k] * term for k, term in enumerate(terms[:-1])])
    spread = ((bounds[-1] or 0.0) - (bounds[-2] or 0.0)) or 1.0
    # One row for each year.
    return models.join(F.broadcast(fitted), "year").groupBy("year", "train_rows").agg(
        F.count("*").alias("test_rows"), (F.sqrt(F.avg(F.pow(terms[-1] - estimate, 2))) * spread).alias("linear_rmse")
    )


def revenue_backtest(models: DataFrame, trees: int = TREES) -> DataFrame:
    """Held-out errors of both models for each year that has earlier ones, trained on these alone.

    ``models`` has few years however many counties it has. The linear fits share one pass over it (see
    ``linear_backtest``), and each year is one fit of the forest.
    """
    models = frozen(models)
    spark = models.sparkSession
    years = distinct_values(models, "year", limit=None)

    def tested(year: int) -> tuple:
        split_df = holdout_split(models, year, past_only=True)
        train = _train(split_df)
        test = split_df.where(F.col("split") == "test")
        return year, holdout_rmse(predictions(fit_forest(train, trees), test)).first()["rmse"]

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(inheritable_thread_target(spark)(tested), years[1:]))
    forests = spark.createDataFrame(rows, "year int, forest_rmse double")
    return linear_backtest(models).join(F.broadcast(forests), "year").select(
        "year", "train_rows", "test_rows", "linear_rmse", "forest_rmse"
    )


def estimate_map(split_df: DataFrame, features: DataFrame, shapes: DataFrame, year: int = TEST_YEAR,
                 state: str = "qa", trees: int = TREES) -> DataFrame:
    """County outlines of a state with their revenue: the actual one, or the forest's estimate where there is none."""
    model = fit_forest(_train(split_df), trees)
    rows = model.transform(assembled(features.where(F.col("year") == year).select(*KEYS, *FEATURES, LABEL)))
    estimated = F.col(LABEL) == 0
    revenue = rows.select(
        *KEYS, LABEL, estimated.alias("estimated"), F.when(estimated, F.col("predicted")).otherwise(F.col("label")).alias("revenue")
    )
    outlines = shapes.where(F.col("state") == state).select(F.col("name").alias("county"), "shape_id", "lons", "lats")
    return revenue.join(outlines, "county").select(*KEYS, "shape_id", "lons", "lats", LABEL, "estimated", "revenue")


# Jobs over a folder of raw tables.

def split_job_input(spark: SparkSession, source_dir: str, test_year: int = TEST_YEAR) -> DataFrame:
    return frozen(holdout_split(model_set(market_features_job(spark, source_dir)), test_year))


def holdout_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holdout_split(model_set(market_features_job(spark, source_dir)))


def minmax_scale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return minmax_scale(split_job_input(spark, source_dir))


def linear_coefficients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return linear_coefficients(split_job_input(spark, source_dir))


def linear_predictions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return linear_predictions(split_job_input(spark, source_dir))


def linear_holdout_rmse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return linear_holdout_rmse(split_job_input(spark, source_dir))


def forest_predictions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forest_predictions(split_job_input(spark, source_dir))


def forest_cv_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forest_cv_score(split_job_input(spark, source_dir))


def forest_oob_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forest_oob_score(split_job_input(spark, source_dir))


def feature_importances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_importances(split_job_input(spark, source_dir))


def score_unserved_job(spark: SparkSession, source_dir: str, year: int = TEST_YEAR) -> DataFrame:
    features = frozen(market_features_job(spark, source_dir))
    split_df = frozen(holdout_split(model_set(features)))
    return score_unserved(split_df, features, year)


def revenue_forecast_job(spark: SparkSession, source_dir: str, year: int = TEST_YEAR) -> DataFrame:
    features = frozen(market_features_job(spark, source_dir))
    split_df = frozen(holdout_split(model_set(features)))
    return revenue_forecast(split_df, features, year)


def _split_and_features(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    features = market_features_job(spark, source_dir)
    return frozen(holdout_split(model_set(features))), features


def next_shop_gain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return next_shop_gain(*_split_and_features(spark, source_dir))


def revenue_projection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_projection(*_split_and_features(spark, source_dir))


def revenue_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_backtest(model_set(market_features_job(spark, source_dir)))


def estimate_map_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the map of actual and estimated revenue as its stored table's new version and returns it."""
    table = storage.job_folder(spark, "estimate_map", source_dir) + "/rows"
    split_df, features = _split_and_features(spark, source_dir)
    storage.replace_table(estimate_map(split_df, features, load(spark, source_dir, "county_shapes")), table)
    return storage.read_table(spark, table)


# Reference SQL (DuckDB) over the raw tables.

def _holdout_sql() -> str:
    from .panel import MODEL_SET_SQL

    return f"""
SELECT county, year, CASE WHEN year = 2018 THEN 'test' ELSE 'train' END AS split,
       global_total_pop, median_household_income, per_capita_personal_income, unemprate,
       total_expected_consumers, med, rec, total_rev
FROM ({MODEL_SET_SQL})
"""


HOLDOUT_SPLIT_SQL = _holdout_sql()


def _minmax_sql() -> str:
    cols = FEATURES + [LABEL]
    bounds = ", ".join(f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in cols)
    scaled = ",\n  ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in cols
    )
    return f"""
WITH s AS ({HOLDOUT_SPLIT_SQL}), b AS (SELECT {bounds} FROM s WHERE split = 'train')
SELECT county, year, split,
  {scaled}
FROM s, b
"""


MINMAX_SCALE_SQL = _minmax_sql()
