"""The random forest: how its trees grow, in one piece or in many."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionpanel.operators.forest import Forest, estimated, grown

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    dice = np.random.default_rng(3)
    found = [(f"r{i}", *map(int, dice.integers(0, 90, 3))) for i in range(400)]
    made = [(*row, row[1] * 1000 + row[2] ** 2 + int(dice.integers(0, 50))) for row in found]
    return spark.createDataFrame(made, "name string, a long, b long, c long, worth long").localCheckpoint()


def fitted(rows, **more):
    return Forest(rows, FEATURES, "worth", ["name"], trees=6, max_depth=30, max_bins=256, **more)


def results(forest, rows):
    return {r["name"]: r.predicted for r in forest.transform(rows).collect()}


def test_trees_are_the_same_however_rows_lie_and_groups_are_cut(rows):
    whole = fitted(rows)
    want = results(whole, rows)
    assert len(want) == 400 and not whole.splits
    assert results(fitted(rows.repartition(7)), rows) == want
    pieces = fitted(rows, group_rows=90)
    assert len(pieces.splits) > 1 and pieces.pieces.count() > 12
    assert results(pieces, rows) == want
    assert pieces.importances == pytest.approx(whole.importances) and sum(whole.importances) == pytest.approx(1)


def test_a_tree_knows_the_rows_of_its_sample(rows):
    forest = fitted(rows.dropDuplicates(FEATURES))
    seen = forest.estimates(forest.sampled().where("weight > 0"), ["worth"])
    assert seen.count() > 6 * 200 and seen.where("estimate != worth").isEmpty()


def test_depth_is_kept_and_splits_are_the_best():
    bins, label = np.array([[0, 1, 2, 3], [0, 1, 0, 1]]), np.array([1.0, 2.0, 10.0, 12.0])
    nodes, gains = grown(bins, label, np.ones(4), 1)
    assert estimated(bins, *nodes).tolist() == [1.5, 1.5, 11.0, 11.0]
    assert gains.tolist() == [9.5**2, 0]
    assert estimated(bins, *grown(bins, label, np.ones(4), 30)[0]).tolist() == label.tolist()


def test_missing_features_are_refused(rows):
    with pytest.raises(Exception, match="NaN"):
        fitted(rows).transform(rows.withColumn("b", F.lit(None).cast("long"))).collect()
