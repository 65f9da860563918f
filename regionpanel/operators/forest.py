"""Random forests for regression whose cost follows the number of rows, however deep the trees grow.

Every tree has a sample of the rows, drawn with replacement. Features are cut into bins. A node with many rows is
split by sums for each bin, which Spark adds up. Once a node has few enough rows, they meet in one group, and the
part of the tree below it grows there. So there are many small groups, each holding a bounded piece of one tree.
"""

from __future__ import annotations

import math
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import frozen

# Most rows of a node below which its part of the tree grows in one group.
GROUP_ROWS = 50_000
# Rows of samples and of trees that one partition takes.
PARTITION_ROWS = 500_000

PIECE = "tree int, node long, feature array<int>, cut array<int>, child array<int>, value array<double>, gains array<double>"


def times_drawn(key: list, rows_per_draw: int = 8) -> Column:
    """How often a sample with replacement, as large as the table, holds a row: a Poisson number from a hash of ``key``."""
    share = F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / float(1 << 40)
    ends = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(rows_per_draw)])
    return reduce(lambda n, end: n + (share >= float(end)).cast("int"), ends, F.lit(0))


def bin_ends(rows: DataFrame, features: list[str], max_bins: int) -> list[list[float]]:
    """Where the bins of each feature end: between all its values, or at even steps through them if there are more than bins."""
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), F.col(c).cast("double").alias("value")) for k, c in enumerate(features)
    ])).alias("v")).select("v.*").distinct()
    steps = [(k + 0.5) / max_bins for k in range(max_bins)]
    found = values.groupBy("feature").agg(F.percentile_approx("value", steps, 100 * max_bins).alias("steps")).orderBy("feature")
    ends = []
    for row in found.collect():
        at = np.unique(row["steps"])
        # A value at the middle belongs to the lower bin. A feature with one value still needs an end.
        middle = np.unique(np.nextafter((at[:-1] + at[1:]) / 2, np.inf)) if len(at) > 1 else at
        ends.append([-math.inf, *middle.tolist(), math.inf])
    return ends


def grown(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, levels: int) -> tuple[list[np.ndarray], np.ndarray]:
    """A regression tree over ``bins`` (features by rows), all nodes of a level at once.

    Returns its nodes as arrays (feature or -1, last bin of the lower side, place of the lower child, mean label), and
    by how much the splits of each feature lower the squared error.
    """
    width, gains, parts, places = int(bins.max()) + 1, np.zeros(len(bins)), [], 0
    node, count, moment = np.zeros(len(label), np.int64), 1, weight * label
    while count:
        w, s = np.bincount(node, weight, count), np.bincount(node, moment, count)
        keys = node * width + bins
        order = np.argsort(keys, axis=1)
        keys = np.take_along_axis(keys, order, axis=1)
        of = keys[0] // width
        low_w = np.cumsum(weight[order], axis=1) - (np.cumsum(w) - w)[of]
        low_s = np.cumsum(moment[order], axis=1) - (np.cumsum(s) - s)[of]
        high_w, high_s = w[of] - low_w, s[of] - low_s
        last = np.diff(keys, axis=1, append=-1) != 0
        gain = np.where(last & (high_w > 0), low_w * high_w / w[of] * (low_s / low_w - high_s / np.maximum(high_w, 1)) ** 2, 0)
        best = np.maximum.reduceat(gain, np.flatnonzero(np.diff(of, prepend=-1)), axis=1)
        feature, most = best.argmax(axis=0), best.max(axis=0)
        # Of equal splits the first counts, so places are written from the last to the first.
        at = np.flatnonzero(gain[feature[of], np.arange(len(of))] == most[of])[::-1]
        cut = np.zeros(count, np.int64)
        cut[of[at]] = keys[feature[of[at]], at] % width
        split = (most > 0) & (levels > 0)
        np.add.at(gains, feature[split], most[split])
        places, levels = places + count, levels - 1
        lower = 2 * (np.cumsum(split) - 1)
        parts.append((np.where(split, feature, -1), cut, np.where(split, places + lower, 0), s / w))
        stay = split[node]
        bins, weight, moment, node = bins[:, stay], weight[stay], moment[stay], node[stay]
        node, count = lower[node] + (bins[feature[node], np.arange(len(node))] > cut[node]), 2 * int(split.sum())
    return [np.concatenate(part) for part in zip(*parts)], gains


def estimated(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The mean label of the leaf that each column of ``bins`` comes to."""
    at, column = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
    while (inner := feature[at] >= 0).any():
        at = np.where(inner, child[at] + (bins[feature[at], column] > cut[at]), at)
    return value[at]


class Forest:
    """A fitted forest. Its trees are a table of pieces, below the splits of nodes with many rows."""

    def __init__(self, train: DataFrame, features: list[str], label: str, keys: list[str], trees: int, max_depth: int,
                 max_bins: int, seed: int = 0, group_rows: int = GROUP_ROWS):
        """Fits ``trees`` trees to ``train``. ``keys`` name its rows; equal ones are told apart by their features and label."""
        self.features, self.keys = features, keys
        self.bins = [f"_bin{k}" for k in range(len(features))]
        order = Window.partitionBy(*keys).orderBy(*features, label)
        self.train = frozen(train.withColumn("copy", F.row_number().over(order)))
        rows, self.mean = self.train.agg(F.count("*"), F.avg(label)).first()
        if not rows:
            raise ValueError("a forest needs rows to be fitted to")
        self.samples = F.sequence(F.lit(seed * trees), F.lit(seed * trees + trees - 1))
        self.partitions = max(train.sparkSession.sparkContext.defaultParallelism, rows * trees // PARTITION_ROWS)
        self.ends = bin_ends(self.train, features, max_bins)
        self.splits: list[DataFrame] = []
        drawn = self.sampled().where("weight > 0").select(
            "tree", "node", *self.bins, F.col("weight").cast("double"), F.col(label).cast("double").alias("label")
        )
        while rows > group_rows and len(self.splits) < max_depth:
            splits = frozen(self._best_splits(drawn, group_rows))
            if splits.isEmpty():
                break
            self.splits.append(splits)
            drawn = self._below(drawn, splits)
        names = self.bins

        def piece(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            levels = max_depth + 1 - int(key[1]).bit_length()
            bins = rows[names].to_numpy(np.int64).T
            nodes, gains = grown(bins, rows["label"].to_numpy(), rows["weight"].to_numpy(), levels)
            return pd.DataFrame([[*key, *nodes, gains]], columns=["tree", "node", "feature", "cut", "child", "value", "gains"])

        self.pieces = frozen(self._grouped(drawn).applyInPandas(piece, PIECE))

    def binned(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the bin of each feature. Missing features are refused."""
        values = [f"_value{k}" for k in range(len(self.bins))]
        filled = rows.withColumns({
            v: F.coalesce(F.col(c).cast("double"), F.lit(math.nan)) for v, c in zip(values, self.features)
        })
        cut = Bucketizer(splitsArray=self.ends, inputCols=values, outputCols=self.bins, handleInvalid="error").transform(filled)
        return cut.withColumns({b: F.col(b).cast("int") for b in self.bins}).drop(*values)

    def sampled(self) -> DataFrame:
        """The training rows once for each tree, with how often its sample holds them as ``weight``."""
        each = self.binned(self.train).withColumn("tree", F.explode(self.samples)).withColumn("node", F.lit(1).cast("long"))
        return each.withColumn("weight", times_drawn([*self.keys, "copy", "tree"]))

    def _grouped(self, rows: DataFrame):
        return rows.repartition(self.partitions, "tree", "node").groupBy("tree", "node")

    def _best_splits(self, drawn: DataFrame, group_rows: int) -> DataFrame:
        """The best split of each node with more than ``group_rows`` rows, from sums for each bin of each feature."""
        moment = F.sum(F.col("weight") * F.col("label"))
        large = drawn.groupBy("tree", "node").agg(F.count("*").alias("n"), F.sum("weight").alias("w"), moment.alias("s"))
        node = ["tree", "node", "w", "s"]
        sums = drawn.join(F.broadcast(large.where(F.col("n") > group_rows).drop("n")), ["tree", "node"]).select(
            *node, "weight", "label", F.posexplode(F.array(*self.bins)).alias("feature", "cut")
        ).groupBy(*node, "feature", "cut").agg(F.sum("weight").alias("bin_w"), moment.alias("bin_s"))
        # One row for each bin.
        upto = Window.partitionBy("tree", "node", "feature").orderBy("cut")
        sides = sums.withColumns({"low_w": F.sum("bin_w").over(upto), "low_s": F.sum("bin_s").over(upto)}).where("low_w < w")
        gain = F.expr("low_w * (w - low_w) / w * pow(low_s / low_w - (s - low_s) / (w - low_w), 2)")
        best = sides.groupBy("tree", "node").agg(
            F.max(F.struct(gain.alias("gain"), (-F.col("feature")).alias("feature"), (-F.col("cut")).alias("cut"))).alias("best")
        )
        return best.select("tree", "node", "best.gain", (-F.col("best.feature")).alias("feature"), (-F.col("best.cut")).alias("cut")).where("gain > 0")

    def _below(self, rows: DataFrame, splits: DataFrame) -> DataFrame:
        """``rows`` moved to the child node on their side of a split, if their node has one."""
        higher = F.array(*self.bins)[F.col("feature")] > F.col("cut")
        child = F.when(F.col("feature").isNull(), F.col("node")).otherwise(F.col("node") * 2 + higher.cast("long"))
        return rows.join(F.broadcast(splits), ["tree", "node"], "left").withColumn("node", child).select(*rows.columns)

    def estimates(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        """``columns`` of binned ``rows`` with the ``estimate`` of the tree named by each row."""
        placed = rows.select("tree", F.lit(1).cast("long").alias("node"), *self.bins, *[c for c in columns if c not in self.bins])
        for splits in self.splits:
            placed = self._below(placed, splits)
        names, mean = self.bins, self.mean

        def estimate(rows: pd.DataFrame, pieces: pd.DataFrame) -> pd.DataFrame:
            out = rows[columns]
            if pieces.empty or rows.empty:
                # A tree whose sample is empty only knows the mean.
                return out.assign(estimate=float(mean))
            nodes = pieces.iloc[0]
            return out.assign(estimate=estimated(rows[names].to_numpy(np.int64).T, *nodes[["feature", "cut", "child", "value"]]))

        schema = placed.select(*columns, F.lit(0.0).alias("estimate")).schema
        return self._grouped(placed).cogroup(self._grouped(self.pieces)).applyInPandas(estimate, schema)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the mean estimate of all trees as ``predicted``. Rows that share all bins are estimated once."""
        placed = self.binned(rows)
        each = placed.select(*self.bins).distinct().withColumn("tree", F.explode(self.samples))
        means = self.estimates(each, self.bins).groupBy(*self.bins).agg(F.avg("estimate").alias("predicted"))
        return placed.join(means, self.bins).drop(*self.bins)

    @cached_property
    def importances(self) -> list[float]:
        """Share of each feature in what the splits gain, with every tree counting alike."""
        gains = [self.pieces.select("tree", F.posexplode("gains").alias("feature", "gain"))]
        gains += [splits.select("tree", "feature", "gain") for splits in self.splits]
        sums = reduce(DataFrame.unionAll, gains).groupBy("tree", "feature").agg(F.sum("gain").alias("gain"))
        share = F.col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        found = dict(sums.withColumn("share", F.when(F.col("gain") > 0, share)).groupBy("feature").agg(F.sum("share")).collect())
        total = sum(v or 0.0 for v in found.values()) or 1.0
        return [(found.get(k) or 0.0) / total for k in range(len(self.features))]
