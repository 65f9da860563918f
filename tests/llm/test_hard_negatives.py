"""Hard negatives against a plain search of all pairs, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionpanel.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, is_anchor):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable.setdefault(vec_id, []).append((label, [float(math.floor(256 * float(np.float32(x)))) for x in vector]))
    usable = {vec_id: min(found) for vec_id, found in usable.items()}
    result = set()
    for anchor in filter(is_anchor, usable):
        label, own = usable[anchor]
        scored = sorted(
            (-int(sum(a * b for a, b in zip(own, vector))), vec_id, other) for vec_id, (other, vector) in usable.items()
        )
        positives = [(vec_id, -s) for s, vec_id, other in scored if other == label and vec_id != anchor][:5]
        for positive, top in positives:
            window = [(vec_id, -s) for s, vec_id, other in scored if other != label and 80 * top <= -100 * s <= 100 * top]
            result |= {(anchor, positive, k + 1, vec_id, top, s) for k, (vec_id, s) in enumerate(window[:5])}
    return result


def made_up(seed, n=260, width=20):
    dice = random.Random(seed)
    centres = [[dice.gauss(0, 0.2) for _ in range(width)] for _ in range(4)]
    rows = []
    for k in range(n):
        vector = [c + dice.gauss(0, 0.05) for c in dice.choice(centres)]
        rows.append((k, vector, dice.randrange(3), "x"))
    # Equal vectors under many ids give ties.
    rows += [(1000 + k, rows[0][1], k % 3, "x") for k in range(30)]
    return rows


@pytest.mark.parametrize("block_rows", [4096, 32])
def test_all_hard_negatives_are_found(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    odd = [
        (None, [0.1] * 20, 1, "x"), (2001, None, 1, "x"), (2002, [0.1] * 19 + [None], 1, "x"),
        (2003, [float("nan")] * 20, 1, "x"), (2004, [float("inf")] * 20, 1, "x"), (2005, [0.1] * 20, None, "x"),
        (2010, [0.3, 0.2], 1, "x"), (2020, [], 2, "x"), (2030, [0.1] * 20, 7, "x"), (20, [0.1] * 20, 0, "x"), (20, [0.1] * 20, 0, "x"),
    ]
    rows = made_up(3) + odd
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    want = plain(rows, lambda vec_id: vec_id % 10 == 0)
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == want


def test_no_rows_give_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
    alone = spark.createDataFrame([(10, [0.5], 1, "x")], SCHEMA)
    assert mining.hard_negatives(alone, F.col("vec_id") % 10 == 0).collect() == []


def test_threshold_join_finds_every_pair():
    dice = np.random.default_rng(1)
    anchors, rows = np.floor(dice.normal(0, 40, (12, 50))), np.floor(dice.normal(0, 40, (300, 50)))
    scores = anchors @ rows.T
    for least in (np.quantile(scores, 0.98, axis=1), np.quantile(scores, 0.3, axis=1), np.full(12, scores.max() + 1)):
        a, r, found = mining.reaching(anchors, rows, least)
        want = np.argwhere(scores >= least[:, None])
        assert sorted(zip(a, r)) == sorted(map(tuple, want)) and (found == scores[a, r]).all()
