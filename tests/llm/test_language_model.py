"""The word-pair model against plain counts, on texts made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionpanel.llm import language_model as lm

SCHEMA = "doc_id long, text string, score string"
FIXED = np.tile([0.6, 0.3, 0.1], (lm.CONTEXTS, 1))


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def texts():
    dice = random.Random(8)
    follows = {w: dice.sample("abcdefghijklmnopqrstuvwxyz", 3) for w in "abcdefghijklmnopqrstuvwxyz"}
    rows = []
    for k in range(400):
        words = [dice.choice("abcdefgh")]
        for _ in range(dice.randrange(40)):
            words.append(dice.choice(follows[words[-1]]) if dice.random() < 0.9 else dice.choice("uvwxyz"))
        rows.append((k, " ".join(words), "x"))
    rows += [(400, None, "x"), (401, "", "x"), (402, " \t ", "x"), (403, "a B É\x0bé ", "x"), (404, "A b " * 50_000, "x")]
    return rows + [(405, "a b", "x")] * 3 + [(None, "never seen", "x"), (7 * 60 + 2, "unseen a b", "x")]


def held_out(doc_id):
    return doc_id is not None and doc_id % 7 == 2


def plain_scores(rows):
    train = [tokens(text) for doc_id, text, _ in rows if not held_out(doc_id)]
    words = Counter(w for doc in train for w in doc)
    pairs = Counter(p for doc in train for p in zip([b"\n", *doc], doc))
    total, distinct = sum(words.values()), len(words)
    result = []
    for doc_id, text, _ in rows:
        doc = tokens(text)
        base = sum(math.log10((words[w] + 1) / (total + distinct + 1)) for w in doc)
        score = 0.0
        for before, w in zip([b"\n", *doc], doc):
            after = pairs[before, w] / words[before] if words[before] else 0
            p = 0.6 * after + 0.3 * words[w] / total + 0.1 / (distinct + 1)
            score += math.log10(p if words[before] else p / 0.4)
        result.append((doc_id, held_out(doc_id), len(doc), sum(words[w] > 0 for w in doc), total, round(base, 5), round(score, 5)))
    return sorted(result, key=str)


@pytest.mark.parametrize("chunk, bucket", [(16_000_000, 3_000_000), (2_000, 500)])
def test_scores_equal_plain_counts(spark, monkeypatch, chunk, bucket):
    monkeypatch.setattr(lm, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(lm, "BUCKET_TOKENS", bucket)
    monkeypatch.setattr(lm, "learned_weights", lambda *_: FIXED)
    rows = texts()
    scored = lm.text_scores(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id") % 7 == 2)
    got = sorted(((*r[:5], round(r.base_score, 5), round(r.score, 5)) for r in scored.collect()), key=str)
    assert got == plain_scores(rows)


def test_learned_weights_predict_held_out_texts(spark):
    scored = lm.text_scores(spark.createDataFrame(texts()[:400], SCHEMA), F.col("doc_id") % 7 == 2).where("held_out").collect()
    n = sum(r.n_tokens for r in scored)
    # Three likely followers of each word leave far less to guess than the words alone.
    assert sum(r.score for r in scored) / n > sum(r.base_score for r in scored) / n + 0.3


def test_weights_are_recovered():
    dice = np.random.default_rng(5)
    true = np.array([[0.2, 0.5, 0.3], [0.7, 0.2, 0.1]])
    # Over 1,000 words: the first estimate favours the first 10 of them, the second one the first 100.
    after, alone = (np.where(np.arange(1_000) < k, 1_000 / k, 0.0) for k in (10, 100))
    cells = []
    for context, weights in enumerate(true):
        p = (weights * np.stack([after, alone, np.ones(1_000)], axis=1)).sum(axis=1) / 1_000
        cells.append((np.full(1_000, context), after, alone, dice.multinomial(400_000, p).astype(float)))
    found = lm.learned_weights(*(np.concatenate(c) for c in zip(*cells)))
    assert np.abs(found[:2] - true).max() < 0.02
    assert np.allclose(found.sum(axis=1), 1)


def test_tables_without_training_texts(spark):
    assert lm.text_scores(spark.createDataFrame([], SCHEMA), F.lit(False)).collect() == []
    row, = lm.text_scores(spark.createDataFrame([(1, "a b", "x")], SCHEMA), F.lit(True)).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0)
