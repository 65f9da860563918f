"""Toxicity scores of whole texts from their highest-scoring passages.

Training counts in how many lines of toxic and other documents each token occurs. A token is a word or, so that
rare forms of a word are known too, the first letters of a word. Its score is the logarithm of how much
likelier it is in toxic documents, with a Dirichlet prior that pulls rare tokens towards no difference;
tokens without a significant difference share one slightly negative score. A passage's score is the sum
over its words, and one linear scan finds all passages that can't be extended or cut to score higher.

The best passage of a clean text follows an extreme-value distribution, with longer texts scoring higher
by chance. It is fitted on the clean training documents and turns each passage into a p-value, and the
p-value of the best one, as a bound on the evidence against "clean", into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_source

# Labelled documents that the model is fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000

# A token needs so many toxic lines, and so large a difference that words typical of a language or a
# topic with more toxic texts than others don't add up.
LEAST_LINES = 3
LEAST_ODDS = 3.0

# Chance that any token at all passes without a real difference.
ERROR = 0.05

# Weight of the Dirichlet prior, in lines per token and class.
PRIOR = 0.5

# What a word without a score takes from a passage.
WORD_COST = 0.02

STEM = 4
THRESHOLD = 0.7
MARKS = ".,;:!?\"'()[]*_-"


def words_of(text: str | None) -> list[str]:
    """The words of ``text`` in lower case, without punctuation around them."""
    return [word.strip(MARKS) for word in (text or "").lower().split()]


def passages(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring passages ``(first word, last word, score)``, in one pass.

    ``hits`` has the places and scores of the words that score above zero, in order; each word between
    them costs ``gap``.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum up to its end
    total, last = 0.0, -1
    for place, score in hits:
        before = total - gap * (place - last - 1)
        total, last = before + score, place
        first, left = place, before
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= total:
                found.append((first, place, left, total))
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
    return [(first, end, right - left) for first, end, left, right in found]


def chance_of(toxic: int, n: int, share: float) -> float:
    """Chance that ``toxic`` or more of ``n`` lines are toxic where a ``share`` of all is."""
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(toxic + 1) - math.lgamma(n - toxic + 1)
        + toxic * math.log(share) + (n - toxic) * math.log1p(-share)
    )
    total = 0.0
    for k in range(toxic, n + 1):
        total += term
        term *= (n - k) / (k + 1) * share / (1 - share)
        if term < total * 1e-9:
            break
    return total


@dataclass
class ToxicityModel:
    """Scores of tokens, the cost of any other word, the share of toxic documents and the rate of chance passages."""

    scores: dict[str, float]
    gap: float
    toxic_share: float
    rate: float = 1.0

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        get = self.scores.get
        found = [(i, get(w) or get(w[:STEM] + "*", 0.0)) for i, w in enumerate(words) if w in self.scores or w[:STEM] + "*" in self.scores]
        return [(i, s) for i, s in found if s > 0]

    def best(self, words: list[str]) -> float:
        hits = self.hits(words)
        return max(score for _, _, score in passages(hits, self.gap)) if hits else 0.0

    def p_value(self, score: float, n_words: int) -> float:
        """Chance that a clean text of this length has a passage with this score."""
        return -math.expm1(-self.rate * max(n_words, 1) * math.exp(-score))

    def score(self, text: str | None) -> tuple[float, int]:
        """The probability that ``text`` is toxic, and its number of significant passages."""
        words = words_of(text)
        found = passages(self.hits(words), self.gap)
        p = min((self.p_value(s, len(words)) for _, _, s in found), default=1.0)
        p = max(p, 1e-300)
        # The least factor by which a p-value can speak for the null hypothesis.
        factor = -math.e * p * math.log(p) if p < 1 / math.e else 1.0 + (p - 1 / math.e)
        odds = self.toxic_share / (1 - self.toxic_share) / factor
        return odds / (1 + odds), sum(self.p_value(s, len(words)) < 0.01 for _, _, s in found)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fits the model on the rows of ``docs`` that ``labels`` (``doc_id, toxic``) marks with 0 or 1.

    Rows of ``labels`` without a mark or an id don't count, and one mark of 1 decides for a document
    with several. Without labelled documents of both kinds every text gets a score of about one half or
    less.
    """
    spark = docs.sparkSession
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic: Counter[str] = Counter()
        clean: Counter[str] = Counter()
        for batch in batches:
            for text, mark in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(words_of(text))
                # The empty token counts the lines.
                (toxic if mark else clean).update(words | {w[:STEM] + "*" for w in words if len(w) > STEM} | {""})
        tokens = list(toxic | clean)
        yield pa.RecordBatch.from_pydict({
            "token": pa.array(tokens, pa.string()),
            "toxic": pa.array([toxic[t] for t in tokens], pa.int64()), "clean": pa.array([clean[t] for t in tokens], pa.int64()),
        })

    # Copies and passages that several documents share are no further evidence, so each line counts once,
    # and as clean if a clean document has it too.
    lines = marked.select(F.explode(F.split("text", "\n")).alias("text"), "toxic").groupBy("text").agg(F.min("toxic").alias("toxic"))
    counts = lines.mapInArrow(count, "token string, toxic long, clean long").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    found = {r.token: (r.toxic, r.clean) for r in counts.where(f"token = '' or toxic >= {LEAST_LINES}").collect()}
    n_toxic, n_clean = found.pop("", (0, 0))
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 1.0, 0.1)
    scores, share = {}, n_toxic / (n_toxic + n_clean)
    for token, (toxic, clean) in found.items():
        odds = math.log((toxic + PRIOR) / (n_toxic - toxic + PRIOR)) - math.log((clean + PRIOR) / (n_clean - clean + PRIOR))
        if odds > LEAST_ODDS and chance_of(toxic, toxic + clean, share) * len(found) < ERROR:
            scores[token] = odds
    toxic_share = marked.agg(F.avg("toxic")).first()[0]
    model = ToxicityModel(scores, WORD_COST, toxic_share)
    shared = spark.sparkContext.broadcast(model)

    def chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, mass = 0, 0.0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                n, mass = n + 1, mass + max(len(words), 1) * math.exp(-shared.value.best(words))
        yield pa.RecordBatch.from_pydict({"n": [n], "mass": [mass]})

    fit = marked.where("toxic = 0").mapInArrow(chance, "n long, mass double").agg(F.sum("n"), F.sum("mass")).first()
    model.rate = fit[0] / fit[1]
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "_toxicity") -> DataFrame:
    """``docs`` with a struct column: ``score`` from 0 to 1 and ``n_passages``, the significant toxic passages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, n_passages int")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.score(text) for text in batch], columns=["score", "n_passages"])

    # Not deterministic for the optimizer, so that a filter on the score doesn't compute it again.
    return docs.withColumn(column, scored.asNondeterministic()("text"))


def in_holdout(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted, n_passages`` of each row of ``docs`` (``doc_id, text``).

    Null and empty texts get the score of a text without any toxic word. Repeated rows and rows without
    an id stay; other columns are not read.
    """
    model = train(docs, labels.where(~in_holdout()))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", in_holdout().alias("held_out"), "_toxicity.score",
        (F.col("_toxicity.score") >= threshold).cast("int").alias("predicted"), "_toxicity.n_passages",
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    scored = with_toxicity(docs, train(docs, labels.where(~in_holdout())))
    return scored.where(F.col("_toxicity.score") < threshold).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    return toxicity(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))
