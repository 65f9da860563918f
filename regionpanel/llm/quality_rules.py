"""Quality rules whose cutoffs come with a guarantee on labelled documents.

Fixed rules drop texts that are very short or mostly repeat themselves. Beyond them, shares of symbols,
repeated words and repeated lines tell poor texts from good ones. A cutoff for such a share is only
considered if the labelled good documents prove that it rejects at most a small part of good texts: an
exact binomial test for each language, signal and cutoff, corrected for the number of tests. Of the
cutoffs that pass, the one that separates the labels best is used. Where labels are too few to prove
anything, no cutoff applies.

Everything runs as DataFrame expressions. The texts are read once; what follows works on their counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_source, stored

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words

# Share of good documents that all signals together may reject in a language, and the chance that any
# cutoff passes without keeping to it.
RISK = 0.02
ERROR = 0.05

# Cutoffs tried for each signal: multiples of STEP below 1.
STEP = 0.02
SIGNALS = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more in the array ``words``."""

    def covered(runs: Column) -> Column:
        # Equal runs stand next to each other once sorted by their hash.
        ranked = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(ranked, lambda s: F.filter(s, lambda e, k: F.coalesce(
            (e["h"] == F.get(s, k - 1)["h"]) | (e["h"] == F.get(s, k + 1)["h"]),
            e["h"] == F.get(s, k - 1)["h"], e["h"] == F.get(s, k + 1)["h"], F.lit(False),
        )))
        starts = F.array_sort(F.transform(twice, lambda e: e["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda sofar, i: F.struct(
            (sofar["n"] + F.least(F.lit(window), i + window - sofar["end"])).alias("n"), (i + window).alias("end")
        ))["n"]

    hashes = _let(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window))
    ))
    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > window, counted).otherwise(0).cast("long")


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the counts of its ``text`` that the rules use."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *keep, text.alias("_text"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    return split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
    )


def _chance_of_so_few(rejected: Column, n: Column, risk: float) -> Column:
    """Chance of at most ``rejected`` of ``n`` if each is rejected with probability ``risk``."""
    zero = F.struct((n * math.log1p(-risk)).alias("term"), F.lit(0.0).alias("sum"))
    step = lambda sofar, k: F.struct(
        (sofar["term"] + F.log((n - k) / (k + 1)) + math.log(risk / (1 - risk))).alias("term"),
        (sofar["sum"] + F.exp(sofar["term"])).alias("sum"),
    )
    return F.when(rejected <= n * risk, F.aggregate(F.sequence(F.lit(0).cast("long"), rejected), zero, step)["sum"]).otherwise(1.0)


def safe_cutoffs(counts: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """One row per language and signal with a proven cutoff: ``lang, signal, cutoff``.

    ``counts`` has the texts that passed the fixed rules; ``labels`` marks good documents with
    ``quality`` 1 and poor ones with 0. Labels without an id or a mark don't count, and a document marked
    both ways counts as good.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    shares = F.explode(F.array(*[
        F.struct(F.lit(name).alias("signal"), F.ceil(F.coalesce(F.expr(share), F.lit(0.0)) / STEP).alias("level"))
        for name, share in SIGNALS.items()
    ]))
    steps = round(1 / STEP)
    levels = (
        counts.join(marks, "doc_id").select("lang", "quality", shares.alias("s")).select("lang", "quality", "s.*")
        .groupBy("lang", "signal", F.least("level", F.lit(steps)).alias("level"))
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("poor"))
    )
    # A text is rejected by the cutoffs below its level.
    above = Window.partitionBy("lang", "signal").orderBy(F.desc("level"))
    all_levels = Window.partitionBy("lang", "signal")
    tried = levels.select(
        "lang", "signal", ((F.col("level") - 1) * STEP).alias("cutoff"), F.sum("good").over(above).alias("good"),
        F.sum("poor").over(above).alias("poor"), F.sum("good").over(all_levels).alias("n"),
    ).where("cutoff >= 0")
    n_tests = levels.select("lang").distinct().count() * len(SIGNALS) * steps
    proven = tried.where(_chance_of_so_few(F.col("good"), F.col("n"), risk / len(SIGNALS)) <= error / max(n_tests, 1))
    best = F.max(F.struct(F.col("poor") - F.col("good"), "cutoff"))
    return proven.where("poor > good").groupBy("lang", "signal").agg(best["cutoff"].alias("cutoff"))


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts, ``base_failed`` and ``kept`` of each row of ``docs`` (``doc_id, text, lang``).

    Null texts have no words and fail the fixed rules. Texts of a null language form a group of their own.
    Repeated rows and rows without an id stay; other columns are not read.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counts = stored(text_counts(docs, ["doc_id", "lang"]).withColumn("base_failed", failed), "text_counts")
    cutoffs = stored(safe_cutoffs(counts.where("not base_failed"), labels), "quality_cutoffs")
    by_lang = cutoffs.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.max(F.when(F.col("signal") == name, F.col("cutoff"))).alias(f"most_{name}") for name in SIGNALS]
    )
    joined = counts.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    rejected = F.lit(False)
    for name, share in SIGNALS.items():
        rejected = rejected | F.coalesce(F.expr(share) > F.col(f"most_{name}"), F.lit(False))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~rejected).alias("kept"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of all documents are good enough to train on, and the counts behind it."""
    return quality(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))
