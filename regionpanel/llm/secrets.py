"""Secrets in texts: known forms of credentials, and random strings that no one would write as a name.

Patterns find assignments to names such as ``password``, access keys and long hexadecimal strings. Any
other run of letters and digits is compared under two Markov models of characters, one of random
strings and one of ordinary words, identifiers, numbers and paths. It counts as a secret if the first is so
much more likely that chance doesn't explain it, however short it is. Both models are counts of character
pairs: in digests in common notations, and in all words of the collection itself.

Slashes stand in keys and in paths. So a run is read in the pieces between them, and ends at a piece that is
clearly ordinary. It also ends where a credential of a known form begins, and the next run begins after it.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_source

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Where a run of letters and digits ends: at a credential of a known form. Matches that are none hold a run in group 1.
_KNOWN = rf"{ASSIGN}|{ACCESS}|{HEX}".replace("(password", "(?:password").replace("([A-Za", "(?:[A-Za")
RUNS = rf"{_KNOWN}|((?:(?!{_KNOWN})[A-Za-z0-9+/_=-]){{8,}}+)"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6

# Numbers, dates and digests that the models are fitted on, and how many words of the collection weigh as much as one.
SAMPLES = 5_000
WORDS_PER_SAMPLE = 100

# Logarithm of the likelihood ratio that makes a string a secret.
LEAST_EVIDENCE = 14.0

# The same for a piece between slashes that can't belong to a secret.
ORDINARY = -3.0

# Characters from "+" to "z" have their code less this as a number.
_FIRST, _SYMBOLS = 43, 80


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running_sums(numbers: Column) -> Column:
    """The sums of the first 1, 2, 3... of ``numbers``: each pass adds the sum that ends twice as far before."""
    passes = lambda sums: F.sequence(F.lit(0), F.ceil(F.log2(F.size(sums))).cast("int"))
    steps = lambda sums: F.transform(passes(sums), lambda k: F.pow(F.lit(2), k).cast("int"))
    add = lambda sums, step: F.transform(sums, lambda total, i: total + F.coalesce(F.get(sums, i - step), F.lit(0)))
    return _let(numbers, lambda first: F.aggregate(steps(first), first, add))


def matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """All matches of ``pattern`` from left to right: an array of ``start, end, value``.

    Splitting at the pattern gives the gaps between matches, whose lengths give the places.
    """

    def placed(whole: Column) -> Column:
        sizes = F.transform(whole, lambda w: F.length(w))
        gaps = F.transform(F.slice(F.split(text, pattern), F.lit(1), F.size(whole)), lambda gap: F.length(gap))
        ends = running_sums(F.zip_with(gaps, sizes, lambda gap, size: gap + size))
        value = (lambda w: F.regexp_extract(w, pattern, value_group)) if value_group else (lambda w: w)
        return F.zip_with(whole, ends, lambda w, end: F.struct((end - F.length(w)).alias("start"), end.alias("end"), value(w).alias("value")))

    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda whole: F.when(F.size(whole) > 0, placed(whole)).otherwise(none))


def _codes(string: Column) -> Column:
    return F.transform(F.split(string, ""), lambda c: F.ascii(c) - _FIRST)


def _pairs(codes: Column) -> Column:
    """The numbers of all pairs of neighbouring characters."""
    return F.transform(F.slice(codes, F.lit(1), F.size(codes) - 1), lambda code, i: code * _SYMBOLS + F.get(codes, i + 1))


def pair_evidence(docs: DataFrame, samples: int = SAMPLES) -> np.ndarray:
    """For each pair of characters, how much likelier it is in random strings than in ordinary words (log).

    Digests of numbers, written in hexadecimal and in base 64, are the random strings. All runs of letters in
    ``docs``, alone, in capitals and as parts of names, numbered names and paths, are the ordinary ones, and so
    are numbers and dates.
    """
    numbered = docs.sparkSession.range(samples)
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).cast("string")
    number = F.abs(F.xxhash64("id")).cast("string")
    numbers = F.array(day, F.regexp_replace(day, "-", "/"), number, F.regexp_replace(number, "([0-9]{4})", "$1-"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    plain = F.base64(F.unhex(digest))
    digests = F.array(digest, F.upper(F.substring(digest, 1, 32)), plain, F.translate(plain, "+/", "-_"))
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z_-]{4,}"), F.lit(0))).alias("w")).groupBy("w").agg(F.count("*").alias("n"))
    # The first letter of the next word stands after each form: "number" is written "NumberN", "NUMBER_N", "number/n" and "number12n".
    first = F.substring("w", 1, 1)
    name = F.concat(F.upper(first), F.expr("substring(w, 2)"))
    capitals = F.concat(F.upper("w"), F.lit("_"), F.upper(first))
    digits = F.pmod(F.xxhash64("w"), F.lit(100)).cast("string")
    forms = F.array("w", capitals, F.concat(name, F.upper(first)), F.concat("w", F.lit("/"), first), F.concat("w", digits, first))

    def counted(strings: DataFrame) -> np.ndarray:
        counts = np.zeros(_SYMBOLS * _SYMBOLS)
        for row in strings.select(F.explode(_let(_codes(F.col("s")), _pairs)).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")).collect():
            counts[row.pair] = row.n
        return counts.reshape(_SYMBOLS, _SYMBOLS)

    of_words = counted(words.select(F.explode(forms).alias("s"), "n"))
    of_numbers, random = (counted(numbered.select(F.explode(strings).alias("s"), F.lit(1).alias("n"))) for strings in (numbers, digests))
    scale = of_numbers.sum() * WORDS_PER_SAMPLE / max(of_words.sum(), 1)
    shares = [np.log((n + 0.5) / (n + 0.5).sum(axis=1, keepdims=True)) for n in (of_words * scale + of_numbers, random)]
    return (shares[1] - shares[0]).ravel()


def evidence(string: Column, pairs: Column) -> Column:
    """Sum of ``pairs`` over the pairs of neighbouring characters of ``string``."""
    return F.aggregate(_let(_codes(string), _pairs), F.lit(0.0), lambda sum_, pair: sum_ + F.get(pairs, pair))


def random_parts(run: Column, pairs: Column) -> Column:
    """The parts of ``run`` (``start, end, value``) that are random strings: an array of ``start, end``."""
    scored = F.transform(
        F.split(run["value"], "/"),
        lambda s: F.struct(F.length(s).alias("size"), F.when(F.length(s) > 1, evidence(s, pairs)).otherwise(0.0).alias("sum")),
    )
    state = lambda at, start, end, sum_, found: F.struct(
        at.alias("at"), start.alias("start"), end.alias("end"), sum_.alias("sum"), found.alias("found")
    )

    def ended(part: Column) -> Column:
        new = F.array(F.struct(part["start"].alias("start"), part["end"].alias("end")))
        return F.when(part["sum"] >= LEAST_EVIDENCE, F.concat(part["found"], new)).otherwise(part["found"])

    def add(part: Column, piece: Column) -> Column:
        after = part["at"] + piece["size"] + 1
        begun = part["end"] > part["start"]
        start = F.when(begun, part["start"]).otherwise(part["at"])
        end = F.when(piece["size"] > 0, after - 1).otherwise(F.when(begun, part["end"]).otherwise(start))
        longer = state(after, start, end, part["sum"] + F.greatest(piece["sum"], F.lit(0.0)), part["found"])
        return F.when(piece["sum"] > ORDINARY, longer).otherwise(state(after, after, after, F.lit(0.0), ended(part)))

    none = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(scored, state(run["start"], run["start"], run["start"], F.lit(0.0), none), add, ended)


def _spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts and places of the secrets in each row of ``docs`` (``doc_id, text``).

    ``spans`` lists ``kind:start:end`` in characters, the end exclusive, in order of their start.
    ``base_sha256`` is a digest of the list without random strings, which never overlap the others: what stands
    before and after a credential of a known form is read on its own. A null
    text counts as empty. Repeated rows and rows without an id stay; other columns are not read.
    """
    pairs = F.lit(pair_evidence(docs))
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(matches(F.col("_text"), ASSIGN, 2), lambda m: F.length(m["value"]) >= LEAST_VALUE)
    may_assign = F.col("_text").contains("=") | F.col("_text").contains(":")
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    runs = F.filter(matches(F.col("_text"), RUNS, 1), lambda run: run["value"] != "")
    found = docs.select("doc_id", text.alias("_text")).select(
        "doc_id",
        _spans(F.when(may_assign, assigned).otherwise(none), 0).alias("assign"),
        _spans(matches(F.col("_text"), ACCESS), 1).alias("access"),
        _spans(matches(F.col("_text"), HEX), 2).alias("hex"),
        _spans(F.flatten(F.transform(runs, lambda run: random_parts(run, pairs))), 3).alias("random"),
    )
    found = found.withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    new = F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.array_sort(F.concat("base", new))).alias("spans"),
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents, which a model must not learn."""
    return secrets(read_source(spark, source_dir, "documents"))
