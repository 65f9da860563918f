"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word shingles.
Fingerprints that differ in two bits at most are linked. To find the links without comparing
everything, a fingerprint is cut into two segments: if two bits differ, one segment is equal or both
differ in one bit. So each fingerprint is indexed by either segment, and by each variant of one
segment with a wildcard in place of one bit; an equality join finds the pairs and their distance is
checked in the join.

Many different fingerprints can share a segment, such as those of a large group of near copies. The
groups that hold more than ``GROUP_LIMIT`` of them are indexed again by the same rule, with the
remaining bits cut in half, until a group can't hold more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import read_source, stored

MAX_BITS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42

# Fingerprints of one index entry that are compared with each other; larger groups are cut further.
GROUP_LIMIT = 256

_ALL = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of ``text`` as a signed 64-bit number; zero without words.

    Only A-Z are lower-cased, and words end at ASCII white space. A text with fewer words than a
    shingle is hashed as one.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, HASH_SEED) for run in map(b" ".join, runs)], dtype="<u8")
    ones = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _cut(equal: int, flipped: int) -> list[tuple[int, int]]:
    """Index entries for pairs that agree in the bits ``equal`` and differ in ``flipped`` (one bit or none)."""
    free = [b for b in range(64) if not (equal | flipped) >> b & 1]
    halves = [sum(1 << b for b in part) for part in (free[: len(free) // 2], free[len(free) // 2 :])]
    entries = [(equal | half, flipped) for half in halves]
    if not flipped:
        entries += [(equal | halves[0] & ~(1 << b), 1 << b) for b in free[: len(free) // 2]]
    return entries


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different values of ``fingerprints`` (``fp``, distinct) that differ in two bits at most."""
    spark = fingerprints.sparkSession
    close = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= MAX_BITS
    key = ["equal", "flipped", "value"]
    cuts = [((0, 0), child) for child in _cut(0, 0)]
    first = F.array(*[F.struct(*(F.lit(_signed(bits)).cast("long").alias(n) for n, bits in zip(key, child))) for _, child in cuts])
    entries = fingerprints.select("fp", F.explode(first).alias("cut")).select("fp", "cut.*")
    found = []
    while True:
        entries = entries.select("fp", "equal", "flipped", F.col("fp").bitwiseAND(F.col("equal")).alias("value"))
        groups = stored(entries.groupBy(*key).count().where("count > 1"), "fingerprint_groups")
        small = entries.join(groups.where(F.col("count") <= GROUP_LIMIT).select(*key), key)
        members = stored(small, "fingerprint_entries")
        a, b = members.alias("a"), members.alias("b")
        bit = lambda side: F.col(f"{side}.fp").bitwiseAND(F.col(f"{side}.flipped"))
        ordered = F.when(F.col("a.flipped") == 0, F.col("a.fp") < F.col("b.fp")).otherwise((bit("a") == 0) & (bit("b") != 0))
        same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in key]
        found.append(a.join(b, [*same, ordered, close]).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))
        crowded = groups.where(F.col("count") > GROUP_LIMIT).select(*key)
        if crowded.isEmpty():
            break
        parents = list(dict.fromkeys(child for _, child in cuts))
        cuts = [(parent, child) for parent in parents for child in _cut(*parent)]
        table = spark.createDataFrame(
            [tuple(map(_signed, (*parent, *child))) for parent, child in cuts],
            "equal long, flipped long, next_equal long, next_flipped long",
        )
        held = stored(entries.join(crowded, key).select("fp", "equal", "flipped").distinct(), "crowded_fingerprints")
        entries = held.join(F.broadcast(table), ["equal", "flipped"]).select(
            "fp", F.col("next_equal").alias("equal"), F.col("next_flipped").alias("flipped")
        )
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)
    return pairs.distinct()


def _fingerprints(shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return fingerprints("text")


def _written(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fp, root, component_id`` of each row; ``root`` is the same for all members of a group."""
    marked = stored(docs.select("doc_id", _fingerprints(shingle_words).alias("fp")), "fingerprints")
    first = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = components(linked_fingerprints(first.select("fp"))).withColumnRenamed("node", "fp")
    rooted = first.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = stored(rooted.join(lowest, "root").select("fp", "root", "component_id"), "fingerprint_components")
    return marked.join(of_print, "fp").select("doc_id", "fp", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id among the documents that links lead to, the row's own
    included. Null and empty texts have fingerprint zero and are linked like any other. Repeated rows
    stay; rows without an id are grouped too, and get a null component if no member has an id. Other
    columns are not read.
    """
    return _grouped(docs, shingle_words).select("doc_id", _written(F.col("fp")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest id.

    All columns stay as they are. Different texts that share an id are different documents, so each of them can
    stay. Rows without an id are only compared with each other: of each group of them one stays.
    """
    groups = stored(_grouped(docs, shingle_words), "near_duplicates")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("doc_id is null or count > 1").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*columns)
    if repeated.isEmpty():
        return kept
    # An id doesn't tell these rows apart, but id and fingerprint do.
    first = groups.groupBy("root", F.col("doc_id").isNull()).agg(F.min(F.struct("doc_id", "fp")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_first_id"), F.col("first.fp").alias("_first_fp"))
    known = repeated.where("doc_id is not null")
    marked = docs.join(known, "doc_id", "left_semi").select(*columns).unionAll(docs.where("doc_id is null").select(*columns))
    marked = marked.withColumn("_fingerprint", _fingerprints(shingle_words))
    same = F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_fingerprint") == F.col("_first_fp"))
    originals = marked.join(first, same, "left_semi").dropDuplicates(["doc_id", "_fingerprint"])
    return kept.where("doc_id is not null").join(known, "doc_id", "left_anti").select(*columns).unionAll(originals.select(*columns))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, so that training sees each text once."""
    return near_duplicates(read_source(spark, source_dir, "documents"))
