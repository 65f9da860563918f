"""Mixing of sources to target weights by systematic sampling.

Every source gets a share of all words by its weight, as long as no document has to be repeated more
than a few times. Within a source each document is expected equally often. The expected copies are
summed up along the documents in order of their size, one random offset per source is added, and a
document is emitted once for each whole number that the sum crosses. Because documents of a size stand
together, the words taken come near the target even where a few texts are very long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import broadcast_if_small
from .tables import read_source, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from one row per source (``source, source_size``).

    Sources in order of their name, null last, have the weights in turn. They share the sum of all
    sizes; a target stops at ``max_repeats`` times the source's size and what is left over goes to the
    others by weight. Sources reach that limit in order of limit over weight, so running sums in this
    order give the level at which the rest is shared. One task sees all sources, one row for each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.col("before")) / F.col("waiting")
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("before", F.sum("most").over(filling) - F.col("most"))
        .withColumn("waiting", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
        .withColumn("shared", F.max(F.when(~F.col("full"), F.struct(-F.col("most") / F.col("weight"), "level"))).over(everything))
        .select(
            "source", "source_size",
            F.when(F.col("full"), F.col("most")).otherwise(F.col("shared.level") * F.col("weight")).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame, size: Column, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7
) -> DataFrame:
    """The rows of ``docs`` with a struct column ``_mix``: ``size, source_size, target, copies``.

    ``docs`` needs ``doc_id`` and ``source``; all its columns stay. ``copies`` is how often the mix
    takes the row, 0 to ``max_repeats``. The same rows and seed give the same copies. Null sources
    form one source, repeated rows count each, and sources without words take nothing.

    The rows are laid out by source, size and a hash of the id over all tasks. Each task numbers its
    own rows, and sums over one row per task and source turn the numbers into places within the
    source, so a source that holds most rows is spread like any other.
    """
    order = ["source", "_mix.size", "_mix.tie"]
    tie = F.xxhash64("doc_id", F.lit(seed))
    laid = docs.withColumn("_mix", F.struct(size.alias("size"), tie.alias("tie")))
    laid = laid.repartitionByRange(*order).sortWithinPartitions(*order)
    laid = stored(laid.withColumn("_place", F.monotonically_increasing_id()), "mixing")

    task = F.shiftright("_place", 33)
    blocks = laid.groupBy("source", task.alias("_task")).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows"), F.sum("_mix.size").alias("_words")
    )
    blocks = stored(blocks, "mixing_blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_repeats)
    earlier = F.sum("_rows").over(Window.partitionBy("source").orderBy("_task")) - F.col("_rows")
    blocks = blocks.withColumn("_earlier", earlier).alias("x").join(
        targets.alias("y"), F.col("x.source").eqNullSafe(F.col("y.source"))
    ).select(F.col("x.source").alias("_source"), "_task", "_first", "_earlier", F.struct("source_size", "target").alias("_share"))

    rate = F.when(F.col("_share.source_size") > 0, F.col("_share.target") / F.col("_share.source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rank = F.col("_place") - F.col("_first") + F.col("_earlier")
    crossed = F.floor(rate * (rank + 1) + offset) - F.floor(rate * rank + offset)
    # Rounding in the sums must not add a copy beyond the limit.
    copies = F.least(crossed, F.lit(max_repeats)).cast("int")
    on = F.col("source").eqNullSafe(F.col("_source")) & (task == F.col("_task"))
    return laid.join(broadcast_if_small(blocks), on).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.struct(F.col("_mix.size").alias("size"), "_share.source_size", "_share.target", copies.alias("copies")).alias("_mix"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` itself: each row as often as it is taken, with its columns unchanged."""
    mix = mix_sources(docs, word_count())
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("_mix.copies")))
    return mix.withColumn("_copy", repeats).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a training mix over all sources takes."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    mix = mix_sources(docs.select("doc_id", "source", "size"), F.col("size"))
    return mix.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target", (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"))
