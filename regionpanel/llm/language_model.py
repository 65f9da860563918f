"""Scores of texts under a word-pair language model with deleted interpolation.

The probability of a word after another is a mixture of three estimates: how often it follows that word,
how often it occurs at all, and an equal share for every word. The mixture weights depend on how often
the word before was seen. They are learned from a part of the training documents that is left out of
the counts while learning (expectation-maximisation on held-out counts); the final counts use all of
them.

The counts of a large collection fit neither the driver nor one worker. So the documents are cut into
chunks, each chunk asks for its distinct words and pairs only, and the questions meet in buckets by a
64-bit hash. A bucket adds up what all chunks have seen and answers each chunk in the order of its
questions, so an answer needs no keys. A word that every text holds is asked for once in each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_source, stored

# Text in a chunk, and tokens for each bucket. Both bound the memory of a worker.
CHUNK_BYTES = 6_000_000
BUCKET_TOKENS = 1_500_000

# Documents that are counted, learn the mixture weights, or are only scored.
COUNTED, WEIGHTS, HELD_OUT = range(3)
# One training document in so many learns the weights.
WEIGHTS_SHARE = 10

# Buckets of the word before by its count, doubling from one to the next.
CONTEXTS = 64
ROUNDS = 60
# Steps in which ratios of estimates are kept for learning, for each doubling.
RATIO_STEPS = 4

_HASH_SEED = 12


def _packed(values: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpacked(packed: bytes, dtype: str) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=dtype)


def encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of ``texts`` as numbers: number of tokens by text, hashes by number, and all tokens in a row.

    Each text ends with number 0. Only A-Z are lower-cased, and words end at ASCII white space.
    """
    import xxhash

    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    flat, of_text = words.flatten(), pc.list_parent_indices(words).to_numpy()
    filled = pc.not_equal(flat, "")
    flat, of_text = flat.filter(filled), of_text[filled.to_numpy(zero_copy_only=False)]
    lengths = np.bincount(of_text, minlength=len(texts)) + 1
    numbered = flat.dictionary_encode()
    tokens = np.zeros(lengths.sum(), dtype="i4")
    inside = np.ones(len(tokens), dtype=bool)
    inside[np.cumsum(lengths) - 1] = False
    tokens[inside] = numbered.indices.to_numpy() + 1
    # No word holds a line break, so its hash is free for the end of a text.
    names = ["\n", *numbered.dictionary.to_pylist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, _HASH_SEED) for w in names), dtype="u8", count=len(names))
    return lengths, hashes, tokens


def _pairs(hashes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and then of all distinct pairs, the pair of each token, and the pairs as numbers of words."""
    before = np.concatenate([[0], tokens[:-1]]).astype("i8")
    pair_of, pairs = pd.factorize(before * len(hashes) + tokens)
    pairs = np.stack(np.divmod(pairs, len(hashes)))
    mixed = hashes[pairs[0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[pairs[1]]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    # The last bit tells words from pairs.
    return np.concatenate([hashes | np.uint64(1), mixed & ~np.uint64(1)]), pair_of, pairs


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys by bucket, and where each bucket starts in it."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype("u2" if buckets <= 1 << 16 else "u4")
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id, text, part``) in chunks of one part each, with their words as numbers."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def chunk(part: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids = pa.chunked_array(table["doc_id"]).combine_chunks()
        lengths, hashes, tokens = encoded(pa.concat_arrays([c.cast(pa.large_string()) for c in table["text"].chunks]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([_packed(lengths.astype("i8"))]), pa.array([_packed(hashes)]), pa.array([_packed(tokens)]),
                pa.array([len(tokens)], pa.int64()),
            ],
            names=["part", "doc_ids", "lengths", "hashes", "tokens", "n_tokens"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {COUNTED: [], WEIGHTS: [], HELD_OUT: []}
        sizes = dict.fromkeys(held, 0)
        for batch in batches:
            for part in held:
                rows = batch.filter(pc.equal(batch.column("part"), part))
                before = np.cumsum([0, *pc.fill_null(pc.binary_length(rows.column("text")), 0).to_pylist()])
                start = 0
                while start < rows.num_rows:
                    # Texts up to the one that fills the chunk.
                    end = min(int(np.searchsorted(before, before[start] + CHUNK_BYTES - sizes[part])), rows.num_rows)
                    held[part].append(rows.slice(start, end - start))
                    sizes[part] += before[end] - before[start]
                    start = end
                    if sizes[part] >= CHUNK_BYTES:
                        yield chunk(part, held[part])
                        held[part], sizes[part] = [], 0
                        pa.default_memory_pool().release_unused()
        for part, rows in held.items():
            if rows:
                yield chunk(part, rows)

    schema = f"part int, doc_ids array<{id_type}>, lengths binary, hashes binary, tokens binary, n_tokens long"
    numbered = docs.mapInArrow(run, schema).withColumn("chunk", F.monotonically_increasing_id())
    return stored(numbered, "language_model_chunks")


def _answers(chunks: DataFrame, buckets: int) -> DataFrame:
    """``chunk, bucket, counted, trained, words``: counts for each chunk's keys, over the counted and over all training documents.

    ``words`` adds up to the number of distinct words in the training documents.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, part, hashes, tokens = (batch.column(c)[row].as_py() for c in ("chunk", "part", "hashes", "tokens"))
                hashes, tokens = _unpacked(hashes, "u8"), _unpacked(tokens, "i4")
                keys, pair_of, pairs = _pairs(hashes, tokens)
                counts = np.concatenate([np.bincount(tokens, minlength=len(hashes)), np.bincount(pair_of)]).astype("i4")
                order, starts = _dealt(keys, buckets)
                keys, counts = keys[order], counts[order]
                spans = [(b, slice(*starts[b : b + 2])) for b in range(buckets) if starts[b] < starts[b + 1]]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([b for b, _ in spans], pa.int32()), "chunk": pa.array([chunk] * len(spans), pa.int64()),
                    "part": pa.array([part] * len(spans), pa.int32()), "keys": pa.array([keys[s].tobytes() for _, s in spans], pa.binary()),
                    "counts": pa.array([_packed(counts[s]) for _, s in spans], pa.binary()),
                })

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [np.frombuffer(row["keys"], dtype="u8") for row in rows]
        key_of, distinct = pd.factorize(np.concatenate(keys))
        counts = np.concatenate([_unpacked(row["counts"], "i4") for row in rows])
        part = np.repeat([row["part"] for row in rows], [len(k) for k in keys])
        counted, trained = (
            np.bincount(key_of, np.where(part <= last, counts, 0), len(distinct)).astype("i8") for last in (COUNTED, WEIGHTS)
        )
        words = int(((distinct & np.uint64(1)).astype(bool) & (trained > 0)).sum())
        ends = np.cumsum([len(k) for k in keys])
        spans = [key_of[end - len(k) : end] for end, k in zip(ends, keys)]
        return pa.table({
            "chunk": pa.array([row["chunk"] for row in rows], pa.int64()), "bucket": pa.array([row["bucket"] for row in rows], pa.int32()),
            "counted": pa.array([_packed(counted[s]) for s in spans], pa.binary()),
            "trained": pa.array([_packed(trained[s]) for s in spans], pa.binary()),
            "words": pa.array([words] + [0] * (len(rows) - 1), pa.int64()),
        })

    asked = chunks.select("chunk", "part", "hashes", "tokens").mapInArrow(
        ask, "bucket int, chunk long, part int, keys binary, counts binary"
    )
    replies = asked.groupBy("bucket").applyInArrow(answer, "chunk long, bucket int, counted binary, trained binary, words long")
    return stored(replies, "language_model_counts")


class _Chunk:
    """A chunk with its answers: tokens, and the counts of words and pairs."""

    def __init__(self, batch: pa.RecordBatch, row: int, counts: str, buckets: int):
        get = lambda name: batch.column(name)[row].as_py()
        hashes, self.tokens = _unpacked(get("hashes"), "u8"), _unpacked(get("tokens"), "i4")
        keys, self.pair_of, (self.before, self.word) = _pairs(hashes, self.tokens)
        replies = get("answers")
        order, _ = _dealt(keys, buckets)
        found = np.empty(len(keys), dtype="i8")
        found[order] = np.concatenate([_unpacked(reply[counts], "i8") for reply in replies])
        self.words, self.pairs = found[: len(hashes)], found[len(hashes) :]

    def estimates(self, n_tokens: int, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair: the bucket of the word before, and both estimates in equal shares of a word."""
        context = self.words[self.before]
        after = self.pairs / np.maximum(context, 1) * (n_words + 1)
        alone = self.words[self.word] / max(n_tokens, 1) * (n_words + 1)
        return np.frexp(context.astype("f8"))[1], after, alone


def learned_weights(context: np.ndarray, after: np.ndarray, alone: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Mixture weights of the three estimates for each bucket of the word before, by expectation-maximisation.

    ``after`` and ``alone`` are the first two estimates as multiples of the third, ``n`` how often they
    were met. Buckets that were met little lean on the weights over all buckets.
    """
    shares = np.stack([after, alone, np.ones(len(n))], axis=1)
    overall = np.full(3, 1 / 3)
    for _ in range(ROUNDS if len(n) else 0):
        parts = shares * overall
        overall = (parts / parts.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
    overall = 0.999 * overall + 0.001 / 3
    weights = np.tile(overall, (CONTEXTS, 1))
    for _ in range(ROUNDS if len(n) else 0):
        parts = shares * weights[context]
        parts *= (n / parts.sum(axis=1))[:, None]
        summed = np.stack([np.bincount(context, p, CONTEXTS) for p in parts.T], axis=1) + 10 * overall
        weights = summed / summed.sum(axis=1, keepdims=True)
    return weights


def _weights(answered: DataFrame, buckets: int, n_tokens: int, n_words: int) -> np.ndarray:
    """The weights learned from the documents set aside for them.

    What reaches the driver is a table of buckets and rounded ratios, so it stays small however many
    documents there are.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row, "counted", buckets)
                context, *ratios = chunk.estimates(n_tokens, n_words)
                steps = [np.where(r > 0, np.round(np.log2(np.maximum(r, 1e-30)) * RATIO_STEPS), -999).astype("i4") for r in ratios]
                met = pd.DataFrame({"context": context, "after": steps[0], "alone": steps[1], "n": np.bincount(chunk.pair_of)})
                yield pa.RecordBatch.from_pandas(met.groupby(["context", "after", "alone"], as_index=False).sum(), preserve_index=False)

    cells = answered.where(F.col("part") == WEIGHTS).mapInArrow(meet, "context int, after int, alone int, n long")
    table = cells.groupBy("context", "after", "alone").agg(F.sum("n").alias("n")).toPandas()
    ratios = [np.where(table[c] > -999, 2.0 ** (table[c].astype("f8") / RATIO_STEPS), 0.0) for c in ("after", "alone")]
    return learned_weights(table["context"].to_numpy("i8"), *ratios, table["n"].to_numpy("f8"))


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each row of ``docs`` (``doc_id, text``).

    The model learns from the rows where ``held_out`` is false or null. Words are runs without ASCII white
    space, with A-Z lower-cased, and each text ends with one more token; a null text is an empty one.
    ``n_known`` counts the tokens that the training rows hold, ``train_tokens`` is the number of tokens there.
    ``score`` is the log10 probability of the text, ``base_score`` the one from smoothed word counts alone.
    Repeated rows stay, an empty table gives no rows, and other columns are not read.
    """
    part = F.when(held_out, HELD_OUT).when(F.pmod(F.xxhash64("doc_id"), F.lit(WEIGHTS_SHARE)) == 0, WEIGHTS).otherwise(COUNTED)
    chunks = _chunks(docs.select("doc_id", "text", part.alias("part")))
    totals = {r.part: r.tokens for r in chunks.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).collect()}
    counted, trained = (sum(n for p, n in totals.items() if p <= last) for last in (COUNTED, WEIGHTS))
    buckets = max(1, -(-sum(totals.values()) // BUCKET_TOKENS))
    answers = _answers(chunks, buckets)
    n_words = answers.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    by_chunk = answers.groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "counted", "trained"))).alias("answers")
    )
    answered = chunks.join(by_chunk, "chunk")
    weights = _weights(answered, buckets, counted, n_words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row, "trained", buckets)
                context, after, alone = chunk.estimates(trained, n_words)
                # Estimates from nothing leave their weight to the others.
                of_after, of_alone, of_all = weights.T[:, context]
                of_after[context == 0] = 0
                of_alone *= trained > 0
                mixed = (of_after * after + of_alone * alone + of_all) / (of_after + of_alone + of_all)
                pair_logs = np.log10(mixed / (n_words + 1))
                word_logs = np.log10((chunk.words + 1) / (trained + n_words + 1))
                lengths = _unpacked(batch.column("lengths")[row].as_py(), "i8")
                starts = np.cumsum(lengths) - lengths
                ids = batch.column("doc_ids")[row].values
                part = batch.column("part")[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, pa.array(np.full(len(ids), part == HELD_OUT)), pa.array(lengths),
                        pa.array(np.add.reduceat((chunk.words > 0)[chunk.tokens].astype("i8"), starts)),
                        pa.array(np.full(len(ids), trained, dtype="i8")),
                        pa.array(np.add.reduceat(word_logs[chunk.tokens], starts)), pa.array(np.add.reduceat(pair_logs[chunk.pair_of], starts)),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return answered.mapInArrow(score, schema)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents, to find texts that read unlike the rest; one in seven takes no part in learning."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return text_scores(read_source(spark, source_dir, "documents"), fold == 2)
