"""Token counts of whole texts, as a sentencepiece model gives them.

A text falls into words at places that no piece of the model can span: single spaces and line
breaks. The number of tokens of a text is then the sum over its words. Most words have been seen
before, so two tiers of lookups answer them: a small broadcast table with the lengths of the most
frequent words of the whole collection, and a bounded cache in each Python worker, which takes in
the words that the model had to encode. No word is shuffled to be counted; the frequency pass sends
only the most frequent words of each task.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_source

# Words in the broadcast table; a few MB at most.
FREQUENT_WORDS = 32_768

# Most frequent words that each task of the frequency pass reports.
TASK_WORDS = 4_096

# Distinct words that a task of the frequency pass or a worker's cache holds before it makes room.
COUNTED_WORDS = 300_000
CACHE_WORDS = 1_000_000

# Longer words (text without spaces) are encoded each time instead of being kept.
LONGEST_KEPT = 64


def words_of(text: str) -> list[str] | None:
    """The words between single spaces; one after a line break keeps the break before it.

    None for a text with runs of spaces or with white space at an end, which can't be cut like this.
    """
    if "  " in text or " \n" in text or "▁" in text or text[:1] in " \n" or text[-1] == " ":
        return None
    return text.replace("\n", " \n").split(" ")


class WordLengths(dict):
    """Number of tokens by word."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None):
        import sentencepiece

        super().__init__(frequent or {})
        self._frequent = frequent or {}
        self._new: list[str] = []
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, word: str) -> int:
        self._new.append(word)
        return 0

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; 0 for a null or empty one."""
        if not text:
            return 0
        words = words_of(text)
        if words is None:
            return len(self._encode(text))
        n = sum(map(self.__getitem__, words))
        if self._new:
            n += sum(self._learn(self._new))
            self._new = []
        return n

    def _learn(self, words: list[str]) -> list[int]:
        """Encodes words that are not known yet, all in one call, and keeps their lengths."""
        # The model puts a space before a text, which is one token before a line break.
        lengths = [len(ids) - (word[:1] == "\n") for word, ids in zip(words, self._encode(words, num_threads=1))]
        if len(self) + len(words) > CACHE_WORDS:
            self.clear()
            self.update(self._frequent)
        self.update((word, n) for word, n in zip(words, lengths) if len(word) <= LONGEST_KEPT)
        return lengths

    def table(self, words: list[str]) -> dict[str, int]:
        return dict(zip(words, self._learn(words))) if words else {}


def check_model(model: bytes) -> None:
    """Fails for a model whose pieces span the places where texts are cut."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(pieces.vocab_size()):
        piece = pieces.id_to_piece(i)
        if re.search("[^▁]▁|.\n|\n.", piece):
            raise ValueError(f"piece {piece!r} spans the end of a word")
    if len(pieces.encode("a\nb")) != 3 or pieces.normalize(" a  b ") != "▁" * 2 + "a" + "▁" * 2 + "b▁":
        raise ValueError("the model changes white space, so texts can't be cut at it")


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of all texts, ``FREQUENT_WORDS`` at most.

    Each task counts the words of all its texts, dropping rare ones when they get too many, and
    passes on its ``TASK_WORDS`` most frequent ones; their sums decide. The order only matters for
    speed: a word that is missing here is encoded by the workers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column("text").to_pylist():
                seen.update(words_of(value) or ())
                if len(seen) > COUNTED_WORDS:
                    seen = Counter(dict(seen.most_common(COUNTED_WORDS // 2)))
        top = heapq.nlargest(TASK_WORDS, ((n, w) for w, n in seen.items() if len(w) <= LONGEST_KEPT))
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([w for _, w in top], pa.string()), "n": pa.array([n for n, _ in top], pa.int64())
        })

    words = docs.select(F.col(text).alias("text")).where("text is not null").mapInArrow(count, "word string, n long")
    top = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    return [row.word for row in top.collect()]


_workers: dict[int, WordLengths] = {}


def token_count(docs: DataFrame, model: bytes, text: str = "text") -> Column:
    """A column with the number of tokens of ``text`` in ``docs`` (null or empty: 0).

    ``model`` is the content of a sentencepiece model file.
    """
    check_model(model)
    table = WordLengths(model).table(frequent_words(docs, text))
    shared = docs.sparkSession.sparkContext.broadcast((model, table))
    key = zlib.crc32(repr(table).encode(), zlib.crc32(model))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _workers:
            _workers.clear()
            _workers[key] = WordLengths(*shared.value)
        lengths = _workers[key]
        for batch in batches:
            yield pd.Series([lengths.count(value) for value in batch], dtype="int64")

    return counted(F.col(text))


def token_counts(docs: DataFrame, model: bytes, max_tokens: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each row of ``docs`` (``doc_id, text``).

    One row per input row, so repeated rows and null ids stay; a null text counts as empty. Other
    columns are not read. ``over_limit`` tells whether a text has more than ``max_tokens`` tokens.
    """
    rows = docs.select("doc_id", "text")
    tokens = token_count(rows, model)
    return rows.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, to size training runs and find texts over the context length."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_counts(read_source(spark, source_dir, "documents"), model)
