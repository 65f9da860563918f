"""Token ids of a text collection in a binary format with random access.

Ids are stored as directly addressable codes: the lowest eight bits of every id form the first
level, the next eight bits of the ids that have any form the second level, and so on. A bitmap per
level marks the ids that go on, and a rank directory holds the number of marks before each block of
512 ids, so the bytes of any id are found by counting marks inside one block, without decoding what
lies before it.

One row of a written table is a segment: whole documents in order, about ``SEGMENT_IDS`` ids.
Columns: ``part, segment`` (their order is the order of the documents), ``n_ids``, ``doc_ids``,
``doc_ends`` (end of each document within the segment) and ``codes``. The bytes of ``codes`` are
little-endian: number of ids and of levels (two uint64), then for each level the number of its
entries (uint64), the entries (uint8), the bitmap (least significant bit first) and the directory
(uint32). Parquet carries the segments, so Spark's writers commit them whole on any store, also when
tasks are repeated.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_source, stored

SEGMENT_IDS = 1_000_000
RANK_BLOCK = 512

SEGMENT_SCHEMA = "part int, segment int, n_ids long, doc_ids array<long>, doc_ends array<long>, codes binary"

# Distinct words a worker keeps, and the length beyond which a word is encoded each time.
CACHE_WORDS = 1_000_000
LONGEST_KEPT = 64

# The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Unicode white space. Pre-tokens never span the ends of these units: a run of white space without
# its last character, a word with the space before it, or a single white space before a word.
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE = "".join(map(chr, _SPACES))
_UNITS = re.compile(f"[{_SPACE}]+(?![^{_SPACE}])| ?[^{_SPACE}]+|[{_SPACE}]")


def pack(ids: np.ndarray) -> bytes:
    """``ids`` (non-negative integers) as directly addressable codes."""
    rest, levels = np.asarray(ids, dtype=np.uint64), []
    while len(rest) or not levels:
        more = rest >= 256
        marks = np.zeros(-(-len(rest) // RANK_BLOCK) * RANK_BLOCK, dtype=np.uint8)
        marks[: len(rest)] = more
        before = np.concatenate([[0], np.cumsum(marks.reshape(-1, RANK_BLOCK).sum(axis=1, dtype=np.uint32))])
        levels.append(
            np.array([len(rest)], "<u8").tobytes()
            + (rest & 255).astype("u1").tobytes()
            + np.packbits(marks, bitorder="little").tobytes()
            + before.astype("<u4").tobytes()
        )
        rest = rest[more] >> 8
    return np.array([len(ids), len(levels)], "<u8").tobytes() + b"".join(levels)


class Codes:
    """Reads packed ids: all of them, or any chosen ones."""

    def __init__(self, data: bytes):
        self.n, levels = (int(x) for x in np.frombuffer(data, "<u8", 2))
        self._levels, at = [], 16
        for _ in range(levels):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            blocks = -(-n // RANK_BLOCK)
            entries = np.frombuffer(data, "u1", n, at + 8)
            marks = np.frombuffer(data, "u1", blocks * RANK_BLOCK // 8, at + 8 + n)
            before = np.frombuffer(data, "<u4", blocks + 1, at + 8 + n + len(marks))
            self._levels.append((entries, marks, before))
            at += 8 + n + len(marks) + 4 * (blocks + 1)

    def all(self) -> np.ndarray:
        """Every id, in order."""
        ids = np.zeros(self.n, dtype=np.uint32)
        places = np.arange(self.n)
        for k, (entries, marks, _) in enumerate(self._levels):
            ids[places] |= entries.astype(np.uint32) << np.uint32(8 * k)
            places = places[np.unpackbits(marks, count=len(entries), bitorder="little").view(bool)]
        return ids

    def at(self, place: int) -> int:
        """The id at ``place``; reads one byte and one rank block per level."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        value = 0
        for k, (entries, marks, before) in enumerate(self._levels):
            value |= int(entries[place]) << (8 * k)
            if not marks[place >> 3] >> (place & 7) & 1:
                break
            block = place // RANK_BLOCK
            bits = np.unpackbits(marks[block * RANK_BLOCK // 8 : place // 8 + 1], bitorder="little")
            place = int(before[block]) + int(bits[: place - block * RANK_BLOCK].sum())
        return value


class WordIds(dict):
    """Encodes texts as the tokenizers library does, from the ids of words met before.

    Keys are words without the space before them, or with a line break before them. Values are ids
    as little-endian uint32 bytes.
    """

    def __init__(self, tokenizer: bytes):
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        self._tokenize = self._tokenizer.model.tokenize
        self._pieces = regex.compile(PRE_TOKENS).findall
        # Texts with special tokens go to the library whole, and so do these control characters,
        # which are white space to Python only.
        self._whole = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()] + list("\x1c\x1d\x1e\x1f")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self._letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._tokenize(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if stem.isalpha():
            # Letters and the punctuation after them are pieces of their own.
            ids = self._piece(" " + word) if stem == word else self[stem] + self._piece(word[len(stem) :])
        else:
            ids = b"".join(map(self._piece, self._pieces(word if word[:1] == "\n" else " " + word)))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as the library gives them without special tokens around."""
        if any(map(text.__contains__, self._whole)):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if text and " ".join(text.split()) == text.replace("\n", " "):
            # Single spaces and line breaks between words; the first break only stands for the start.
            words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
            return b"".join(map(self.__getitem__, words))[4:]
        return b"".join(
            self[unit[1:]] if unit[0] == " " and len(unit) > 1 and unit[1] not in _SPACE
            else b"".join(map(self._piece, self._pieces(unit)))
            for unit in _UNITS.findall(text)
        )


_workers: dict[int, WordIds] = {}


def write_token_codes(docs: DataFrame, tokenizer: bytes, end_id: int = 2) -> DataFrame:
    """Encodes ``docs`` (``doc_id, text``) in ascending ``doc_id`` order and returns the written table.

    ``tokenizer`` is the content of a byte-level BPE file of the tokenizers library. Every document
    ends with ``end_id``. A null text is encoded as an empty one, null ids come first, and rows with
    equal ids are all kept, ordered by a hash of their text. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key, end = zlib.crc32(tokenizer), np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if key not in _workers:
            _workers[key] = WordIds(shared.value)
        words, part, segment = _workers[key], TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        ends: list[int] = []

        def close() -> pd.DataFrame:
            codes = pack(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({
                "part": [part], "segment": [segment], "n_ids": [ends[-1]],
                "doc_ids": [doc_ids], "doc_ends": [ends], "codes": [codes],
            })

        for batch in batches:
            for missing, doc_id, text in zip(batch["doc_id"].isna(), batch["doc_id"], batch["text"]):
                ids.append(words.encode(text) + end)
                doc_ids.append(None if missing else int(doc_id))
                ends.append((ends[-1] if ends else 0) + len(ids[-1]) // 4)
                if ends[-1] >= SEGMENT_IDS:
                    yield close()
                    segment, ids, doc_ids, ends = segment + 1, [], [], []
        if ends:
            yield close()

    order = ["doc_id", "tie"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    segments = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(encode, SEGMENT_SCHEMA)
    # Compressed pages would have to be decoded before any id in them.
    return stored(segments, "token_codes", "uncompressed")


def segment_starts(table: DataFrame) -> DataFrame:
    """``part, segment, start``: the number of ids in all segments before each segment.

    Sums run within each part, and over one row per part.
    """
    sizes = table.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    return sizes.join(parts.select("part", before.alias("before")), "part").select(
        "part", "segment", (F.col("before") + inside).alias("start")
    )


def read_documents(table: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in a written table, from its codes."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = Codes(row.codes).all().astype("<u4")
                ends = np.asarray(row.doc_ends, dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "part": row.part, "segment": row.segment,
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], dtype="Int64"),
                    "place": starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
                })

    schema = "part int, segment int, doc_id long, place long, n_tokens long, ids_crc32 long"
    found = table.select("part", "segment", "doc_ids", "doc_ends", "codes").mapInPandas(read, schema)
    return found.join(segment_starts(table), ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def ids_at(table: DataFrame, places: list[int]) -> dict[int, int]:
    """The ids at the given places of the whole collection, by random access into their segments."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes = Codes(row.codes)
                wanted = [p for p in places if row.start <= p < row.start + codes.n]
                yield pd.DataFrame({"place": wanted, "id": [codes.at(p - row.start) for p in wanted]})

    end = F.col("start") + F.col("n_ids")
    held = F.exists(F.array(*map(F.lit, places)), lambda p: (p >= F.col("start")) & (p < end))
    sizes = table.select("part", "segment", "n_ids").join(segment_starts(table), ["part", "segment"]).where(held)
    chosen = table.select("part", "segment", "codes").join(sizes, ["part", "segment"]).select("start", "codes")
    return {row.place: row.id for row in chosen.mapInPandas(pick, "place long, id long").collect()}


def document_token_codes(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of all documents for training and reads back where each document lies."""
    return corpus_token_codes(read_source(spark, source_dir, "documents"), tokenizer_dir)


def corpus_token_codes(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The same for any table with ``doc_id`` and ``text``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as file:
        tokenizer = file.read()
    return read_documents(write_token_codes(docs, tokenizer))
