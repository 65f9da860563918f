"""Search for benchmark passages in documents, allowing for small edits.

A passage of m characters that occurs in a text with at most k edits shares at least m - q + 1 - k*q of
its substrings of q characters (q-grams) with that place, and their distances between text and passage
(diagonals) differ by k at most. So shared q-grams are counted in bands of diagonals, which overlap so
that each such place lies whole in one of them. Bands that reach the bound are verified by an alignment
that only looks at the diagonals around them.

Ordinary texts share many q-grams with any passage. So those of a passage that don't overlap are looked up first: an
edit changes one of them at most. Only passages that keep enough of them in a band have all their q-grams counted.

A text can also quote a part of a long passage. So such passages are searched as overlapping pieces too, each
with edits of its own.

The passages are broadcast in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_source

Q = 7

# Edits allowed per character of a passage, enough for another word in a sentence. The bound on shared q-grams needs
# less than 1 / Q.
EDIT_RATE = 0.12

# Passages under this many characters are too common in ordinary texts.
LEAST_CHARS = 12

# Characters of a piece of a longer passage; each starts in the middle of the one before.
PIECE = 80

# Characters of passages in one broadcast.
BLOCK_CHARS = 2_000_000

# Candidates that are aligned at once.
ALIGNED = 4_096

_BASE = np.uint64(0x9E3779B97F4A7C15)


def letters_of(text: str | None) -> np.ndarray:
    """Code points of ``text``; A-Z in lower case and ASCII white space as spaces, so places stay the same."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    codes = codes + (((codes >= 65) & (codes <= 90)) * np.uint32(32))
    return np.where((codes >= 9) & (codes <= 13), np.uint32(32), codes)


def grams_of(codes: np.ndarray) -> np.ndarray:
    """A hash of each of the q-grams of ``codes``: joined from hashes of two and four characters."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        two = codes[:-1] * _BASE + codes[1:]
        four = (two[:-2] * _BASE) ^ (two[2:] >> np.uint64(7)) ^ two[2:]
        return ((four[:-3] * _BASE) ^ (four[3:] >> np.uint64(11)) ^ four[3:]) * _BASE


def occur_within(passages: list[np.ndarray], windows: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Whether each passage can occur in its window with at most ``most`` edits.

    Myers' bit-parallel algorithm for many passages at once: a column of an alignment's table is two rows of
    bits, the places where the cost rises and where it falls. Letters are compared by their last eight bits, so
    a yes may be wrong, but a no is right.
    """
    result = np.zeros(len(passages), bool)
    words = np.array([-(-len(p) // 64) for p in passages])
    for n in np.unique(words):
        chosen = np.flatnonzero(words == n)
        sizes = np.array([len(passages[k]) for k in chosen])
        # Places after the end of a window match nothing, and what follows a passage in its words has no effect on it.
        letters = np.zeros((len(chosen), n * 64), np.uint8)
        texts = np.zeros((max(len(windows[k]) for k in chosen), len(chosen)), np.uint8)
        inside = np.zeros(texts.shape, bool)
        for row, k in enumerate(chosen):
            letters[row, : sizes[row]] = passages[k]
            texts[: len(windows[k]), row] = windows[k]
            inside[: len(windows[k]), row] = True
        rises = [np.full(len(chosen), ~np.uint64(0)) for _ in range(n)]
        falls = [np.zeros(len(chosen), np.uint64) for _ in range(n)]
        end_word, end_bit = (sizes - 1) // 64, ((sizes - 1) % 64).astype(np.uint64)
        cost = least = sizes
        one, top = np.uint64(1), np.uint64(63)
        for text, known in zip(texts, inside):
            equal = np.packbits((letters == text[:, None]) & known[:, None], axis=1, bitorder="little").view("<u8")
            carry = up_in = down_in = np.uint64(0)
            for w in range(n):
                same, rise, fall = equal[:, w], rises[w], falls[w]
                summed = (same & rise) + rise
                total = summed + carry
                carry = ((summed < rise) | (total < summed)).astype(np.uint64)
                level = (total ^ rise) | same
                up, down = fall | ~(level | rise), rise & level
                ends = end_word == w
                cost = cost + ends * ((up >> end_bit & one).astype(int) - (down >> end_bit & one).astype(int))
                up, up_in = up << one | up_in, up >> top
                down, down_in = down << one | down_in, down >> top
                same = same | fall
                rises[w], falls[w] = down | ~(same | up), up & same
            least = np.minimum(least, cost)
        result[chosen] = least <= most[chosen]
    return result


def edits_within(passage: np.ndarray, window: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """The place ``(edits, start, end)`` in ``window`` closest to ``passage``, or None beyond ``most`` edits.

    ``window`` is as wide as the band of diagonals allows, so the table has no cells outside the band.
    """
    same = window.tobytes().find(passage.tobytes())
    if same >= 0 and same % window.itemsize == 0:
        return 0, same // window.itemsize, same // window.itemsize + len(passage)
    n = len(window)
    places = np.arange(n + 1)
    cost, start = np.zeros(n + 1, np.int64), places.copy()
    for k, letter in enumerate(passage, 1):
        change, drop = cost[:-1] + (window != letter), cost[1:] + 1
        least = np.concatenate([[k], np.minimum(change, drop)])
        origin = np.concatenate([[0], np.where(change <= drop, start[:-1], start[1:])])
        # Extra characters in the text: the best cell to the left, plus one for each step.
        reach = (least - places) * (n + 1) - places
        best = np.maximum.accumulate(np.where(reach == np.minimum.accumulate(reach), places, 0))
        cost, start = least[best] + places - best, origin[best]
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return (int(cost[end]), int(start[end]), end) if cost[end] <= most else None


class Grams:
    """Q-grams of passages with their owners and places, sorted so that those of a text are found among them."""

    def __init__(self, grams: np.ndarray, owners: np.ndarray, places: np.ndarray):
        order = np.argsort(grams, kind="stable")
        every, self.owners, self.places = grams[order], owners[order], places[order]
        self.first = np.flatnonzero(np.diff(every, prepend=~every[:1]))
        self.count = np.diff(self.first, append=len(every))
        self.grams = every[self.first]
        # A place in the table for each q-gram, and at least seven free ones.
        bits = max(16, len(self.grams).bit_length() + 3)
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[self.grams >> self.shift] = True

    def shared(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, place in the passage and place in the text of each q-gram that ``text`` holds too."""
        at = np.flatnonzero(self.table[text >> self.shift])
        known = np.minimum(np.searchsorted(self.grams, text[at]), len(self.grams) - 1)
        held = self.grams[known] == text[at]
        at, low, counts = at[held], self.first[known[held]], self.count[known[held]]
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return self.owners[entry], self.places[entry], np.repeat(at, counts)


class PassageIndex:
    """The q-grams of a block of passages and of their pieces."""

    def __init__(self, passages: list[tuple[int, str]], edit_rate: float = EDIT_RATE):
        if edit_rate >= 1 / Q:
            raise ValueError(f"the edit rate must be below 1 / {Q}")
        kept = [(item, letters_of(text.strip())) for item, text in passages]
        kept = [(item, codes) for item, codes in kept if len(codes) >= LEAST_CHARS]
        self.items = [item for item, _ in kept]
        self.codes = [codes for _, codes in kept]
        self.passage = list(range(len(kept)))
        for k, (_, codes) in enumerate(kept):
            last = len(codes) - PIECE
            for start in [*range(0, last, PIECE // 2), last] if last > 0 else []:
                self.codes.append(codes[start : start + PIECE])
                self.passage.append(k)
        sizes = np.array([len(codes) for codes in self.codes], np.int64)
        # At least one q-gram has to be left of a short passage.
        self.edits = np.minimum(np.floor(sizes * edit_rate), (sizes - Q) // Q).astype(np.int64)
        self.needed = sizes - Q + 1 - Q * self.edits
        grams = [grams_of(codes) for codes in self.codes]
        counts = np.array([len(g) for g in grams], np.int64)
        self.ends = np.cumsum(counts)
        self.grams = np.concatenate(grams or [np.empty(0, np.uint64)])
        self.owners = np.repeat(np.arange(len(grams)), counts)
        self.places = np.arange(len(self.grams)) - np.repeat(self.ends - counts, counts)
        # Q-grams at every Q-th place don't overlap. Of the first places that leave room for as many, the one with the rarest.
        _, same, common = np.unique(self.grams, return_inverse=True, return_counts=True)
        start = self.places % Q
        meets = np.bincount(self.owners * Q + start, common[same], len(grams) * Q).reshape(-1, Q)
        rarest = np.where(np.arange(Q) > sizes[:, None] % Q, np.inf, meets).argmin(axis=1)
        apart = start == rarest[self.owners]
        self.apart = Grams(self.grams[apart], self.owners[apart], self.places[apart])
        self.needed_apart = sizes // Q - self.edits

    def _bands(self, owner: np.ndarray, place: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Passage and band of diagonals of shared q-grams, as one number each; first their upper bands, then the lower."""
        width = self.edits[owner] + 1
        band = (at - place + (1 << 20)) // width
        # A diagonal lies in two bands of twice the width that edits can shift it by.
        upper = owner * (1 << 42) + band
        return np.concatenate([upper, upper - 1])

    def _likely(self, grams: np.ndarray) -> np.ndarray:
        """Passages that keep enough of their q-grams that don't overlap in a band; any that occurs is among them."""
        keys, shared = np.unique(self._bands(*self.apart.shared(grams)), return_counts=True)
        owners = keys >> 42
        return np.unique(owners[shared >= self.needed_apart[owners]])

    def _candidates(self, codes: np.ndarray) -> np.ndarray:
        """Passages and bands of diagonals, as one number each, that share enough q-grams with a text."""
        grams = grams_of(codes)
        likely = self._likely(grams)
        if not len(likely):
            return np.empty(0, np.int64)
        parts = [slice(self.ends[k - 1] if k else 0, self.ends[k]) for k in likely]
        every = Grams(*[np.concatenate([column[part] for part in parts]) for column in (self.grams, self.owners, self.places)])
        owner, place, at = every.shared(grams)
        in_band = self._bands(owner, place, at)
        keys, shared = np.unique(in_band, return_counts=True)
        keys = keys[shared >= self.needed[keys >> 42]]
        # Common q-grams meet many times in a band, but each place of text and passage counts once.
        for place in (place, at):
            if not len(keys):
                break
            of_key = np.searchsorted(keys, in_band)
            held = keys[np.minimum(of_key, len(keys) - 1)] == in_band
            pairs = np.unique(of_key[held] << 32 | np.concatenate([place, place])[held])
            keys = keys[np.bincount(pairs >> 32, minlength=len(keys)) >= self.needed[keys >> 42]]
        return keys

    def _place(self, key: int) -> tuple[int, int, int]:
        """A candidate's passage, and the start and end of its window."""
        k, band = int(key >> 42), int(key & ((1 << 42) - 1))
        most = int(self.edits[k])
        start = band * (most + 1) - (1 << 20) - most
        return k, max(0, start), start + 4 * most + 2 + len(self.codes[k])

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of the best place of each passage that occurs in ``text``.

        If only pieces of a passage occur, it is the place of the closest one.
        """
        return next(self.search_all([text]))

    def search_all(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, int, int, int]]]:
        """What ``search`` finds in each text; the candidates of many texts are aligned at once."""
        held: list[tuple[np.ndarray | None, np.ndarray]] = []
        waiting = 0
        for text in texts:
            codes = letters_of(text)
            keys = self._candidates(codes)
            held.append((codes if len(keys) else None, keys))
            waiting += len(keys)
            if waiting >= ALIGNED:
                yield from self._aligned(held)
                held, waiting = [], 0
        yield from self._aligned(held)

    def _aligned(self, held: list[tuple[np.ndarray | None, np.ndarray]]) -> Iterator[list[tuple[int, int, int, int]]]:
        asked = [(codes, *self._place(key)) for codes, keys in held for key in keys]
        close = np.empty(0, bool)
        for start in range(0, len(asked), ALIGNED):
            part = asked[start : start + ALIGNED]
            windows = [codes[low:high].astype(np.uint8) for codes, _, low, high in part]
            passages = [self.codes[k].astype(np.uint8) for _, k, _, _ in part]
            close = np.concatenate([close, occur_within(passages, windows, self.edits[[k for _, k, _, _ in part]])])
        first = 0
        for codes, keys in held:
            places = [asked[first + n][1:] for n in np.flatnonzero(close[first : first + len(keys)])]
            first += len(keys)
            yield self._best(codes, places)

    def _best(self, codes: np.ndarray, places: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
        found: dict[int, tuple[int, int, int]] = {}
        in_part: set[int] = set()
        for k, low, high in places:
            whole = self.passage[k]
            # Places are in the order of passages, so all whole ones come before the pieces.
            if whole in found and (not found[whole][0] or (k != whole and whole not in in_part)):
                continue
            best = edits_within(self.codes[k], codes[low:high], int(self.edits[k]))
            if best and (whole not in found or best[0] < found[whole][0]):
                found[whole] = (best[0], low + best[1], low + best[2])
                if k != whole:
                    in_part.add(whole)
        return [(self.items[k], start, end, edits) for k, (edits, start, end) in sorted(found.items())]


def passage_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The rows of ``benchmark`` (``item_id, text``) in blocks of about ``block_chars`` characters."""
    texts = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for k in range(blocks):
        yield [tuple(row) for row in texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]


def found_passages(docs: DataFrame, passages: list[tuple[int, str]], edit_rate: float = EDIT_RATE) -> Column:
    """A column with the places of ``passages`` in ``text``: an array of ``item_id, start, end, edits``."""
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    @F.pandas_udf("array<struct<item_id: long, start: int, end: int, edits: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(shared.value, edit_rate)
        names = ("item_id", "start", "end", "edits")
        for batch in batches:
            yield pd.Series([[dict(zip(names, hit)) for hit in hits] for hits in index.search_all(batch)], dtype=object)

    return search.asNondeterministic()("text")


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for each passage of ``benchmark`` that a row of ``docs`` holds.

    ``start`` and ``end`` are characters of the text; of several places in a text the closest counts. If a text
    holds only a part of a passage, they and ``edits`` are those of its closest piece of ``PIECE`` characters.
    Letter case and the kind of white space don't matter. Passages under ``LEAST_CHARS`` match nothing,
    as ordinary texts hold them too, and so do null texts. Repeated rows each have their matches; other
    columns are not read.
    """
    result = None
    for block in passage_blocks(benchmark):
        hits = docs.select("doc_id", F.explode(found_passages(docs, block, edit_rate)).alias("hit")).select("doc_id", "hit.*")
        result = hits if result is None else result.unionAll(hits)
    if result is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, end int, edits int")
    return result


def without_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, with their columns unchanged."""
    for block in passage_blocks(benchmark):
        marked = docs.withColumn("_passages", found_passages(docs, block, edit_rate))
        docs = marked.where(F.size("_passages") == 0).drop("_passages")
    return docs


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in all documents, which would spoil an evaluation if trained on."""
    return contaminated(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
