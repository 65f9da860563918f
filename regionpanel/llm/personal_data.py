"""Personal data in texts: mail and network addresses, card and phone numbers.

Patterns find the plain forms. Numbers in other forms, such as a phone number without a country code, are
found by a semi-Markov conditional random field. It reads each run of digit groups as a sequence of
segments, where a segment is one group that means nothing or several groups that form a number of some
type. Features describe a segment as a whole: its digits, groups, separators and check digit. Dynamic
programming over segments of bounded length picks boundaries and types together. The weights are trained
on numbers written from labelled templates.

Mail addresses are found in their plain form only, not in forms such as "anna (at) example.org".
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_source

KINDS = ("email", "ip", "card", "phone")

_MAY_HOLD = re.compile(r"[0-9@]")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]++")

# A run of digit groups with separators. No group is a part of a word, so a run ends before one such as "24h".
_RUN = re.compile(r"(?<![\w.@-])[+(]?[0-9]++(?![\w@])(?:[ ().-]{1,3}[0-9]++(?![\w@]))*+")

# The groups in a part of a run, from the first to the last.
_GROUPS = re.compile(r"[+(]?[0-9](?:.*[0-9])?", re.S)

# Groups of digits in one number, at most.
LONGEST = 7

# Types of segments; the first is for a group that means nothing.
TYPES = ("", "ip", "card", "phone")

# How much likelier than nothing a number must be (log).
LEAST_MARGIN = 3.0


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_forms(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all numbers and addresses in their plain forms, in order."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        local = len(text[end:at]) - len(text[end:at].rstrip(_LOCAL))
        if domain and local:
            found.append((at - local, 0, domain.end()))
        end = domain.end() if domain and local else at + 1
        at = text.find("@", end)
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return sorted(found)


def segment_features(groups: list[str], separators: list[str]) -> np.ndarray:
    """What describes a segment: its groups of digits, what stands before the first and between them."""
    digits, between = "".join(groups), set("".join(separators[1:]))
    n, k = len(digits), len(groups)
    sizes = [len(g) for g in groups]
    return np.array([
        1, k == 1, k == 4, k > 1 and between == {"."}, k > 1 and not between - set(" -"), bool(between & set("()")),
        "+" in separators[0], "(" in separators[0], n < 7, 7 <= n < 9, 9 <= n <= 11, n == 12, 13 <= n <= 15, n >= 16, n > 19,
        n >= 12 and luhn(digits), k == 4 and all(s <= 3 and int(g) <= 255 for s, g in zip(sizes, groups)), sizes[-1] == 4,
        k > 1 and sizes[0] == 4, k > 2 and len(set(sizes)) == 1, k > 1 and min(sizes) == 1, k > 1 and sizes[0] == 3,
    ], dtype=float)


def possible_types(groups: list[str]) -> list[bool]:
    """Which of ``TYPES`` a segment can be at all."""
    digits = "".join(groups)
    parts = len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    return [len(groups) == 1, parts, 12 <= len(digits) <= 19 and luhn(digits), 7 <= len(digits) <= 15]


class NumberModel:
    """The random field: weights of a segment's features by type, and of each type after another."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(segment_features(["1"], [""])), len(TYPES)))
        self.after = np.zeros((len(TYPES), len(TYPES)))

    def segments(self, groups: list[str], separators: list[str]) -> dict[tuple[int, int], tuple[np.ndarray, list[bool]]]:
        """The features and possible types of all segments ``(first group, end)``."""
        n = len(groups)
        return {
            (i, j): (segment_features(groups[i:j], separators[i:j]), possible_types(groups[i:j]))
            for i in range(n) for j in range(i + 1, min(n, i + LONGEST) + 1)
        }

    def _scores(self, segments: dict[tuple[int, int], tuple[np.ndarray, list[bool]]]) -> dict[tuple[int, int], np.ndarray]:
        return {place: np.where(possible, row @ self.weights, -np.inf) for place, (row, possible) in segments.items()}

    def best(self, groups: list[str], separators: list[str]) -> list[tuple[int, int, int]]:
        """The likeliest segments ``(first group, end, type)``; a number must beat nothing by a margin."""
        scores, n = self._scores(self.segments(groups, separators)), len(groups)
        top = np.full((n + 1, len(TYPES)), -np.inf)
        top[0, 0] = 0.0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for j in range(1, n + 1):
            for i in range(max(0, j - LONGEST), j):
                ways = top[i][:, None] + self.after + scores[i, j] - LEAST_MARGIN * (np.arange(len(TYPES)) > 0)
                for kind in range(len(TYPES)):
                    before = int(ways[:, kind].argmax())
                    if ways[before, kind] > top[j, kind]:
                        top[j, kind], back[j, kind] = ways[before, kind], (i, before)
        found, j, kind = [], n, int(top[n].argmax())
        while j:
            i, before = back[j, kind]
            found.append((i, j, kind))
            j, kind = i, before
        return found[::-1]

    def train(self, examples: list[tuple[list[str], list[str], list[tuple[int, int, int]]]], rounds: int = 60, rate: float = 2.0) -> None:
        """Gradient ascent on the likelihood of the labelled segments, with a penalty on large weights."""
        made = [(self.segments(g, s), len(g), truth) for g, s, truth in examples]
        for _ in range(rounds):
            step, turn = -0.002 * self.weights, -0.002 * self.after
            for segments, n, truth in made:
                scores, link = {k: np.exp(np.minimum(v, 30)) for k, v in self._scores(segments).items()}, np.exp(self.after)
                ahead, behind = np.zeros((n + 1, len(TYPES))), np.zeros((n + 1, len(TYPES)))
                ahead[0, 0], behind[n] = 1.0, 1.0
                for (i, j) in sorted(scores, key=lambda k: k[1]):
                    ahead[j] += (ahead[i] @ link) * scores[i, j]
                for (i, j) in sorted(scores, key=lambda k: -k[0]):
                    behind[i] += link @ (scores[i, j] * behind[j])
                total, before = ahead[n].sum(), 0
                for (i, j), score in scores.items():
                    pairs = ahead[i][:, None] * link * (score * behind[j]) / total
                    step -= np.outer(segments[i, j][0], pairs.sum(axis=0)) / len(made)
                    turn -= pairs / len(made)
                for i, j, kind in truth:
                    step[:, kind] += segments[i, j][0] / len(made)
                    turn[before, kind] += 1 / len(made)
                    before = kind
            self.weights += rate * step
            self.after += rate * turn


# Labelled templates: "#" stands for a digit. Card numbers get a valid check digit, address parts stay below 256.
TEMPLATES = {
    "phone": ["(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "+# (###) ###-####", "+## ### ### ####", "+# ###-###-####"],
    "card": ["#### #### #### ####", "####-####-####-####", "################", "#### ###### #####", "####.####.####.####"],
    "ip": ["@.@.@.@"],
    "": [
        "#", "##", "###", "####", "#####", "######", "########", "####-##-##", "##-##-####", "##.##.####", "##.##.##", "#.#", "#.##", "#.#.#",
        "####-####", "### ###", "#.###.###", "## ###", "###-#-##-######-#", "#### ####", "####-##", "################", "#### #### #### ####",
        "####-##-## ##", "#### #### ####", "# ### ### ###", "####.####.####.####", "####-####-####-####", "###-#-##-######-#",
        "##########", "############", "#############", "# ## ###", "(####)", "(##)", "#-#", "##-##", "#### ## ## ##", "### ### ###",
    ],
}


def read_run(text: str) -> tuple[list[str], list[str]]:
    """Groups of digits in ``text`` and what stands before each."""
    parts = re.split(r"([0-9]+)", text)
    return parts[1::2], parts[:-1:2]


def trained_model(copies: int = 3, seed: int = 5) -> NumberModel:
    """A model fitted on ``copies`` numbers of each template."""
    dice, examples = random.Random(seed), []
    for kind, templates in TEMPLATES.items():
        for template in templates * copies:
            text = re.sub("@", lambda _: str(dice.randrange(256)), re.sub("#", lambda _: str(dice.randrange(10)), template))
            digits = re.sub("[^0-9]", "", text)
            if len(digits) >= 12 and kind != "ip" and luhn(digits) != (kind == "card"):
                # Another last digit makes the check digit right, or wrong.
                right = next(d for d in "0123456789" if luhn(digits[:-1] + d))
                last = right if kind == "card" else str((int(right) + 1 + dice.randrange(9)) % 10)
                text = text[:-1] + last if text[-1].isdigit() else text
            groups, separators = read_run(text)
            k = TYPES.index(kind)
            truth = [(0, len(groups), k)] if k else [(i, i + 1, 0) for i in range(len(groups))]
            examples.append((groups, separators, truth))
    model = NumberModel()
    model.train(examples)
    return model


def free_parts(start: int, end: int, taken: Iterable[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """What the spans ``taken`` (in order) leave of the characters from ``start`` to ``end``."""
    for a, _, b in taken:
        if a >= end:
            break
        if b > start:
            if a > start:
                yield start, a
            start = b
    if start < end:
        yield start, end


def other_forms(text: str, model: NumberModel, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the numbers that the model finds outside the spans ``taken``, which are in order."""
    found, first = [], 0
    for whole in _RUN.finditer(text):
        if sum(c.isdigit() for c in whole[0]) < 7:
            continue
        while first < len(taken) and taken[first][2] <= whole.start():
            first += 1
        for part in free_parts(whole.start(), whole.end(), islice(taken, first, None)):
            run = _GROUPS.search(text, *part)
            if not run or sum(c.isdigit() for c in run[0]) < 7:
                continue
            places = [(m.start(), m.end()) for m in _DIGITS.finditer(text, run.start(), run.end())]
            groups, separators = read_run(run[0])
            for i, j, kind in model.best(groups, separators):
                if kind:
                    start = places[i][0] - (len(separators[i]) if i == 0 else len(separators[i]) - len(separators[i].rstrip("+(")))
                    found.append((start, KINDS.index(TYPES[kind]), places[j - 1][1]))
    return found


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data_of(text: str | None, model: NumberModel) -> tuple:
    """Number of spans of each kind in plain form, a digest of these spans, and all spans."""
    base = plain_forms(text) if text and _MAY_HOLD.search(text) else []
    spans = sorted(base + other_forms(text, model, base)) if text and _MAY_HOLD.search(text) else []
    counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
    return *counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts and places of personal data in each row of ``docs`` (``doc_id, text``).

    ``spans`` lists ``kind:start:end`` in characters, the end exclusive, in order of their start; spans of
    plain forms can overlap, the model's never do. ``base_sha256`` is a digest of the plain forms' list. A null
    text counts as empty. Repeated rows and rows without an id stay; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained_model())
    names = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names[:4]) + ", base_sha256 string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([personal_data_of(text, shared.value) for text in batch], columns=names)

    return docs.select("doc_id", find.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents, to be masked before training."""
    return personal_data(read_source(spark, source_dir, "documents"))
