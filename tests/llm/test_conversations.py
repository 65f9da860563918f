"""Repair of conversations against a plain search over all edits. All chat turns here are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from regionpanel.llm import conversations as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
WHOLE = re.compile("(s?(ua)+)?")
BEGUN = re.compile("(s?(ua)*u?)?")


def plain_edits(kinds):
    """Cost and letters of the cheapest edits, trying edits in order of cost and letters."""
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, roles = heapq.heappop(ways)
        if (at, roles[-1:]) in seen:
            continue
        if at == len(kinds) and WHOLE.fullmatch(roles):
            return cost, letters
        seen.add((at, roles[-1:]))
        more = [(cost + 3, letters + "I", at, roles + r) for r in "ua"]
        if at < len(kinds):
            more.append((cost + 4, letters + "D", at + 1, roles))
            if kinds[at]:
                extra = 3 * (kinds[at] % 2 == 0)
                more += [(cost + 3 + extra, letters + "R", at + 1, roles + r) for r in "ua"]
                more.append((cost + extra, letters + "K", at + 1, roles + "suax"[(kinds[at] - 1) // 2]))
        for way in more:
            if BEGUN.fullmatch(way[3]):
                heapq.heappush(ways, way)


def plain_report(rows):
    result = {}
    for conv in {r[0] for r in rows if r[0] is not None}:
        held = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv]
        held.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
        turns = {t for t, _, _ in held if t is not None}
        faults, kinds, seen = [], [], set()
        for _, role, text in held:
            ended = text.rstrip(" \t\n\x0b\f\r")[-1:]
            fault = "blank" if not ended else "duplicate" if (role, text) in seen else "" if ended in ".!?" else "truncated"
            seen.add((role, text))
            faults.append(fault)
            kinds.append(0 if fault in ("blank", "duplicate") else 1 + 2 * "sua".find(role[:1]) + (fault == "truncated") if role[:1] in set("sua") else 7 + (fault == "truncated"))
        cost, letters = plain_edits(kinds)
        messages, k, last = [], 0, ""
        for letter in letters:
            following = "assistant" if last == "u" else "user"
            if letter == "I":
                messages.append((following, ""))
            else:
                _, role, text = held[k]
                k += 1
                if letter == "D":
                    continue
                messages.append((following if letter == "R" else role, text))
            last = messages[-1][0][0]
        initials = [role[:1] for _, role, _ in held]
        result[conv] = {
            "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": letters, "messages": messages,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in messages).encode()).hexdigest(),
        }
    return result


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(4)
    texts = ["Fine.", "So what?", "no end", "", " \n", "Héé!  ", "a\nb.", None, "x.y"]
    found = []
    for conv in range(60):
        for turn in range(dice.choice([1, 2, 3, 5, 9, 40])):
            role = dice.choice(["user", "assistant"]) if dice.random() < 0.2 else ("user", "assistant")[turn % 2]
            role = dice.choice(["system", "tool", None]) if dice.random() < 0.1 else role
            text = dice.choice(texts) if dice.random() < 0.4 else f"Turn {turn}, {dice.random()}."
            number = None if dice.random() < 0.05 else turn + (turn > 4)
            found += [(conv, number, role, text, "x")] * dice.choice([1] * 12 + [2])
    return found + [(None, 1, "user", "Lost.", "x"), (100, 1, "user", "Long. " * 200_000, "x"), (101, None, None, None, "x")]


def test_report_equals_plain_version(spark, rows):
    extra = spark.createDataFrame([(0,), (500,), (500,), (None,)], "conv_id long")
    report = repair.conversation_report(spark.createDataFrame(rows, SCHEMA), extra.unionAll(spark.range(1, 120).toDF("conv_id")))
    got = {r.conv_id: r.asDict() for r in report.collect()}
    want = plain_report(rows)
    nothing = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
               "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    assert set(got) == set(range(120)) | {500}
    for conv, row in got.items():
        assert row == {"conv_id": conv} | {k: v for k, v in want.get(conv, nothing).items() if k != "messages"}


def test_repaired_messages_equal_plain_version(spark, rows):
    got = {}
    for r in repair.repaired_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "turn").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {conv: found["messages"] for conv, found in plain_report(rows).items() if found["messages"]}


def test_no_messages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.conversation_report(empty).collect() == []
    assert repair.repaired_conversations(empty).collect() == []


def test_blocks_give_the_cheapest_edits():
    dice = random.Random(2)
    for _ in range(1500):
        kinds = bytes(dice.randrange(repair.KINDS) for _ in range(dice.randrange(11)))
        assert repair.cheapest_edits(kinds) == plain_edits(kinds)
