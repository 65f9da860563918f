"""Repair of chat conversations whose turns are lost, blank, repeated, cut off or under a wrong role.

A conversation should be an optional system message and then user and assistant in turn, ending with the
assistant. The cheapest edits that get there are found with block tables. What the rest of a
conversation costs depends only on the role before it, so it is a vector of four costs; less its
smallest entry, such a vector takes few values. For each of these vectors and each possible block of
``BLOCK`` messages a table holds the vector before the block and the cost that it adds. A conversation is
read from its end, one lookup for each block; then the blocks are traced from the start, each with the
vectors inside it worked out anew from its end. The trace always takes the edit whose letter comes
first among equally cheap ones.

Messages are sorted by Spark and stream through the tasks. For the search, a message is one byte; texts
are read again when the edits are applied, and never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# Messages in a block, and kinds of messages: one that must go, or one of four roles, whole or truncated.
BLOCK = 4
KINDS = 9

# What came last: nothing, the system, the user or the assistant; and what an added message leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
_LEADS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

SPACE = " \t\n\x0b\f\r"


def _kept(state: int, kind: int) -> int | None:
    """The state after keeping a message of ``kind`` in ``state``, or None if its role can't follow."""
    role = (kind + 1) // 2 if kind else None
    if role == SYSTEM:
        return SYSTEM if state == START else None
    return role if role == FOLLOWING[state] else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 99, 99, 0])


def _before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Costs by state before a message, from those after it."""
    costs = []
    for state in range(4):
        ways = [DELETE_COST + after[state]]
        if kind:
            extra = TRUNCATED_COST * (kind % 2 == 0)
            ways.append(REROLE_COST + extra + after[FOLLOWING[state]])
            if (kept := _kept(state, kind)) is not None:
                ways.append(extra + after[kept])
        costs.append(min(ways))
    return _with_inserts(costs)


def _levelled(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    low = min(costs)
    return tuple(c - low for c in costs), low


@cache
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All vectors, and by vector after a block and number of the block: the vector before it and the added cost."""
    vectors = [END]
    number = {END: 0}
    steps = []
    for vector in vectors:
        row = [_levelled(_before(vector, kind)) for kind in range(KINDS)]
        for before, _ in row:
            if before not in number:
                number[before] = len(vectors)
                vectors.append(before)
        steps.append([(number[before], cost) for before, cost in row])
    one_vector, one_cost = np.moveaxis(np.array(steps), 2, 0)
    vector, cost = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), dtype=int)
    for _ in range(BLOCK):
        added = cost[:, None, :] + np.swapaxes(one_cost[vector], 1, 2)
        vector = np.swapaxes(one_vector[vector], 1, 2).reshape(len(vectors), -1)
        cost = added.reshape(len(vectors), -1)
    return vectors, vector, cost


@lru_cache(maxsize=200_000)
def _traced(after: tuple[int, ...], kinds: bytes, state: int) -> tuple[str, int]:
    """The edits of a few messages and the state after them, given the costs after the last one."""
    costs = [after]
    for kind in reversed(kinds):
        costs.append(_before(costs[-1], kind))
    costs.reverse()
    edits = []
    for here, later, kind in zip(costs, costs[1:], kinds):
        while True:
            left = here[state]
            if left == DELETE_COST + later[state]:
                edits.append(DELETE)
                break
            if left == INSERT_COST + here[FOLLOWING[state]]:
                edits.append(INSERT)
                state = FOLLOWING[state]
                continue
            extra = TRUNCATED_COST * (kind % 2 == 0)
            kept = _kept(state, kind)
            if kept is not None and left == extra + later[kept]:
                edits.append(KEEP)
                state = kept
            else:
                edits.append(REROLE)
                state = FOLLOWING[state]
            break
    return "".join(edits), state


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """The cost of the cheapest edits of a conversation and their letters; of equally cheap ones, the first by letters.

    A kind is 0 for a message that must go; 1, 3, 5 or 7 for one of the system, the user, the assistant or any
    other role; and one more if it is truncated.
    """
    vectors, earlier, added = block_tables()
    head = len(kinds) % BLOCK
    blocks = np.frombuffer(kinds, dtype="u1")[head:].reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK)[::-1]
    at, total = 0, 0
    ends = bytearray()
    for block in blocks[::-1].tolist():
        ends.append(at)
        total += int(added[at, block])
        at = int(earlier[at, block])
    costs = vectors[at]
    for kind in reversed(kinds[:head]):
        costs = _before(costs, kind)
    total += costs[START]
    edits, state = _traced(vectors[at], kinds[:head], START)
    letters = [edits]
    for k, end in enumerate(reversed(ends)):
        edits, state = _traced(vectors[end], kinds[head + k * BLOCK : head + (k + 1) * BLOCK], state)
        letters.append(edits)
    while END[state]:
        letters.append(INSERT)
        state = FOLLOWING[state]
    return total, "".join(letters)


def checked_messages(messages: DataFrame) -> DataFrame:
    """The messages in order, with their ``place`` in the conversation, first fault and kind.

    Messages are ordered by turn, those without one first, and then by role and text. A null role or text
    counts as one space.
    """
    rows = messages.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    turn = F.col("turn").asc_nulls_first()
    order = Window.partitionBy("conv_id").orderBy(turn, "role", "text")
    initial = F.substring("role", 1, 1)
    placed = rows.select(
        "*", F.row_number().over(order).alias("place"),
        F.concat(F.lag(initial).over(order), initial).alias("pair"), F.lag("turn").over(order).alias("turn_before"),
    )
    same = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = (
        F.when(last == "", "blank").when(F.col("same") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    role = F.when(initial == "s", 1).when(initial == "u", 3).when(initial == "a", 5).otherwise(7)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(role + (F.col("fault") == "truncated").cast("int"))
    return (
        placed.withColumn("same", same).withColumn("fault", F.coalesce(fault, F.lit("none")))
        .withColumn("kind", kind.cast("byte")).drop("same")
    )


def _streamed(df: DataFrame) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def _runs(ids: np.ndarray) -> list[tuple[int, int]]:
    """Where each run of equal ids starts and ends."""
    cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
    return list(zip(cuts, cuts[1:]))


def edits(checked: DataFrame) -> DataFrame:
    """``conv_id, cost, audit`` of each conversation in ``checked``: the cheapest edits, a letter for each."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kinds = None, bytearray()

        def found(done: list[tuple[int, bytes]]) -> pa.RecordBatch:
            results = [(conv, *cheapest_edits(held)) for conv, held in done]
            columns = list(zip(*results)) or [(), (), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["conv_id", "cost", "audit"]
            )

        for batch in batches:
            ids, held = batch.column(0).to_numpy(), batch.column(1).to_numpy().tobytes()
            done = []
            for start, end in _runs(ids) if len(ids) else []:
                if ids[start] != current:
                    if kinds:
                        done.append((current, bytes(kinds)))
                    current, kinds = int(ids[start]), bytearray()
                kinds += held[start:end]
            yield found(done)
        if kinds:
            yield found([(current, bytes(kinds))])

    narrow = _streamed(checked.select(F.col("conv_id").cast("long").alias("conv_id"), "kind", "place"))
    return narrow.select("conv_id", "kind").mapInArrow(search, "conv_id long, cost long, audit string")


def _applied(rows: Iterator[tuple]) -> Iterator[tuple[int, str | None, str | None]]:
    """``conv_id, role, text`` of the repaired messages; each conversation ends with a row of nulls.

    ``rows`` are ``conv_id, role, text`` in order, and each conversation starts with its edits as a text
    without a role.
    """
    conv, letters, at, state = None, "", 0, START

    def inserted():
        nonlocal at, state
        while at < len(letters) and letters[at] == INSERT:
            state = FOLLOWING[state]
            at += 1
            yield conv, ROLES[state], ""

    for this, role, text in rows:
        if role is None:
            if conv is not None:
                yield from inserted()
                yield conv, None, None
            conv, letters, at, state = this, text, 0, START
            continue
        yield from inserted()
        edit = letters[at]
        at += 1
        if edit == KEEP:
            state = _LEADS[role[0]]
            yield conv, role, text
        elif edit == REROLE:
            state = FOLLOWING[state]
            yield conv, ROLES[state], text
    if conv is not None:
        yield from inserted()
        yield conv, None, None


def _edited(checked: DataFrame, found: DataFrame, consume, schema: str) -> DataFrame:
    """What ``consume`` makes of the repaired messages of each task, in batches of tuples."""
    names = [field.split()[0] for field in schema.split(", ")]
    start = found.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    messages = checked.select(F.col("conv_id").cast("long").alias("conv_id"), "place", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for group in consume(_applied(rows)):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in group], schema=types)

    types = pa.schema([(n, {"long": pa.int64(), "string": pa.string()}[t]) for n, t in (f.split() for f in schema.split(", "))])
    return _streamed(start.unionByName(messages)).select("conv_id", "role", "text").mapInArrow(run, schema)


def _grouped(rows: Iterator[tuple], size: int = 1_000) -> Iterator[list[tuple]]:
    group = []
    for row in rows:
        group.append(row)
        if len(group) == size:
            yield group
            group = []
    if group:
        yield group


def _numbered(messages: Iterator[tuple]) -> Iterator[list[tuple]]:
    def rows():
        place = 0
        for conv, role, text in messages:
            place = 0 if role is None else place + 1
            if place:
                yield conv, place, role, text

    return _grouped(rows())


def _hashed(messages: Iterator[tuple]) -> Iterator[list[tuple]]:
    def rows():
        digest, first = hashlib.sha256(), True
        for conv, role, text in messages:
            if role is None:
                yield conv, digest.hexdigest()
                digest, first = hashlib.sha256(), True
                continue
            digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
            first = False

    return _grouped(rows())


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, with turns counted from 1.

    ``messages`` has ``conv_id, turn, role, text``; other columns are not read, and rows without a
    ``conv_id`` take no part. Blank messages and repeated ones go. Added messages have an empty text. A
    conversation of which nothing can stay has no rows.
    """
    checked = stored(checked_messages(messages), "checked_messages")
    return _edited(checked, edits(checked), _numbered, "conv_id long, turn long, role string, text string")


def conversation_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a hash of the repaired messages for each conversation.

    ``gaps`` counts turns that are missing between the first and the last one. Each message counts once, as
    ``blank``, as a ``duplicate`` of an earlier role and text, or as ``truncated`` if it doesn't end a sentence.
    ``illegal`` counts neighbours whose roles can't follow each other. ``audit`` has a letter for each edit:
    K for keep, R for a new role, D for delete and I for an added message. ``repaired_sha256`` is the hash of
    the lines ``role:text``. ``conversations`` may list more ids (``conv_id``); those without messages get
    zeros, an empty audit and the hash of an empty text. Other columns are not read.
    """
    checked = stored(checked_messages(messages), "checked_messages")
    found = stored(edits(checked), "conversation_edits")
    hashes = _edited(checked, found, _hashed, "conv_id long, repaired_sha256 string")
    count = lambda condition: F.count(F.when(condition, 1))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    counts = checked.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
    )
    report = counts.join(found, "conv_id").join(hashes, "conv_id")
    if conversations is None:
        return report
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(report, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col(c), empty.get(c, F.lit(0).cast("long"))).alias(c) for c in report.columns[1:]]
    )
