"""Repairs the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. These edits span a lattice: a node is a number of turns read and the last role
written. The cheapest way through it is searched from both ends at once (bidirectional
Dijkstra). The search goes on until every crossing of equal cost is known; among those the
edit letters that come first in ASCII order win.

Turns of one conversation pass through one task in order, as each of its digests is a chain
over its whole text. They pass as a stream: long conversations are repaired ``SEGMENT`` turns
at a time, with the best way to each role carried on, so no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: What was written last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of edits; a turn that breaks off adds UNFINISHED unless it is deleted.
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
SEGMENT = 250
SPACE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")

REPAIRS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def following(state: int) -> int:
    """The role that an inserted or renamed turn takes after ``state``."""
    return ASSISTANT if state == USER else USER


@cache
def edits(initial: str, fault: str | None) -> list[tuple[int, str, int, int]]:
    """All edits of one turn: state before, letter, cost, state after."""
    found = [(state, "D", DELETE, state) for state in range(4)]
    if fault in ("blank", "duplicate"):
        return found
    more = UNFINISHED if fault else 0
    for state in range(4):
        found.append((state, "R", REROLE + more, following(state)))
        if initial == "sua"[following(state) - 1]:
            found.append((state, "K", more, following(state)))
    return [*found, (NOTHING, "K", more, SYSTEM)] if initial == "s" else found


INSERTS = [(state, "I", INSERT, following(state)) for state in range(4)]


def cheapest(turns: list[tuple[str, str | None]], entry: int, exits: Iterable[int]) -> tuple[float, str]:
    """Cost and letters of the best edits of some turns, given as initial and fault."""
    ahead, back = [(0, 0, "", entry)], [(0, 0, "", state) for state in exits]
    before, after = {}, {}
    best = (inf, "")
    while min(ahead, default=(inf,))[0] + min(back, default=(inf,))[0] <= best[0] and (ahead or back):
        if ahead and (not back or ahead[0][0] <= back[0][0]):
            cost, read, letters, state = heappop(ahead)
            if (read, state) in before:
                continue
            before[read, state] = cost, letters
            if (read, state) in after:
                best = min(best, (cost + after[read, state][0], letters + after[read, state][1]))
            steps = [(read, e) for e in INSERTS] + ([(read + 1, e) for e in edits(*turns[read])] if read < len(turns) else [])
            for place, (a, letter, extra, b) in steps:
                if a != state:
                    continue
                if (place, b) in after:
                    best = min(best, (cost + extra + after[place, b][0], letters + letter + after[place, b][1]))
                if (place, b) not in before:
                    heappush(ahead, (cost + extra, place, letters + letter, b))
        else:
            cost, left, letters, state = heappop(back)
            read = len(turns) - left
            if (read, state) in after:
                continue
            after[read, state] = cost, letters
            if (read, state) in before:
                best = min(best, (before[read, state][0] + cost, before[read, state][1] + letters))
            steps = [(read, e) for e in INSERTS] + ([(read - 1, e) for e in edits(*turns[read - 1])] if read else [])
            for place, (a, letter, extra, b) in steps:
                if b != state:
                    continue
                if (place, a) in before:
                    best = min(best, (before[place, a][0] + extra + cost, before[place, a][1] + letter + letters))
                if (place, a) not in after:
                    heappush(back, (cost + extra, len(turns) - place, letter + letters, a))
    return best


def edited(turns: Iterable[tuple[str, str]], letters: str, state: int = NOTHING) -> Iterator[tuple[int, str, str]]:
    """The turns (role and text) after the edits, each with the state that it leads to."""
    turns = iter(turns)
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(turns)
        if letter != "D":
            state = SYSTEM if letter == "K" and role[0] == "s" else following(state)
            yield state, role if letter == "K" else NAMES[state], text


def with_faults(turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str | None]]:
    """Each turn with its first fault, or None."""
    seen = set()
    for role, text in turns:
        body = text.strip(SPACE)
        digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
        yield role, text, "blank" if not body else "duplicate" if digest in seen else None if body[-1] in ".!?" else "truncated"
        seen.add(digest)


def repair(turns: Iterable[tuple[int | None, str, str]]) -> tuple:
    """Counts of faults, and the cheapest edits of one conversation, read as a stream of turn, role and text."""
    counts = dict.fromkeys(FAULTS, 0)
    numbers, last_number, low, illegal, last = 0, None, None, 0, None

    def watched() -> Iterator[tuple[str, str]]:
        nonlocal numbers, last_number, low
        for number, role, text in turns:
            if number is not None and number != last_number:
                numbers, last_number, low = numbers + 1, number, number if low is None else low
            yield role, text

    read = with_faults(watched())
    ways = {NOTHING: (0, "", hashlib.sha256(), "")}
    segment = list(islice(read, SEGMENT))
    while segment:
        for role, _, fault in segment:
            if fault:
                counts[fault] += 1
            illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
            last = role[:1]
        more = list(islice(read, SEGMENT))
        shape, texts = [(role[:1], fault) for role, _, fault in segment], [x[:2] for x in segment]
        found = {}
        for entry, (cost, letters, _, _) in ways.items():
            for exits in ([(state,) for state in range(4)] if more else [COMPLETE]):
                extra, added = cheapest(shape, entry, exits)
                if extra < inf:
                    found[exits] = min(found.get(exits, (inf, "", 0, "")), (cost + extra, letters + added, entry, added))
        going = {}
        for cost, letters, entry, added in found.values():
            digest, joint, state = ways[entry][2].copy(), ways[entry][3], entry
            for state, role, text in edited(texts, added, entry):
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            going[state] = (cost, letters, digest, joint)
        ways, segment = going, more
    cost, letters, digest, _ = min(ways.values(), key=itemgetter(0, 1))
    gaps = last_number - low + 1 - numbers if numbers else 0
    return gaps, *counts.values(), illegal, cost, letters, digest.hexdigest()


def _in_order(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows by conversation and turn, each conversation after its row of ``marks``."""
    both = rows.withColumn("kind", F.lit(1)).unionByName(marks.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    return both.repartition("conversation").sortWithinPartitions("conversation", "kind", "turn", "role", "text").drop("kind")


def _turns(rows: DataFrame, id: str) -> DataFrame:
    filled = lambda c: F.coalesce(rows[c], F.lit(" ")).alias(c)
    return rows.select(rows[id].alias("conversation"), rows["turn"].cast("long").alias("turn"), filled("role"), filled("text"))


def conversation_repairs(rows: DataFrame, ids: DataFrame | None = None, id: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that make its structure sound.

    ``rows`` holds ``turn``, ``role`` and ``text``. Turns stand in order of number (NULL first),
    then role and text. A NULL role or text counts as one space; rows without an id form one
    conversation. A turn counts for its first fault only: ``blank``, ``duplicate`` (role and text
    came earlier, as in repeated rows) or ``truncated``. ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles do not follow each other. ``audit`` has a letter per edit:
    Keep, Rerole, Delete, Insert. ``repaired_sha256`` is the digest of the repaired turns, written
    ``role:text`` and joined by newlines. Conversations that only ``ids`` lists have no turns.
    """
    turns = _turns(rows, id)
    marks = (rows if ids is None else ids).select(F.col(id).alias("conversation")).distinct()
    kind = turns.schema["conversation"].dataType.simpleString()
    schema = to_arrow_schema(StructType.fromDDL(f"conversation {kind}, {REPAIRS}"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from ledgerline.llm.rowstreams import batches_of, rows_of

        groups = groupby(rows_of(batches), itemgetter(0))
        return batches_of(((key, *repair(x[1:] for x in group if x[2] is not None)) for key, group in groups), schema)

    return _in_order(turns, marks).mapInArrow(work, f"conversation {kind}, {REPAIRS}").withColumnRenamed("conversation", id)


def repaired_turns(rows: DataFrame, repairs: DataFrame, id: str = "conv_id") -> DataFrame:
    """The turns of each conversation after the edits that ``repairs`` lists, numbered from 0."""
    turns = _turns(rows, id)
    kind = turns.schema["conversation"].dataType.simpleString()
    ddl = f"conversation {kind}, turn long, role string, text string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from ledgerline.llm.rowstreams import batches_of, rows_of

        groups = groupby(rows_of(batches), itemgetter(0))
        return batches_of(((key, k, role, text) for key, group in groups
                           for k, (_, role, text) in enumerate(edited((x[2:4] for x in group), next(group)[4]))), schema)

    return _in_order(turns, repairs.select(F.col(id).alias("conversation"), "audit")).mapInArrow(work, ddl).withColumnRenamed("conversation", id)
