"""Repairs of conversations against all possible edits, and their texts against their digests."""

import hashlib
import random
import re
from itertools import product

import pytest

from ledgerline.llm import conversations

BLANK = re.compile(r"[\x20\x09-\x0D]*")


def model(turns):
    """Faults and cheapest edits by trying every edit of every turn, with up to two inserts between turns."""
    faults, seen = [], set()
    for role, text in turns:
        body = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if BLANK.fullmatch(text) else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    for inserts in product(("", "I", "II"), repeat=len(turns) + 1):
        if sum(map(len, inserts)) > 3:
            continue
        for letters in product("DKR", repeat=len(turns)):
            if any(f in ("blank", "duplicate") and x != "D" for f, x in zip(faults, letters)):
                continue
            audit = inserts[0] + "".join(a + b for a, b in zip(letters, inserts[1:]))
            cost = sum({"D": 4, "K": 0, "R": 3, "I": 3}[x] for x in audit) + sum(3 for f, x in zip(faults, letters) if f == "truncated" and x != "D")
            if best and (cost, audit) >= best[:2]:
                continue
            rest, free = iter(turns), []
            for x in audit:
                role, text = ("", "") if x == "I" else next(rest)
                if x != "D":
                    free.append((role if x == "K" else None, text))
            for start in ("", "s"):
                shape = start + "ua" * len(free)
                names = [role or {"u": "user", "a": "assistant", "s": "-"}[c] for (role, _), c in zip(free, shape)]
                if re.fullmatch("(s?(ua)+)?", "".join(n[0] for n in names)):
                    best = cost, audit, "\n".join(f"{n}:{t}" for n, (_, t) in zip(names, free))
                    break
    return faults, best


# Made-up chat turns: sound, empty, cut off and with roles that no conversation has.
TEXTS = ["Yes.", "Why?", "No!", "and then", " ", "", "Yes."]


@pytest.mark.parametrize("segment", [250, 2])
def test_repairs_equal_all_possible_edits(segment, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    rng = random.Random(segment)
    for _ in range(400):
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]), rng.choice(TEXTS) + rng.choice(["", "1."])) for _ in range(rng.randrange(5))]
        faults, (cost, audit, text) = model(turns)
        found = conversations.repair((k, *x) for k, x in enumerate(turns))
        assert found[1:4] == tuple(faults.count(x) for x in conversations.FAULTS)
        assert found[5:] == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns


def test_long_conversations_repair_alike_in_segments(monkeypatch):
    rng = random.Random(5)
    turns = [(k, rng.choice(["user", "assistant"]), f"{k}{rng.choice('.?x')}") for k in range(300)]
    whole = conversations.repair(iter(turns))
    monkeypatch.setattr(conversations, "SEGMENT", 37)
    assert conversations.repair(iter(turns)) == whole


def test_odd_rows(spark):
    # Made-up chat turns with NULLs, repeated rows and repeated turn numbers.
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes."), (None, None, None, None), (None, 2, "user", "Why?"),
            (3, None, "assistant", "A."), (3, 1, "user", "x" * 50_000 + ".")]
    table = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (None,), (3,), (4,)], "conv_id long")
    repairs = conversations.conversation_repairs(table, ids)
    got = {r.conv_id: r for r in repairs.collect()}
    assert got.keys() == {1, None, 3, 4}
    assert (got[1].gaps, got[1].duplicate, got[1].illegal, got[1].cost, got[1].audit) == (2, 1, 1, 4, "KDK")
    assert (got[None].blank, got[None].cost, got[None].audit) == (1, 7, "DKI")
    assert (got[3].illegal, got[3].cost, got[3].audit) == (0, 6, "IKKI")
    assert got[4][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    texts = {}
    for r in conversations.repaired_turns(table, repairs).orderBy("conv_id", "turn").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for key, row in got.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(texts.get(key, [])).encode()).hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_repairs(none).collect() == []
