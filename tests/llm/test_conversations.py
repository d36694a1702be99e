"""Conversation repair against plain dynamic programming. All chat turns are made up."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cohortflow.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Least (cost, edits, lines) for turns given as (role, text, must go, cut short)."""
    best = {"": (0, "", ())}

    def insert(best):
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    if after := AFTER.get((state, role[0])):
                        best[after] = min(best.get(after, (10**9,)), (cost + 5, edits + "I", (*lines, f"{role}:")))
        return best

    for role, text, must_go, cut in turns:
        best, last = {}, insert(best)
        for state, (cost, edits, lines) in last.items():
            moves = [(state, (cost + 2, edits + "D", lines))]
            if not must_go:
                price = cost + (5 if cut else 0)
                if after := AFTER.get((state, role[:1])):
                    moves.append((after, (price, edits + "K", (*lines, f"{role}:{text}"))))
                for name in ("user", "assistant"):
                    if after := AFTER.get((state, name[0])):
                        moves.append((after, (price + 1, edits + "R", (*lines, f"{name}:{text}"))))
            for after, path in moves:
                best[after] = min(best.get(after, (10**9,)), path)
    best = insert(best)
    return min(best[s] for s in ("", "a") if s in best)


def expected(rows):
    """What the repair of one conversation must report; rows are (turn, role, text)."""
    rows = sorted(
        ((t, r or "", x or "") for t, r, x in rows),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()),
    )
    seen, turns, faults = set(), [], defaultdict(int)
    for _, role, text in rows:
        told = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = cheapest(turns)
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit), lines


def random_conversation(rng, length):
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", "Ok. \n", None, "É.", "one", "two."]
    roles = ["user", "assistant"] * 5 + ["system", None, "tool"]
    return [(rng.choice([None, *range(length + 2)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for _ in range(length)]


@pytest.mark.parametrize("batch", [10_000, 3])
def test_repairs_equal_plain_dynamic_programming(spark, batch):
    rng = random.Random(batch)
    talks = {i: random_conversation(rng, rng.choice([1, 2, 3, 5, 8, 13, 40])) for i in range(150)}
    rows = [(i, *turn, "?") for i, turns in talks.items() for turn in turns] + [(None, 1, "user", "Hi.", "?")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        repairs = cr.find_repairs(turns).checkpoint()
        found = {r[0]: tuple(r)[1:] for r in repairs.collect()}
        repaired = defaultdict(dict)
        for r in cr.repaired_turns(turns, repairs).collect():
            repaired[r.conv_id][r.turn] = f"{r.role}:{r.text}"
        digests = {r.conv_id: r.repaired_sha256 for r in cr.repaired_digests(turns, repairs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(found) == set(talks)
    for i, talk in talks.items():
        counts, lines = expected(talk)
        assert found[i] == counts
        assert tuple(repaired[i][k] for k in range(len(repaired[i]))) == lines
        assert digests.get(i) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_repair_of_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    repairs = cr.find_repairs(turns)
    assert repairs.count() == 0
    assert cr.repaired_turns(turns, repairs).count() == 0


@pytest.mark.parametrize("block", [1, 2, 3, 4])
def test_every_block_length_gives_the_same_edits(block):
    rng = np.random.default_rng(block)
    tables, reference = cr.BlockTables(block), cr.BlockTables(4)
    assert len(tables.vectors) < 100
    for _ in range(300):
        symbols = rng.integers(0, cr.PAD, rng.integers(1, 30))
        assert tables.edits(symbols) == reference.edits(symbols)
