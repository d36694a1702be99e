"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.
Every conversation is brought into this form by the cheapest edits: keep a turn (0), give it another
role (1), delete it (2) or insert an empty one (5). Blank and repeated turns must go, and a turn that
ends mid-sentence costs 5 more when it stays.

The cheapest edits are found by dynamic programming over four states (nothing yet, after the system
turn, after a user turn, after an assistant turn), solved by the method of the Four Russians. The
costs of finishing from the four states never lie more than a few edits apart, so up to a common
offset only a few dozen cost vectors exist. A table holds, for each of them and for every possible
block of four turns, the vector before the block. A conversation is then solved from its end with one
lookup per block. To tell which edits to make, each block is expanded backward once more from the
vector behind it, and read forward, which finds the first of equally cheap edit strings in ASCII order.

Turns are sorted by conversation and stream through each task twice: as a few bytes each to find the
edits, then with their texts to apply them. Memory holds one conversation's edits, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.exact_duplicates import sha256

BLOCK = 4
START, SYSTEM, USER, ASSISTANT = range(4)
RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: State after a user or assistant turn is put behind each state.
_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Symbols 0 to 7 are role (system, user, assistant, other) + 4 if cut short.
MUST_GO, PAD, SYMBOLS = 8, 9, 10
_ADJACENT = ("su", "ua", "au")
_BLANKS = " \t\n\x0b\x0c\r"


def _kept(state: int, symbol: int) -> int | None:
    """State after keeping a turn with its role, if that is allowed."""
    if symbol % 4 == 0:
        return SYSTEM if state == START else None
    return _NEXT[state] if symbol % 4 < 3 and _NEXT[state] == symbol % 4 + 1 else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


#: Cost of ending the conversation in each state.
_END = _with_inserts([0, 10**6, 10**6, 0])


def _before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs of finishing from each state before a turn, given those behind it."""
    if symbol == PAD:
        return costs
    best = [DELETE + c for c in costs]
    if symbol != MUST_GO:
        stays = CUT_SHORT if symbol >= 4 else 0
        for state in range(4):
            best[state] = min(best[state], stays + RELABEL + costs[_NEXT[state]])
            if (after := _kept(state, symbol)) is not None:
                best[state] = min(best[state], stays + costs[after])
    return _with_inserts(best)


class BlockTables:
    """For each normalised cost vector behind a block of turns: the vector before it, and the cost between."""

    def __init__(self, block: int = BLOCK) -> None:
        self.block = block
        self.vectors = [_END]
        numbers, step, cost = {_END: 0}, [], []
        for vector in self.vectors:
            step.append([])
            cost.append([])
            for symbol in range(SYMBOLS):
                costs = _before(vector, symbol)
                low = min(costs)
                normal = tuple(c - low for c in costs)
                if normal not in numbers:
                    numbers[normal] = len(self.vectors)
                    self.vectors.append(normal)
                step[-1].append(numbers[normal])
                cost[-1].append(low)
        step, cost = np.array(step), np.array(cost)
        before, between = step, cost
        for _ in range(block - 1):
            between = (between[:, None, :] + cost[before].transpose(0, 2, 1)).reshape(len(step), -1)
            before = step[before].transpose(0, 2, 1).reshape(len(step), -1)
        self._before, self._between = before.tolist(), between.tolist()
        self._place = SYMBOLS ** np.arange(block - 1, -1, -1)
        self._expanded: dict[tuple[int, int, int], tuple[str, int]] = {}

    def edits(self, symbols: np.ndarray) -> tuple[int, str]:
        """The least cost of a sound conversation and the edits, one letter each, that reach it."""
        padded = np.concatenate((symbols, np.full(-len(symbols) % self.block, PAD)))
        blocks = (padded.reshape(-1, self.block) @ self._place).tolist()
        vector, cost, behind = 0, 0, []
        for code in reversed(blocks):
            behind.append(vector)
            cost += self._between[vector][code]
            vector = self._before[vector][code]
        state, letters = START, []
        for code, right in zip(blocks, reversed(behind)):
            key = right, code, state
            if key not in self._expanded:
                self._expanded[key] = self._expand(*key)
            part, state = self._expanded[key]
            letters.append(part)
        letters.append({SYSTEM: "II", USER: "I"}.get(state, ""))
        return cost + self.vectors[vector][START], "".join(letters)

    def _expand(self, right: int, code: int, state: int) -> tuple[str, int]:
        symbols = [int(code // p % SYMBOLS) for p in self._place]
        costs = [self.vectors[right]]
        for symbol in reversed(symbols):
            costs.append(_before(costs[-1], symbol))
        letters = []
        for symbol, here, after in zip(symbols, reversed(costs[1:]), reversed(costs[:-1])):
            while symbol != PAD:
                kept = None if symbol == MUST_GO else _kept(state, symbol)
                if DELETE + after[state] == here[state]:
                    letters.append("D")
                    break
                if INSERT + here[_NEXT[state]] == here[state]:
                    letters.append("I")
                    state = _NEXT[state]
                    continue
                stays = CUT_SHORT if symbol >= 4 else 0
                if kept is not None and stays + after[kept] == here[state]:
                    letters.append("K")
                    state = kept
                else:
                    letters.append("R")
                    state = _NEXT[state]
                break
        return "".join(letters), state


def _in_order(order: list[str]) -> list[Column]:
    return [F.asc_nulls_first(c) for c in order]


_ORDER = ["turn", "role", "digest"]


def _faults(turns: DataFrame) -> DataFrame:
    """The turns in order, with a symbol for role and fault, and what each adds to the counts."""
    initial = F.substring("role", 1, 1)
    told = F.rtrim(F.col("text"), F.lit(_BLANKS))
    brief = turns.select(
        "conv_id",
        "turn",
        "role",
        sha256(F.col("text")).alias("digest"),
        F.when(told == "", "blank").when(~F.right(told, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    line = Window.partitionBy("conv_id").orderBy(*_in_order(_ORDER), "_copy")
    pair = F.concat(F.substring(F.lag("role").over(line), 1, 1), initial)
    seen = brief.withColumn("_copy", F.row_number().over(same))
    fault = F.when((F.col("_copy") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (
        seen.withColumn("fault", fault)
        .withColumn("_illegal", F.coalesce(~pair.isin(*_ADJACENT), F.lit(False)))
        .withColumn("_gap", F.coalesce(F.greatest(F.col("turn") - F.lag("turn").over(line) - 1, F.lit(0)), F.lit(0)))
        .select(
            "conv_id",
            F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .otherwise(role + F.when(F.col("fault") == "truncated", 4).otherwise(0))
            .cast("byte")
            .alias("symbol"),
            F.col("_gap").cast("long").alias("gaps"),
            *[F.coalesce((F.col("fault") == f).cast("long"), F.lit(0)).alias(f) for f in ("blank", "duplicate", "truncated")],
            F.col("_illegal").cast("long").alias("illegal"),
        )
    )


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def _solved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order."""
    tables = BlockTables()
    open_id, symbols, counts = None, [], np.zeros(len(_COUNTS), dtype=np.int64)

    def close() -> tuple:
        return open_id, *counts.tolist(), *tables.edits(np.concatenate(symbols))

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, symbol = batch.column("conv_id").to_numpy(), batch.column("symbol").to_numpy()
        totals = np.stack([batch.column(c).to_numpy() for c in _COUNTS], axis=1)
        begins = np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1))
        found = []
        for begin, end, sums in zip(begins, [*begins[1:], len(ids)], np.add.reduceat(totals, begins)):
            if symbols and ids[begin] != open_id:
                found.append(close())
                symbols, counts = [], np.zeros_like(counts)
            open_id, counts = int(ids[begin]), counts + sums
            symbols.append(symbol[begin:end])
        yield _as_batch(found)
    if symbols:
        yield _as_batch([close()])


_SOLVED = ["conv_id", *_COUNTS, "cost", "audit"]


def _as_batch(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [[]] * len(_SOLVED)
    return pa.record_batch([pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(_SOLVED, columns)], names=_SOLVED)


def _tidy(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )


def find_repairs(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) per conversation of ``turns``.

    ``turns(conv_id, turn, role, text)`` are taken by turn, nulls first, then by role and the text's
    digest. ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles can't follow
    each other. Each turn has one fault at most: blank, else repeating an earlier turn's role and text,
    else ending mid-sentence. ``audit`` holds the cheapest edits in order: K keeps a turn, R gives it the
    role that its place needs, D deletes it and I inserts an empty one. A null role fits nowhere and a
    null text is blank. Rows without a conversation id are left out, and so are other columns.
    """
    schema = ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in _SOLVED)
    return _faults(_tidy(turns)).mapInArrow(_solved, schema)


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, str, str, str, bool]]:
    """(conversation, place, edit, role, text, whether it ends here) of every turn that stays or comes in."""
    open_id, audit, at, place, state = None, "", 0, 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, state
        while at < len(audit) and audit[at] == "I":
            state = _NEXT[state]
            at += 1
            place += 1
            yield open_id, place - 1, "I", _NAMES[state], ""

    for batch in batches:
        for conv_id, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if edits is not None:
                open_id, audit, at, place, state = conv_id, edits, 0, 0, START
                yield from inserted()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                state = SYSTEM if edit == "K" and role[:1] == "s" else _NEXT[state]
                yield open_id, place, edit, role if edit == "K" else _NAMES[state], text
                place += 1
            yield from inserted()


def _edits_before_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every conversation's edits, followed by its turns in order."""
    texts = _tidy(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    edits = repairs.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    together = texts.unionByName(edits).withColumn("digest", sha256(F.col("text"))).repartition("conv_id")
    return together.sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), *_in_order(_ORDER)).select("conv_id", "audit", "role", "text")


_TURN_SCHEMA = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _as_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _edited_runs(batches):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*batch), _TURN_SCHEMA)], schema=_TURN_SCHEMA)


def _edited_runs(batches: Iterable[pa.RecordBatch], size: int = 1000) -> Iterator[list[tuple]]:
    run = []
    for turn in _edited(batches):
        run.append(turn)
        if len(run) == size:
            yield run
            run = []
    if run:
        yield run


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, turn, edit, role, text): the conversations after the edits of ``find_repairs(turns)``.

    Turns are numbered anew from 0. ``edit`` tells whether a turn was kept, given another role or
    inserted. A conversation that lost all its turns does not appear.
    """
    return _edits_before_turns(turns, repairs).mapInArrow(_as_turns, "conv_id long, turn long, edit string, role string, text string")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, open_id, digest = ["conv_id", "repaired_sha256"], None, None
    for run in _edited_runs(batches):
        found = []
        for conv_id, place, _, role, text in run:
            if conv_id != open_id:
                if digest:
                    found.append((open_id, digest.hexdigest()))
                open_id, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.record_batch([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], names=names)
    if digest:
        yield pa.record_batch([pa.array([open_id], pa.int64()), pa.array([digest.hexdigest()])], names=names)


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of each repaired conversation's ``role:text`` lines.

    The digest is taken while the turns stream by, so a conversation of any length fits. A conversation
    that lost all its turns does not appear.
    """
    return _edits_before_turns(turns, repairs).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
