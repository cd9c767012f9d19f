"""Repair the structure of conversations at the least cost: roles that alternate, no blank, repeated or cut turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import saved_table

#: What stands before a turn: nothing, the system's turn, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: The role that may follow, apart from a system's turn at the start.
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NEVER = 1 << 50

_CONTENT = re.compile(r"[^\x20\x09-\x0D]")
_LEGAL_NEIGHBOURS = {"su", "ua", "au"}

#: For one step, the least cost and the edits of getting from one state (row) to another (column).
Step = Sequence[Sequence[tuple[int, Any]]]


@dataclass(frozen=True)
class Costs:
    """Price of each edit; ``truncated`` is added for a cut turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@cache
def _turn_step(initial: str, fault: str | None, costs: Costs) -> Step:
    """Ways over one turn: at most two inserted turns, then keep (K), change its role (R) or delete it (D)."""
    best = [[(_NEVER, "~")] * 4 for _ in STATES]
    stays = costs.truncated if fault == "truncated" else 0
    for start in STATES:
        state = start
        for inserted in range(3):
            paid, edits = inserted * costs.insert, "I" * inserted
            ways = [(state, costs.delete, "D")]
            if fault not in ("blank", "duplicate"):
                ways.append((FOLLOWING[state], costs.rerole + stays, "R"))
                if initial == "s" and state == START:
                    ways.append((SYSTEM, stays, "K"))
                elif initial == ROLE[FOLLOWING[state]][0]:
                    ways.append((FOLLOWING[state], stays, "K"))
            for end, cost, edit in ways:
                best[start][end] = min(best[start][end], (paid + cost, edits + edit))
            state = FOLLOWING[state]
    return best


@cache
def _end_step(costs: Costs) -> Step:
    """Ways to end after a state, inserting what is missing; only an empty conversation or an assistant's turn may end."""
    inserts = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
    return [[(n * costs.insert, "I" * n)] + [(_NEVER, "~")] * 3 for n in inserts.values()]


def _forward(steps: Sequence[Step], start: int) -> tuple[list[int], list[int]]:
    """Least cost of reaching each state, and the states' order by their edits.

    Edits that lead to different states differ before either ends, so the order after a step follows from
    the order before it.
    """
    cost, rank = [_NEVER] * 4, [0] * 4
    cost[start] = 0
    for step in steps:
        reached = [min((cost[s] + step[s][t][0], rank[s], step[s][t][1]) for s in STATES) for t in STATES]
        order = sorted({r[1:] for r in reached})
        cost, rank = [min(r[0], _NEVER) for r in reached], [order.index(r[1:]) for r in reached]
    return cost, rank


def _backward(steps: Sequence[Step], end: int) -> list[int]:
    """Least cost from each state to ``end``."""
    cost = [_NEVER] * 4
    cost[end] = 0
    for step in reversed(steps):
        cost = [min(step[s][t][0] + cost[t] for t in STATES) for s in STATES]
    return cost


def crossed_states(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end``, of equal ones that with the least edits.

    Costs from both ends meet in the middle; the best state there divides the steps into two smaller tasks,
    so that no table of all steps and states is kept.
    """
    if len(steps) == 1:
        return [end]
    middle = len(steps) // 2
    cost, rank = _forward(steps[:middle], start)
    rest = _backward(steps[middle:], end)
    best = min(STATES, key=lambda s: (cost[s] + rest[s], rank[s]))
    return crossed_states(steps[:middle], start, best) + crossed_states(steps[middle:], best, end)


def _key(role: str, text: str) -> str:
    return hashlib.md5(f"{role}\0{text}".encode()).hexdigest()


def faults(turns: list[dict], seen: Sequence[str] = ()) -> list[str | None]:
    """The first fault of each turn: blank, duplicate of an earlier one (``seen``: keys of those before), or truncated."""
    known, before, out = set(), set(seen), []
    for turn in turns:
        same = (turn["role"], turn["text"])
        content = _CONTENT.search(turn["text"])
        if content is None:
            out.append("blank")
        elif same in known or (before and _key(*same) in before):
            out.append("duplicate")
        else:
            out.append(None if turn["text"].rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated")
        known.add(same)
    return out


def _steps(turns: list[dict], found: list[str | None], costs: Costs) -> list[Step]:
    return [_turn_step(turn["role"][:1], fault, costs) for turn, fault in zip(turns, found, strict=True)]


def repair(turns: list[dict], costs: Costs = Costs(), seen: Sequence[str] = (), start: int = START, end: int | None = None) -> dict:
    """Repair turns that follow on ``start``; with ``end``, more turns follow, before which that state must be reached."""
    found = faults(turns, seen)
    steps = _steps(turns, found, costs)
    if end is None:
        steps, end = [*steps, _end_step(costs)], START
    states = [start, *crossed_states(steps, start, end)]
    ways = [step[a][b] for step, a, b in zip(steps, states, states[1:], strict=False)]
    audit = "".join(edits for _, edits in ways)
    repaired, rows, state = [], iter(turns), start
    for edit in audit:
        turn = None if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K":
            state = SYSTEM if turn["role"].startswith("s") else FOLLOWING[state]
            repaired.append({"role": turn["role"], "text": turn["text"]})
        else:
            state = FOLLOWING[state]
            repaired.append({"role": ROLE[state], "text": turn["text"] if turn else ""})
    initials = [t["role"][:1] for t in turns]
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    return {
        **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in _LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:], strict=False)),
        "first_role": initials[0], "last_role": initials[-1],
        "n_turns": len(set(numbers)), "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
        "cost": sum(cost for cost, _ in ways), "audit": audit, "repaired": repaired,
    }


_REPAIRED = pa.struct([
    *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal")), ("first_role", pa.string()),
    ("last_role", pa.string()), *((name, pa.int64()) for name in ("n_turns", "first_turn", "last_turn", "cost")),
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])
_REPAIRED_SQL = ("blank long, duplicate long, truncated long, illegal long, first_role string, last_role string, n_turns long, "
                 "first_turn long, last_turn long, cost long, audit string, repaired array<struct<role: string, text: string>>")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of each batch of ordered turns; the first and last may go on in other batches."""
    part = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        conversation = batch.column(0)
        codes = conversation.dictionary_encode(null_encoding="encode").indices.to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])
        turns = pa.StructArray.from_arrays(batch.columns[1:4], names=["turn", "role", "text"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows).astype(np.int32)), turns)
        whole = np.ones(len(starts), bool)
        whole[[0, -1]] = False
        yield pa.RecordBatch.from_arrays(
            [conversation.take(pa.array(starts)), pa.array(np.full(len(starts), (part << 32) + number)), pa.array(whole), lists],
            names=["conversation", "piece", "whole", "turns"])


def _linked(edges: DataFrame, costs: Costs) -> DataFrame:
    """For pieces of conversations that may have several: keys of earlier turns, and the states before and after."""
    key = F.transform("turns", lambda t: F.md5(F.concat(t.role, F.lit("\0"), t.text)))
    keys = edges.select("conversation", "piece", F.explode(F.array_distinct(key)).alias("key"))
    first = Window.partitionBy("conversation", "key")
    seen = keys.withColumn("first", F.min("piece").over(first)).where("first < piece").groupBy("conversation", "piece").agg(
        F.collect_list("key").alias("seen"))
    same = [edges.conversation.eqNullSafe(seen.conversation), edges.piece == seen.piece]
    edges = edges.join(seen, same, "left").select(edges["*"], F.coalesce("seen", F.array().cast("array<string>")).alias("seen"))

    def ways(turns: pd.Series, seen: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s in zip(turns, seen, strict=True):
            t = list(t)
            steps = _steps(t, faults(t, s), costs)
            both = [_forward(steps, start) for start in STATES]
            rows.append(([c for cost, _ in both for c in cost], [r for _, rank in both for r in rank]))
        return pd.DataFrame(rows, columns=["cost", "rank"])

    def states(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece")
        steps = [[[(int(c), int(r)) for c, r in zip(cost[i : i + 4], rank[i : i + 4], strict=True)] for i in range(0, 16, 4)]
                 for cost, rank in zip(pieces["cost"], pieces["rank"], strict=True)]
        crossed = crossed_states([*steps, _end_step(costs)], START, START)[:-1]
        return pd.DataFrame({"conversation": pieces["conversation"], "piece": pieces["piece"], "before": [START, *crossed[:-1]],
                             "after": pd.array([*crossed[:-1], None], "Int64")})

    way = F.pandas_udf(ways, "cost array<long>, rank array<long>")
    kind = edges.schema["conversation"].dataType.simpleString()
    found = edges.select("conversation", "piece", way("turns", "seen").alias("w")).select("conversation", "piece", "w.*").groupBy(
        "conversation").applyInPandas(states, f"conversation {kind}, piece long, before long, after long")
    same = [edges.conversation.eqNullSafe(found.conversation), edges.piece == found.piece]
    return edges.join(found, same).select(edges["*"], "before", "after")


def repair_conversations(spark: SparkSession, turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", costs: Costs = Costs()) -> DataFrame:
    """Edit conversations so that their roles read ``(system)? (user assistant)+``, or nothing, at the least total cost.

    A turn has at most one fault: ``blank`` (only white space), ``duplicate`` (role and text stand earlier in the
    conversation) or ``truncated`` (its last character is none of ``.!?``).  Turns are kept (K), given the role user
    or assistant (R) or deleted (D), which blank and duplicate ones must be; empty turns may be inserted (I).
    Of equally cheap ways the one whose letters come first is taken.

    Returns one row per piece of a conversation, as turns are sorted into ranges that may divide it, however long it is:
    its id, ``piece`` (ascending along the conversation), ``whole`` (surely the only one), counts of faults and of
    ``illegal`` neighbours, ``cost``, ``audit`` (the letters) and ``repaired`` (turns with role and text).
    ``conversation_report`` joins the pieces.

    Turns are ordered by number, nulls first; turns with one number by role and the
    first 200 characters of their text.  A null role or text counts as
    empty.  Repeated rows are duplicates.  Extra columns are ignored, and an empty table gives no rows.
    """
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((role_col, "role"), (text_col, "text"))))
    # Equal rows get a number each, so that any number of them can be dealt out.
    rows = rows.select("*", F.left("text", F.lit(200)).alias("head"), F.xxhash64("text").alias("content"),
                       F.monotonically_increasing_id().alias("row"))
    order = ["conversation", "turn", "role", "head", "content", "row"]
    kind = rows.schema["conversation"].dataType.simpleString()
    pieces = saved_table(spark, rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _pieces, f"conversation {kind}, piece long, whole boolean, turns array<struct<turn: long, role: string, text: string>>"))
    whole = pieces.where("whole").select("*", F.array().cast("array<string>").alias("seen"), F.lit(START).cast("long").alias("before"),
                                         F.lit(None).cast("long").alias("after"))
    every = whole.unionByName(_linked(pieces.where("not whole"), costs))

    def repaired(turns: pa.Array, seen: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array([repair(t, costs, s, b, a) for t, s, b, a in
                         zip(*(x.to_pylist() for x in (turns, seen, before, after)), strict=True)], _REPAIRED)

    return every.select(F.col("conversation").alias(id_col), "piece", "whole",
                        F.arrow_udf(repaired, _REPAIRED_SQL)("turns", "seen", "before", "after").alias("r")).select(
        id_col, "piece", "whole", "r.*")


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def conversation_report(pieces: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per repaired conversation: ``gaps`` (missing turn numbers), counts, ``cost``, ``audit`` and ``repaired_sha256``.

    The digest is of the repaired turns as ``role:text`` lines.  Pieces of one conversation pass through a task
    one by one, so only its audit is held.
    """
    kind = pieces.schema[id_col].dataType.simpleString()

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def closed() -> pa.RecordBatch:
            numbers = current.pop("numbers")
            row = {**current, "gaps": numbers[1] - numbers[0] + 1 - current["n_turns"] if numbers else 0,
                   "audit": "".join(current["audit"]), "repaired_sha256": current["digest"].hexdigest()}
            return pa.RecordBatch.from_pylist([{k: row[k] for k in schema.names}], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([(id_col, batch.schema.field(id_col).type), *((c, pa.int64()) for c in _COUNTS),
                                          ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for row in batch.to_pylist():
                if current is None or current[id_col] != row[id_col]:
                    if current is not None:
                        yield closed()
                    current = {id_col: row[id_col], **dict.fromkeys((*_COUNTS, "n_turns"), 0), "audit": [], "numbers": None,
                               "digest": hashlib.sha256(), "written": False, "last_role": None}
                for name in ("blank", "duplicate", "truncated", "illegal", "cost", "n_turns"):
                    current[name] += row[name]
                if current["last_role"] is not None:
                    current["illegal"] += current["last_role"] + row["first_role"] not in _LEGAL_NEIGHBOURS
                current["last_role"] = row["last_role"]
                if row["n_turns"]:
                    before = current["numbers"]
                    # Pieces are ordered by turn, so they share at most the number where they meet.
                    current["n_turns"] -= before is not None and before[1] == row["first_turn"]
                    current["numbers"] = (before[0] if before else row["first_turn"], row["last_turn"])
                current["audit"].append(row["audit"])
                for turn in row["repaired"]:
                    current["digest"].update(f"{chr(10) if current['written'] else ''}{turn['role']}:{turn['text']}".encode())
                    current["written"] = True
        if current is not None:
            yield closed()

    result = f"{id_col} {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string"
    divided = pieces.where("not whole").repartition(id_col).sortWithinPartitions(id_col, "piece")
    return pieces.where("whole").mapInArrow(reports, result).unionByName(divided.mapInArrow(reports, result))
