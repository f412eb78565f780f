"""Conversations whose turns are missing, empty, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn and then pairs of a user's turn and an assistant's.
The cheapest edits that make a conversation sound are found from its end backwards: for each row and each
state of the talk, the best of all ways on is the least integer. High digits of that integer are the cost of the
edits and low digits, one octal digit for each edit, spell them, with zeros after the last. So the least integer is the
cheapest way and, of equally cheap ones, the first in alphabetical order.

Rows are sorted across the cluster, and a task reads its share in order. A conversation that lies in
several shares, or is longer than ``part_rows`` rows, is handled in parts: each part lists its best edits from every state to every
state, and the parts are then put together. So one conversation may hold any share of all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.llm.storage import stored

#: Rows, and characters, after which a long conversation is cut into parts.
PART, PART_CHARS = 2_000, 4_000_000

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Edits in alphabetical order; their octal digits count from 1.
_DELETE, _INSERT, _KEEP, _REROLE = 1, 2, 3, 4
_NAMES = str.maketrans("1234", "DIKR")

#: States of the talk, by who spoke last, and who may speak next.
_NOBODY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = ("", "system", "user", "assistant")
_STEPS = {(_NOBODY, "s"): _SYSTEM, (_NOBODY, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
_SOUND = (_NOBODY, _ASSISTANT)

_WHITE = "' \\t\\n\\u000B\\f\\r'"


def best_edits(rows: tuple[str, ...], ends: tuple[int, ...] = _SOUND) -> list[tuple[int, str] | None]:
    """Cost and names of the best edits from each state to one of ``ends``, None where there is no way.

    A row is the initial of its role and its fault: ``b`` blank, ``d`` duplicate, ``t`` truncated or ``-``."""
    bits = 3 * (3 * len(rows) + 3)  # at most two turns are put in before each row and at the end
    digits, nowhere = (1 << bits) - 1, 1 << (bits + 60)

    def edit(name: int, cost: int, rest: int) -> int:
        return ((rest >> bits) + cost << bits) | (name << bits - 3) | ((rest & digits) >> 3)

    def with_inserts(ways: list[int]) -> list[int]:
        user = min(ways[_USER], edit(_INSERT, INSERT_COST, ways[_ASSISTANT]))
        first = edit(_INSERT, INSERT_COST, user)
        return [min(ways[_NOBODY], first), min(ways[_SYSTEM], first), user, min(ways[_ASSISTANT], first)]

    after = with_inserts([0 if state in ends else nowhere for state in range(4)])
    for row in reversed(rows):
        initial, fault = row[:-1], row[-1]
        here = [edit(_DELETE, DELETE_COST, way) for way in after]
        if fault not in "bd":
            more = TRUNCATED_COST if fault == "t" else 0
            for state in range(4):
                here[state] = min(here[state], edit(_REROLE, REROLE_COST + more, after[_NEXT[state]]))
                if (state, initial) in _STEPS:
                    here[state] = min(here[state], edit(_KEEP, more, after[_STEPS[state, initial]]))
        after = with_inserts(here)
    read = lambda way: f"{way & digits:o}".zfill(bits // 3).rstrip("0").translate(_NAMES)
    return [None if way >= nowhere else (way >> bits, read(way)) for way in after]


_best_of_few = lru_cache(50_000)(best_edits)


def apply_edits(turns: list[dict], edits: str, state: int = _NOBODY) -> list[dict]:
    """The turns (``role, text``) after the edits, where ``state`` tells who spoke before them."""
    rows, out = iter(turns), []
    for name in edits:
        row = {"role": "", "text": ""} if name == "I" else next(rows)
        if name == "D":
            continue
        to = _STEPS[state, row["role"][:1]] if name == "K" else _NEXT[state]
        out.append({"role": row["role"] if name == "K" else _ROLES[to], "text": row["text"]})
        state = to
    return out


_COUNTS = ("distinct_turns", "blank", "duplicate", "truncated", "illegal")
_TURNS = "turns array<struct<role:string,text:string>>"
_SUMMARY = "min_turn long, max_turn long, " + "".join(f"{name} long, " for name in _COUNTS) + "cost long, audit string"


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _describe(numbers: list[int | None], rows: list[str]) -> dict:
    """What is counted in successive rows of one conversation."""
    known = [n for n in numbers if n is not None]
    faults = [row[-1] for row in rows]
    return {
        "min_turn": min(known, default=None), "max_turn": max(known, default=None), "distinct_turns": len(set(known)),
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(_illegal(a[:-1], b[:-1]) for a, b in zip(rows, rows[1:])),
    }


def _part(conv, number: int, whole: bool, rows: list[tuple]) -> dict:
    """One part of a conversation, with its repaired turns if it is the whole of it."""
    numbers, kinds = [row[0] for row in rows], [row[2] for row in rows]
    turns = [{"role": row[1], "text": row[3]} for row in rows]
    out = {"conv_id": conv, "part": number, "whole": whole, **_describe(numbers, kinds)}
    if whole:
        cost, audit = (_best_of_few if len(kinds) <= 16 else best_edits)(tuple(kinds))[_NOBODY]
        return out | {"cost": cost, "audit": audit, "turns": apply_edits(turns, audit)}
    ways = [best_edits(tuple(kinds), (end,)) for end in range(4)]
    ways = [{"start": s, "end": e, "cost": way[s][0], "edits": way[s][1]} for e, way in enumerate(ways) for s in range(4) if way[s]]
    return out | {"turns": turns, "ways": ways, "edge": [kinds[0][:-1], kinds[-1][:-1]], "last_turn": numbers[-1], "first_turn": numbers[0]}


_EDGE = "first_turn long, last_turn long, edge array<string>, ways array<struct<start:int,end:int,cost:long,edits:string>>"


def _cut(part_rows: int):
    """Parts of conversations, from rows in order. The first and last conversation of a task's share may go on
    in another task's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, out, number, size = None, [], TaskContext.get().partitionId() << 32, 0
        conv, rows, from_start = None, [], False
        last = None
        for batch in batches:
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            way = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
            schema = pa.schema([
                ("conv_id", batch.schema.field("conv_id").type), ("part", pa.int64()), ("whole", pa.bool_()), ("turns", kind),
                *((name, pa.int64()) for name in ("min_turn", "max_turn", *_COUNTS, "cost")), ("audit", pa.string()),
                ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("edge", pa.list_(pa.string())), ("ways", pa.list_(way)),
            ])
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "fault"))
            for own, turn, role, text, fault in zip(*columns):
                ended = own != conv
                if rows and (ended or len(rows) >= part_rows or size > PART_CHARS):
                    out.append(_part(conv, number, ended and from_start, rows))
                    number, from_start, rows, size = number + 1, ended, [], 0
                    if len(out) >= 500:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                if not ended and fault != "b" and (turn, role, text) == last:  # the same row once more
                    fault = "d"
                conv, last = own, (turn, role, text)
                rows.append((turn, role, role[:1] + fault, text))
                size += len(text)
        if rows:
            out.append(_part(conv, number, False, rows))
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _join(group: pa.Table) -> pa.Table:
    """Best edits of a conversation in parts: each part's edits, and the figures of the whole in its first part."""
    parts = group.sort_by("part").to_pylist()
    best: list[list] = [[(0, "", None) if state in _SOUND else None for state in range(4)]]
    for part in reversed(parts):
        here: list = [None] * 4
        for way in part["ways"]:
            if (rest := best[-1][way["end"]]) is not None:
                found = (way["cost"] + rest[0], way["edits"] + rest[1], way)
                if here[way["start"]] is None or found[:2] < here[way["start"]][:2]:
                    here[way["start"]] = found
        best.append(here)
    state, out = _NOBODY, []
    for part, ways in zip(parts, reversed(best)):
        out.append({"conv_id": part["conv_id"], "part": part["part"], "state": state, "edits": ways[state][2]["edits"]})
        state = ways[state][2]["end"]
    cost, audit, _ = best[-1][_NOBODY]
    total = {name: sum(part[name] for part in parts) for name in _COUNTS}
    for a, b in zip(parts, parts[1:]):
        total["illegal"] += _illegal(a["edge"][1], b["edge"][0])
        total["distinct_turns"] -= a["last_turn"] is not None and a["last_turn"] == b["first_turn"]
    known = [part[name] for part in parts for name in ("min_turn", "max_turn") if part[name] is not None]
    out[0] |= total | {"min_turn": min(known, default=None), "max_turn": max(known, default=None), "cost": cost, "audit": audit}
    numbers = [(name, pa.int64()) for name in ("min_turn", "max_turn", *_COUNTS, "cost")]
    fields = [("part", pa.int64()), ("state", pa.int64()), ("edits", pa.string()), *numbers, ("audit", pa.string())]
    return pa.Table.from_pylist(out, pa.schema([("conv_id", group.schema.field("conv_id").type), *fields]))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [apply_edits(*row) for row in zip(*(batch.column(name).to_pylist() for name in ("turns", "edits", "state")))]
        yield batch.select(["conv_id", "part", "whole"]).append_column("turns", pa.array(rows, batch.schema.field("turns").type))


def repair_conversations(conversations: DataFrame, part_rows: int = PART) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and the cheapest edits that mend it.

    ``conversations`` has ``conv_id, turn, role, text``. The first result has one row per conversation: ``gaps`` (turn numbers
    missing between its least and greatest), ``blank``, ``duplicate`` and ``truncated`` (rows by their first
    fault), ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and ``audit`` (initials of the edits Keep, Rerole,
    Delete and Insert, in order). The second holds the repaired conversations: ``turns`` (role and text) of each ``part``, in order;
    ``whole`` tells that a conversation has one part only.

    Rows are in order of turn, role and text, nulls first. A null role or text counts as one space. Rows without conv_id
    belong to no conversation. Equal rows are duplicates of the first. An empty table gives empty results.
    A conversation's audit is one string, so it has to fit into a task; its texts don't.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    rows = rows.withColumn("digest", F.md5(F.to_json(F.struct("role", "text"))))
    # Of what a conversation says more than once, all but the first time is a duplicate.
    again = rows.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    end = F.expr(f"trim(TRAILING {_WHITE} FROM text)")
    fault = (
        F.when(end == "", "b").when(F.struct("turn") > F.col("first"), "d")
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "t").otherwise("-")
    )
    rows = rows.join(again.drop("n"), ["conv_id", "digest"], "left").select("conv_id", "turn", "role", "text", fault.alias("fault"))
    key = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    parts = rows.orderBy("conv_id", "turn", "role", "text").mapInArrow(_cut(part_rows), f"{key}, part long, whole boolean, {_TURNS}, {_SUMMARY}, {_EDGE}")
    parts = stored(parts, "conversations")
    split = parts.where("NOT whole").drop("turns", "whole", "cost", "audit").groupBy("conv_id")
    split = stored(split.applyInArrow(_join, f"{key}, part long, state long, edits string, {_SUMMARY}"), "split")
    figures = parts.where("whole").drop("part", "whole", "turns", "first_turn", "last_turn", "edge", "ways")
    figures = figures.union(split.where("audit IS NOT NULL").drop("part", "state", "edits")).select(
        "conv_id", F.expr("coalesce(max_turn - min_turn + 1 - distinct_turns, 0)").alias("gaps"), *_COUNTS[1:], "cost", "audit"
    )
    edited = parts.where("NOT whole").select("conv_id", "part", "whole", "turns").join(split.select("conv_id", "part", "state", "edits"), ["conv_id", "part"])
    edited = edited.mapInArrow(_edit, f"{key}, part long, whole boolean, {_TURNS}")
    return figures, parts.where("whole").select("conv_id", "part", "whole", "turns").union(edited)


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for own, text in zip(batch.column("conv_id").to_pylist(), batch.column("lines").to_pylist()):
            if own != conv:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest, gap = own, hashlib.sha256(), b""
            if text is not None:
                digest.update(gap + text.encode())
                gap = b"\n"
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done], pa.string())], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, as lines ``role:text``. Parts are read one after the other."""
    lines = F.when(F.size("turns") > 0, F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"))
    rows = repaired.select("conv_id", "part", "whole", lines.alias("lines"))
    whole = rows.where("whole").select("conv_id", F.sha2(F.coalesce("lines", F.lit("")), 256).alias("sha256"))
    parts = rows.where("NOT whole").drop("whole").repartition("conv_id").sortWithinPartitions("conv_id", "part").drop("part")
    return whole.union(parts.mapInArrow(_hash_in_order, whole.schema))
