"""Repair of conversations whose turns no longer alternate, at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  The turns of a conversation form a lattice of nodes (turns
read, role written last).  Its arcs are edits with whole-number costs: delete a
turn, insert an empty one, keep one, or give it another role.  An auction finds
the shortest paths: a path grows along arcs that the prices of its nodes make
tight, and shrinks where no arc is tight while the price of its last node rises.
Once the prices have converged, every shortest path consists of tight arcs, and
the alphabetically first one is read off.

Long conversations are cut into segments that are solved apart, for each role
before and after them.  Only these results meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stages import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
SEGMENT_BITS = 6  # 64 turns
# What was written last: nothing, the system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWER = (USER, USER, ASSISTANT, USER)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The edits that end a conversation properly after each of the four.
ENDING = ("", "II", "I", "")
SPACE = r"\x20\x09-\x0D"


class Repair(NamedTuple):
    """What was wrong with each conversation, and its turns after the repair."""

    report: DataFrame
    turns: DataFrame


def _arcs(symbol: str, row: int, role: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, row, role) of each arc from a node, in alphabetical order.

    ``symbol`` is the turn's initial and its fault: b(lank), d(uplicate), t(runcated) or none.
    """
    initial, fault = symbol
    following = FOLLOWER[role]
    arcs = [("D", DELETE, row + 1, role), ("I", INSERT, row, following)]
    if fault in "bd":
        return arcs
    more = TRUNCATED if fault == "t" else 0
    own = INITIALS.get(initial)
    if own == following or (own == SYSTEM and role == NOTHING):
        arcs.append(("K", KEEP + more, row + 1, own))
    return [*arcs, ("R", REROLE + more, row + 1, following)]


def _settle(arcs: list, price: list[list[float]], settled: list[list[bool]], origin: tuple[int, int]) -> None:
    """The auction for one origin: extend or contract its path until it meets a node with a settled price."""
    path = [origin]
    while not settled[path[-1][0]][path[-1][1]]:
        row, role = path[-1]
        best, head = min((cost + price[r][o], (r, o)) for _, cost, r, o in arcs[row][role])
        if best == math.inf:
            price[row][role], settled[row][role] = best, True
            path = path[:-1] or path
        elif price[row][role] < best:
            price[row][role] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(head)
    for row, role in path:
        settled[row][role] = True


@lru_cache(maxsize=20_000)
def shortest_repairs(symbols: str) -> tuple[tuple[int, int, int, str], ...]:
    """(role before, role after, cost, edits) of the cheapest repair of a segment between any two roles.

    Of equally cheap repairs the one whose edits come first in the alphabet counts.
    Origins are taken from the last turn backwards, so each auction starts from
    the converged prices of later turns.  An insertion belongs to the turn after it.
    """
    turns = [symbols[i : i + 2] for i in range(0, len(symbols), 2)]
    arcs = [[_arcs(turn, row, role) for role in range(4)] for row, turn in enumerate(turns)]
    found = []
    for last in range(4):
        # Nothing written, and a system turn written last, are left for good by the next turn.
        lost = [role > last and last < USER for role in range(4)]
        price = [[math.inf if gone else 0 for gone in lost] for _ in turns] + [[0 if role == last else math.inf for role in range(4)]]
        settled = [lost.copy() for _ in turns] + [[True] * 4]
        for row in reversed(range(len(turns))):
            for role in range(4):
                _settle(arcs, price, settled, (row, role))
        for first in range(4):
            if price[0][first] < math.inf:
                row, role, edits = 0, first, []
                while row < len(turns):
                    here = price[row][role]
                    edit, _, row, role = next(a for a in arcs[row][role] if a[1] + price[a[2]][a[3]] == here)
                    edits.append(edit)
                found.append((first, last, price[0][first], "".join(edits)))
    return tuple(found)


def _segments(turns: DataFrame) -> DataFrame:
    """conv_id, segment, symbols of its turns, and the turns themselves, in order."""
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role"]
    # Partitions follow each other in order, and so do the ids given to their rows.
    ordered = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order, "text")
        .select("*", F.monotonically_increasing_id().alias("place"), F.sha2(F.to_json(F.struct("role", "text")), 256).alias("content")),
        "conversations/ordered",
    )
    repeated = (
        ordered.groupBy("conv_id", "content").agg(F.min("place").alias("first"), F.count("*").alias("size")).filter("size > 1").drop("size")
    )
    initial = F.when(F.substring("role", 1, 1).isin(*INITIALS), F.substring("role", 1, 1)).otherwise("x")
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "b")
        .when(F.col("place") > F.col("first"), "d")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "t")
        .otherwise("-")
    )
    row = F.struct("place", F.concat(initial, fault).alias("symbol"), "role", "text")
    return stored(
        ordered.join(repeated, ["conv_id", "content"], "left")
        .groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment"))
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select("conv_id", "segment", F.array_join("rows.symbol", "").alias("symbols"), F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts")),
        "conversations/segments",
    )


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        rows["ways"] = [[dict(zip(("first", "last", "cost", "edits"), way, strict=True)) for way in shortest_repairs(s)] for s in rows["symbols"]]
        yield rows


def chain(segments: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest repair of a conversation, and (role before, edits) of each segment."""
    after = [(len(end) * INSERT, end) for end in ENDING]
    plans = []
    for number, ways in enumerate(reversed(segments)):
        best: list = [(math.inf, "", NOTHING)] * 4
        for first, last, cost, edits in ways:
            ending = after[last][1] if number == 0 else ""
            best[first] = min(best[first], (cost + after[last][0], edits + ending, last))
        plans.append(best)
        after = best
    role, steps = NOTHING, []
    for best in reversed(plans):
        steps.append((role, best[role][1]))
        role = best[role][2]
    return plans[-1][NOTHING][0], steps


def _join_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for conv_id, parts in zip(rows["conv_id"], rows["parts"], strict=True):
            cost, steps = chain([[(w["first"], w["last"], w["cost"], w["edits"]) for w in p["ways"]] for p in parts])
            symbols = "".join(p["symbols"] for p in parts)
            initials, faults = symbols[::2], symbols[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
            plan = [{"segment": p["segment"], "role": role, "edits": edits} for p, (role, edits) in zip(parts, steps, strict=True)]
            counts = [faults.count(fault) for fault in "bdt"]
            found.append((conv_id, *counts, illegal, cost, "".join(edits for _, edits in steps), plan))
        yield pd.DataFrame(found, columns=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "plan"])


def edited(role: int, edits: str, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The turns that ``edits`` make of a segment's turns, after a turn of ``role``."""
    turns, row = [], 0
    for edit in edits:
        following = FOLLOWER[role]
        if edit == "I":
            turns.append((ROLES[following], ""))
        elif edit == "K":
            following = INITIALS[roles[row][0]]
            turns.append((roles[row], texts[row]))
        elif edit == "R":
            turns.append((ROLES[following], texts[row]))
        role = role if edit == "D" else following
        row += edit != "I"
    return turns


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            conv_id, (segment, role, edits, roles, texts) = row.column(0), (c[0].as_py() for c in row.columns[1:])
            turns = edited(role, edits, roles, texts)
            if turns:
                places = range(segment << (SEGMENT_BITS + 2), (segment << (SEGMENT_BITS + 2)) + len(turns))
                ids = pa.concat_arrays([conv_id] * len(turns))
                yield pa.RecordBatch.from_arrays([ids, pa.array(places, pa.int64()), *map(pa.array, zip(*turns, strict=True))], ["conv_id", "place", "role", "text"])


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair conversations given as rows of conv_id, turn, role and text.

    ``report`` has one row per conversation: conv_id, the missing turn numbers
    ``gaps``, the numbers of blank, duplicate and truncated turns (the first
    fault of each counts), illegal neighbours, the cost of the repair and its
    edits as ``audit``.  ``turns`` has conv_id, place, role and text of the
    repaired turns; place rises within a conversation.

    Turns are taken by number, null first, then by role and text.  A null text
    counts as blank, and a null role as one that fits nowhere.  Rows without
    conv_id belong to no conversation and are left out; other columns are
    ignored.  Repeated rows are duplicates.  An empty table gives empty results.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    segments = _segments(turns)
    ways = "ways array<struct<first: int, last: int, cost: long, edits: string>>"
    solved = segments.select("conv_id", "segment", "symbols").mapInPandas(_solve, f"conv_id {id_type}, segment long, symbols string, {ways}")
    plans = stored(
        solved.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("segment", "symbols", "ways"))).alias("parts"))
        .mapInPandas(
            _join_segments,
            f"conv_id {id_type}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "plan array<struct<segment: long, role: int, edits: string>>",
        ),
        "conversations/plans",
    )
    numbers = turns.select("conv_id", "turn").distinct().groupBy("conv_id")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = plans.join(gaps, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    steps = plans.select("conv_id", F.inline("plan"))
    repaired = (
        segments.join(steps, ["conv_id", "segment"])
        .select("conv_id", "segment", "role", "edits", "roles", "texts")
        .mapInArrow(_edit, f"conv_id {id_type}, place long, role string, text string")
    )
    return Repair(report, repaired)
