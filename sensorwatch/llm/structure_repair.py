"""Repair of conversations with blank, repeated or missing turns, by the cheapest edits.

A repaired conversation may open with a system turn, then user and assistant take turns and the assistant has the last
word; it may also be empty.  Rows are kept (0), given the role that is due (2), deleted (3) or inserted without text (2).  Blank
and repeated rows have to go, and a truncated row that stays costs 1.  Of equally cheap lists of edits the one
with the least initials (D, I, K, R) in ASCII order is taken.

What the rest of a conversation costs depends on the speaker before it only: four costs a row.  They are computed from the
last row to the first, but stored only at every so many rows, about the square root of their number.  The walk
forward computes each block's costs again from its checkpoint and takes the least edit that loses nothing.
A task holds one letter for each row of a conversation, never texts.
"""

from __future__ import annotations

from functools import cache
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.llm.storage import stored

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
BLANKS = " \t\n\x0b\x0c\r"
SENT_ROWS = 1 << 16

# States: nothing said yet, after a system, a user, an assistant turn; and the state after the speaker who is due.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

Costs = tuple[int, int, int, int]
AT_END: Costs = (0, 2 * INSERT, INSERT, 0)


class Repair(NamedTuple):
    """``audits``: conv_id, n_rows, gaps, blank, duplicate, truncated, illegal, cost, audit (the edits' initials).
    ``edits``: conv_id, step, edit, turn, role, text; without the deleted rows (edit D) it is the repaired text."""

    audits: DataFrame
    edits: DataFrame


def moves(row: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, its cost, next state) for one row, in ASCII order.  A row is the initial of its role, upper case if it is
    truncated, or x for other roles; d has to be deleted."""
    out = [("D", DELETE, state)]
    if row == "d":
        return out
    extra, speaker = TRUNCATED * row.isupper(), SPEAKERS.get(row.lower())
    if speaker == DUE[state] or (speaker == SYSTEM and state == START):
        out.append(("K", extra, speaker))
    return out + [("R", REROLE + extra, DUE[state])]


@cache
def costs_before(row: str, after: Costs) -> tuple[Costs, int]:
    """What this row and all later ones cost at least from each state, as (costs above the least one, the least one)."""
    own = [min(cost + after[to] for _, cost, to in moves(row, state)) for state in range(4)]
    for state in (USER, ASSISTANT, USER, START, SYSTEM):
        own[state] = min(own[state], INSERT + own[DUE[state]])
    least = min(own)
    return tuple(c - least for c in own), least


@cache
def edits_at(row: str, after: Costs, state: int) -> tuple[str, int]:
    """The least edits up to this row that are on a cheapest way, and the state they lead to."""
    here, least = costs_before(row, after)
    for edit, cost, to in moves(row, state)[:1]:  # D comes before I
        if cost + after[to] == here[state] + least:
            return edit, to
    if INSERT + here[DUE[state]] == here[state]:
        edits, to = edits_at(row, after, DUE[state])
        return "I" + edits, to
    return next((edit, to) for edit, cost, to in moves(row, state) if cost + after[to] == here[state] + least)


def cheapest_edits(rows: str) -> tuple[int, str]:
    """(cost, initials of the edits) for a conversation, one letter a row."""
    step = isqrt(len(rows)) + 1
    checkpoints, costs, total = {}, AT_END, 0
    for at in range(len(rows) - 1, -1, -1):
        if (at + 1) % step == 0 or at == len(rows) - 1:
            checkpoints[at // step] = costs
        costs, least = costs_before(rows[at], costs)
        total += least
    total += costs[START]
    state, edits = START, []
    for block in range(len(checkpoints)):
        held = rows[block * step:(block + 1) * step]
        after = [checkpoints[block]]
        for row in held[:0:-1]:
            after.append(costs_before(row, after[-1])[0])
        for row, costs in zip(held, reversed(after)):
            edit, state = edits_at(row, costs, state)
            edits.append(edit)
    while AT_END[state]:
        edits.append("I")
        state = DUE[state]
    return total, "".join(edits)


def _plans(batches):
    for batch in batches:
        found = [cheapest_edits(rows) for rows in batch.column("rows").to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())],
                              [*batch.schema.names, "cost", "audit"])


def _steps(batches):
    """One row an edit: its step, the place of the row it applies to (none for an insert) and the role that is due."""
    for batch in batches:
        for conv, audit, rows in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "rows"))):
            edit = np.frombuffer(audit.encode(), np.uint8)
            place = np.cumsum(edit != ord("I"))
            stays = np.flatnonzero(edit != ord("D"))
            opens = len(stays) and edit[stays[0]] == ord("K") and rows[place[stays[0]] - 1] in "sS"
            turn = np.cumsum(edit != ord("D")) - 1 - bool(opens)
            for part in range(0, len(edit), SENT_ROWS):
                cut = slice(part, part + SENT_ROWS)
                yield pa.record_batch([
                    pa.array(np.full(len(edit[cut]), conv, np.int64)), pa.array(np.arange(len(edit))[cut]), pa.array(list(audit[cut])),
                    pa.array(place[cut], mask=edit[cut] == ord("I")), pa.array(np.where(turn[cut] % 2, "assistant", "user"))],
                    ["conv_id", "step", "edit", "place", "due"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> Repair:
    """The faults of every conversation of ``turns`` (conv_id, turn, role, text) and its cheapest edits.

    Rows are in the order of turn, unknown ones first, then of role and text.  A row's first fault counts: blank
    (no text but blanks), duplicate (role and text were there before), truncated (the text doesn't end in ``.``, ``!`` or ``?``).
    gaps counts the turns missing between the first and the last, illegal the neighbours that may not follow each
    other.  A null role or text is empty, rows without conv_id are left out.  ``conversations`` (conv_id) may
    name more conversations; without rows they have no faults and no edits.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text).where("conv_id is not null")
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial, ending = F.substring("role", 1, 1), F.rtrim("text", F.lit(BLANKS))
    placed = rows.select(
        "*", F.row_number().over(in_order).cast("long").alias("place"), F.lag(initial).over(in_order).alias("previous"), F.lag("turn").over(in_order).alias("turn_before"),
        (ending == "").alias("blank"), F.substring(ending, -1, 1).isin(".", "!", "?").alias("ends"), F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("said"))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(repeated, "duplicate").when(~F.col("ends"), "truncated")
    letter = F.when(initial.isin(*SPEAKERS), initial).otherwise("x")
    judged = stored(placed.withColumn("fault", fault).select(
        "conv_id", "place", "turn", "role", "text", "fault",
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
        (F.col("previous").isNotNull() & ~F.concat("previous", initial).isin("su", "ua", "au")).alias("illegal"),
        F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter")), "judged-turns")
    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    faults = judged.groupBy("conv_id").agg(
        F.count("*").alias("n_rows"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"),
        F.array_join(F.array_sort(F.collect_list(F.struct("place", "letter")))["letter"], "").alias("rows"))
    plans = stored(faults.mapInArrow(_plans, "conv_id long, n_rows long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                             "rows string, cost long, audit string"), "repair-plans")
    steps = plans.select("conv_id", "audit", "rows").mapInArrow(_steps, "conv_id long, step long, edit string, place long, due string")
    edits = steps.join(judged.select("conv_id", "place", "turn", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "step", "edit", "turn", F.when(F.col("edit").isin("I", "R"), F.col("due")).otherwise(F.col("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    audits = plans.drop("rows")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        audits = ids.join(audits, "conv_id", "left").fillna(0).fillna("")
    return Repair(audits, edits)
