"""Cheapest edits against a search through all of them, and whole repairs of made-up conversations."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from sensorwatch.llm import structure_repair as sr

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def searched(rows: str) -> tuple[int, str]:
    """(cost, edits) by trying edit lists in the order of cost, then of their initials, until one gives a well-formed result."""
    todo = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(todo)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        options = [("I", 2, at, "u"), ("I", 2, at, "a")]
        if at < len(rows):
            row, low = rows[at], rows[at].lower()
            options.append(("D", 3, at + 1, ""))
            if row != "d":
                more = row.isupper()
                options += [("K", more, at + 1, low), ("R", 2 + more, at + 1, "u"), ("R", 2 + more, at + 1, "a")]
        for edit, price, to, role in options:
            heapq.heappush(todo, (cost + price, edits + edit, to, roles + role))


def test_cheapest_edits_equal_a_full_search():
    rnd = random.Random(4)
    cases = ["", "s", "u", "a", "d", "x", "ss", "su", "sS", "uu", "aa", "ua", "au"] + [
        "".join(rnd.choice("uuuaaasxdUASX") for _ in range(rnd.randrange(7))) for _ in range(250)]
    for rows in cases:
        assert sr.cheapest_edits(rows) == searched(rows), rows


def test_long_conversation_keeps_its_rules():
    rnd = random.Random(6)
    rows = "".join(rnd.choice("uuaasxdUA") for _ in range(5003))
    cost, edits = sr.cheapest_edits(rows)
    assert len(edits.replace("I", "")) == len(rows)
    kept = [rows[k] for k, e in enumerate(edits.replace("I", "")) if e != "D"]
    assert "d" not in kept
    assert cost == 2 * edits.count("I") + 2 * edits.count("R") + 3 * edits.count("D") + sum(r.isupper() for r in kept)


def test_repairs_whole_conversations(spark):
    # Conversations made up for the test, with each kind of fault.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes!  \n"), (1, 2, "assistant", "Yes!  \n"),
            (1, 5, "user", "Why"), (1, None, "user", " \t"),
            (2, 3, "assistant", "I begin."), (2, 4, None, None), (3, 1, "tool", "42."), (None, 1, "user", "Nobody's.")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    result = sr.repair_conversations(frame, spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long"))
    audits = {r.conv_id: r[1:] for r in result.audits.collect()}
    # n_rows, gaps, blank, duplicate, truncated, illegal, cost, audit
    assert audits == {1: (6, 2, 1, 1, 1, 2, 9, "DKKKDD"), 9: (0, 0, 0, 0, 0, 0, 0, "")}
    everything = sr.repair_conversations(frame)
    assert {r.conv_id: (r.cost, r.audit) for r in everything.audits.collect()} == {1: (9, "DKKKDD"), 2: (5, "IKD"), 3: (3, "D")}
    text = sorted((r.conv_id, r.step, r.role, r.text) for r in everything.edits.where("edit <> 'D'").collect())
    assert text == [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Yes!  \n"),
                    (2, 0, "user", ""), (2, 1, "assistant", "I begin.")]


@pytest.mark.parametrize("ids", [[], [(5,)]])
def test_without_rows(spark, ids):
    result = sr.repair_conversations(spark.createDataFrame([], SCHEMA), spark.createDataFrame(ids, "conv_id long"))
    assert result.audits.count() == len(ids) and result.edits.count() == 0
