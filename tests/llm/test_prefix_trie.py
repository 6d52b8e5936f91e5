"""The trie against one built turn by turn in dictionaries, with its conversations spread over many tasks."""

from __future__ import annotations

import hashlib
import random

import pytest

from sensorwatch.llm import prefix_trie as pt
from sensorwatch.llm.digests import joined_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """(depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens) of every node."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        return [path] + [x for c in children.get(path, []) for x in below(c)]

    return {(len(path), min(convs), min(members[path[:-1]]) if path else None, len(convs), len(children.get(path, [])),
             sum(x not in children for x in below(path)), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(path) if x))
            for path, convs in members.items()}


def made_up_talks(count: int) -> dict[int, list[tuple[str, str]]]:
    """Short talks made up for the test: few different turns, many shared openings, copies, and talks within talks."""
    rnd = random.Random(3)
    talks = {i: [(rnd.choice(("user", "bot")), rnd.choice(("a", "bb", "", "dé", "Yes."))) for _ in range(rnd.randrange(7))] for i in range(count)}
    for i in range(count, 2 * count):
        talks[i] = [("user", "Hello")] * rnd.randrange(3) + [("bot", str(rnd.randrange(90)))]
    for i in range(2 * count, 3 * count):
        talks[i] = [("user", "Hello"), ("bot", "What?")]
    return talks


@pytest.mark.parametrize("task_turns", [250_000, 20])
def test_equals_plain_trie(spark, monkeypatch, task_turns):
    monkeypatch.setattr(pt, "TASK_TURNS", task_turns)
    talks = made_up_talks(120)
    rows = [(c, k or None, role, text or None, "clash") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c, "clash") for c in talks] + [(None, "")], "conv_id long, turns string")
    trie = pt.prefix_trie(spark.createDataFrame(rows + [(None, 1, "user", "Nobody's", "")], SCHEMA), ids)
    got = [tuple(r)[1:] for r in trie.nodes.select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(talks)
    depth = {r.conv_id: r.depth for r in trie.ends.join(trie.nodes.select("node", "depth"), "node").collect()}
    assert depth == {c: len(turns) for c, turns in talks.items()}


def test_wide_nodes_change_their_layout():
    rnd = random.Random(2)
    keys = sorted({bytes(rnd.randrange(256) for _ in range(16)) for _ in range(3000)} | {bytes([7] * 15 + [b]) for b in range(60)})
    root = pt.RadixNode(b"", 0)
    for i, key in enumerate(keys):
        pt.insert(root, key, i, 1, i)
    assert len(root.slots) == 256 and len(root.children()) == len({k[0] for k in keys})
    for i, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            node = node.child(key[at])
            assert key.startswith(node.label, at)
            at += len(node.label)
        assert node.least == i


def test_without_conversations(spark):
    trie = pt.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def test_digests_of_long_keys(spark, monkeypatch):
    monkeypatch.setattr("sensorwatch.llm.digests.PIECE_BYTES", 30)
    rows = [(k, p, str(k * p)) for k, size in ((1, 500), (2, 1), (3, 40)) for p in range(size)] + [(4, 0, "")]
    frame = spark.createDataFrame(rows, "key long, place long, text string").repartition(5)
    got = {r.key: r.digest for r in joined_digests(frame, ",").collect()}
    assert got == {k: hashlib.sha256(",".join(t for j, _, t in rows if j == k).encode()).hexdigest() for k in (1, 2, 3, 4)}
