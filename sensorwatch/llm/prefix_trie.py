"""The prefix trie of conversations: which openings conversations share, and what encoding them once would save.

Every distinct turn (role and text) gets an id of 16 bytes, so a conversation is a byte string and conversations with the
same first turns have the same first bytes.  The strings are sorted over all tasks, and each task builds an adaptive radix
tree of its range: nodes change their layout as children are added, and bytes without a branch are one edge.
Only depths that are a whole number of turns become nodes of the result.

A node near the border of a range can have members in several tasks.  How many turns the last string of a range shares with
the first one of the next says which nodes those are and what the tasks count twice; their parts are then added up.  So a
first turn that a third of all conversations share, or as many copies of one conversation, is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.storage import stored
from sensorwatch.session import materialize

TURN_BYTES = 16
TASK_TURNS = 250_000  # about as many turns are in one task's tree at most, unless one conversation has more
SENT_ROWS = 1 << 16

_PIECE = ("part int, shared boolean, waits boolean, node string, parent string, depth long, conv_id long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long")


class Trie(NamedTuple):
    """``nodes``: node, depth, conv_id (its smallest member), parent_conv_id, n_convs, n_children, n_leaves, saved_tokens.
    ``ends``: (conv_id, node), the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class RadixNode:
    """A node of an adaptive radix tree over byte strings.

    ``label`` holds the bytes that lead here from the parent.  Up to 16 children are found by a search among their first
    bytes, up to 48 through an index of 256 slot numbers, more directly by the byte.
    """

    __slots__ = ("label", "keys", "slots", "members", "least", "example")

    def __init__(self, label: bytes, example: int):
        self.label, self.example = label, example
        self.keys, self.slots = bytearray(), []
        self.members, self.least = 0, None  # of the strings that end here

    def child(self, byte: int) -> RadixNode | None:
        if len(self.slots) <= 16:
            at = self.keys.find(byte)
            return self.slots[at] if at >= 0 else None
        if len(self.slots) <= 48:
            return self.slots[self.keys[byte] - 1] if self.keys[byte] else None
        return self.slots[byte]

    def put(self, node: RadixNode) -> None:
        """Add a child, or replace the one with the same first byte."""
        byte, size = node.label[0], len(self.slots)
        if size > 48:
            self.slots[byte] = node
        elif size <= 16 and (at := self.keys.find(byte)) >= 0:
            self.slots[at] = node
        elif size > 16 and self.keys[byte]:
            self.slots[self.keys[byte] - 1] = node
        elif size < 16:
            self.keys.append(byte)
            self.slots.append(node)
        else:
            if size == 16:
                index = bytearray(256)
                for slot, key in enumerate(self.keys):
                    index[key] = slot + 1
                self.keys = index
            self.slots.append(node)
            self.keys[byte] = size + 1
            if size == 48:
                self.slots = [self.slots[slot - 1] if slot else None for slot in self.keys]

    def children(self) -> list[RadixNode]:
        return [node for node in self.slots if node is not None]


def common_bytes(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    return int(np.argmax(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)))


def insert(root: RadixNode, key: bytes, example: int, members: int, least: int) -> None:
    """Add ``members`` equal strings, the smallest id of which is ``least``."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            below = RadixNode(key[at:], example)
            node.put(below)
        elif not key.startswith(below.label, at):
            same = common_bytes(key[at:at + len(below.label)], below.label)
            above = RadixNode(below.label[:same], below.example)
            below.label = below.label[same:]
            above.put(below)
            node.put(above)
            below = above
        node, at = below, at + len(below.label)
    node.members += members
    node.least = least if node.least is None else min(least, node.least)


def tree_rows(root: RadixNode, lengths: list[np.ndarray]) -> Iterator[list]:
    """[node, parent, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens] of every whole-turn depth.

    ``lengths`` holds the code points of each turn of the strings that nodes name as their example.
    """
    order, todo = [], [(root, 0, -1)]
    while todo:
        node, start, above = todo.pop()
        order.append((node, start, above))
        todo += [(child, start + len(node.label), len(order) - 1) for child in node.children()]
    n, least, leaves, saved, tops = ([0] * len(order) for _ in range(5))  # tops: the uppermost whole-turn nodes below
    levels: list[range] = [range(0)] * len(order)
    below: list[list] = [[] for _ in order]
    rows = [None] * len(order)
    for k in range(len(order) - 1, -1, -1):
        node, start, above = order[k]
        stop = start + len(node.label)
        n[k] = node.members + sum(n[c] for c in below[k])
        least[k] = min([least[c] for c in below[k]] + ([node.least] if node.members else []))
        tops[k] = sum(tops[c] for c in below[k])
        leaves[k] = sum(leaves[c] for c in below[k]) or 1
        saved[k] = sum(saved[c] for c in below[k])
        levels[k] = range(start // TURN_BYTES + 1 if k else 0, stop // TURN_BYTES + 1)
        own = []
        for depth in reversed(levels[k]):
            if depth:
                saved[k] += (n[k] - 1) * int(lengths[node.example][depth - 1])
            own.append((depth, tops[k], saved[k]))
            tops[k] = 1
        rows[k] = own[::-1]
        below[k] = None
        if above >= 0:
            below[above].append(k)
    last: list = [None] * len(order)  # of each tree node: hash state, id and smallest member of the nearest whole-turn node
    for k, (node, start, above) in enumerate(order):
        state, parent, parent_conv = (hashlib.sha256(), None, None) if above < 0 else last[above]
        state, done = state.copy(), start
        for depth, children, tokens in rows[k]:
            stop = depth * TURN_BYTES
            state.update(node.label[done - start:stop - start])
            name, done = state.hexdigest()[:2 * TURN_BYTES], stop
            yield [name, parent, depth, least[k], parent_conv, n[k], children, leaves[k], tokens]
            parent, parent_conv = name, least[k]
        state.update(node.label[done - start:])
        last[k] = (state, parent, parent_conv)


def path_names(key: bytes, turns: int) -> list[str]:
    """Names of the nodes on the first ``turns`` turns of ``key``, the root first."""
    state, out = hashlib.sha256(), []
    for depth in range(turns + 1):
        state.update(key[(depth - 1) * TURN_BYTES:depth * TURN_BYTES] if depth else b"")
        out.append(state.hexdigest()[:2 * TURN_BYTES])
    return out


def range_rows(table: pa.Table, part: int, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The rows of one sorted range, whose first string shares ``before`` turns with the range before it and whose last one
    shares ``after`` turns with the range after it (-1: there is none)."""
    keys, ids, lengths = table.column("key"), table.column("conv_id").to_numpy(), table.column("lengths")
    root, examples, start = RadixNode(b"", 0), [], 0
    names = keys.to_pylist()
    for stop in range(1, len(names) + 1):
        if stop == len(names) or names[stop] != names[start]:
            examples.append(lengths[start].values.to_numpy())
            insert(root, names[start], len(examples) - 1, stop - start, int(ids[start:stop].min()))
            start = stop
    first, last = path_names(names[0], before), path_names(names[-1], after)
    seen = np.concatenate([[0], examples[0][:max(before, 0)]]).astype(np.int64)
    again = dict(zip(first, (int(v) for v in seen[::-1].cumsum()[::-1])))  # code points counted by the range before
    shared = {*first, *last}
    goes_on = after == len(names[-1]) // TURN_BYTES
    out = []
    for row in tree_rows(root, examples):
        name, parent, depth = row[:3]
        if name in again:
            row[8] += again[name]
            row[6] -= depth < before
        if goes_on and depth <= after and last[depth] == name:
            row[7] -= 1
        waits = parent in shared
        out.append([part, name in shared, waits, *row[:4], None if waits else row[4], *row[5:]])
        if len(out) == SENT_ROWS:
            yield _batch(out)
            out = []
    if out:
        yield _batch(out)


def _batch(rows: list) -> pa.RecordBatch:
    names = [field.split()[0] for field in _PIECE.split(", ")]
    kinds = [pa.int32(), pa.bool_(), pa.bool_(), pa.string(), pa.string()] + [pa.int64()] * 7
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, key, lengths): the ids of a conversation's turns in order, and the code points of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    name = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"), name.alias("name"), F.length(text).alias("length"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    in_order = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return in_order.select("conv_id", F.unhex(F.array_join("turns.name", "")).alias("key"), F.col("turns.length").alias("lengths"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    A conversation's rows are in the order of turn, unknown ones first; rows with the same turn are all kept, in an order that
    depends on their contents only.  A null role or text is empty, rows without conv_id are left out.  ``conversations``
    (conv_id) may name more conversations, which end at the root if they have no turns.  Without any
    conversation there is no node.  A task holds 16 bytes a turn, never texts.
    """
    keys = stored(conversation_keys(turns, conversations), "conversation-keys")
    spark = keys.sparkSession
    name = F.substring(F.sha2("key", 256), 1, 2 * TURN_BYTES)
    ends = keys.select("conv_id", name.alias("node"))
    size = keys.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_TURNS))
    ranges = materialize(keys.repartitionByRange(tasks, "key", "conv_id").sortWithinPartitions("key", "conv_id")
                         ).withColumn("part", F.spark_partition_id())
    borders = materialize(ranges.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")))
    parts = sorted(row.part for row in borders.select("part").collect())
    following = spark.createDataFrame(list(zip(parts, parts[1:])), "part int, next int")
    pairs = following.join(borders.select("part", "high"), "part").join(
        borders.select(F.col("part").alias("next"), "low"), "next").select("part", "next", "high", "low")

    def compare(batches):
        for batch in batches:
            same = [common_bytes(a, b) // TURN_BYTES for a, b in zip(batch.column("high").to_pylist(), batch.column("low").to_pylist())]
            yield pa.record_batch([batch.column("part"), batch.column("next"), pa.array(same, pa.int32())], ["part", "next", "turns"])

    met = pairs.mapInArrow(compare, "part int, next int, turns int").collect()  # three numbers a task
    after, before = {r.part: r.turns for r in met}, {r.next: r.turns for r in met}

    def build(batches):
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            part = table.column("part")[0].as_py()
            yield from range_rows(table, part, before.get(part, -1), after.get(part, -1))

    pieces = stored(ranges.select("conv_id", "key", "lengths", "part").mapInArrow(build, _PIECE), "trie-pieces")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns = ["node", "depth", "conv_id", "parent_conv_id", *counts]
    shared = pieces.where("shared")
    whole = stored(shared.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                              *(F.sum(c).alias(c) for c in counts)), "shared-nodes")
    heads = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # children find their parent among the shared nodes of their own range, so the root's children stay spread
    near = shared.select("part", F.col("node").alias("parent")).join(heads, "parent")
    below = pieces.where("waits and not shared").drop("parent_conv_id").join(near, ["part", "parent"])
    nodes = (pieces.where("not waits and not shared").select(*columns).unionByName(below.select(*columns))
             .unionByName(whole.join(heads, "parent", "left").select(*columns)))
    return Trie(nodes, ends)
