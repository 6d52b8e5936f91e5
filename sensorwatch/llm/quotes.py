"""Quotation linking: conversations rebuilt from messages that quote what they answer.

Leading ``>`` marks give each line its quote level.  Runs of lines of one level are passages; they are
normalised (white space, case) and hashed.  A message's quoted passages of every level meet the passages that others
wrote themselves; the nearest level with a match names the message that is answered, so a reply finds its
conversation even if messages in between are missing.  Two passages can read alike, so the whole of a level, with
the level below it, is tried first against what earlier messages wrote and quoted.  Replies then follow their
parents to the root of the conversation, and each message keeps its own words only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.storage import stored

_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)*)(.*)", re.S)
_INTRODUCTION = re.compile(r"^on\b.*\bwrote:$|^[^\s:]+ wrote:$", re.I)


def passages(text: str) -> list[tuple[int, str]]:
    """(quote level, lines) of each passage; blank lines part passages, lines that introduce a quote go."""
    found: list[tuple[int, list[str]]] = []
    parted = True
    for line in text.splitlines():
        marks, words = _MARKS.fullmatch(line).groups()
        level = marks.count(">")
        if not words.strip() or _INTRODUCTION.match(words.strip()):
            parted = True
            continue
        if parted or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(words.rstrip())
        parted = False
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_hash(*texts: str) -> int:
    """64 bits of a digest of the texts, whatever their case and white space."""
    normal = "\x00".join(" ".join(t.lower().split()) for t in texts)
    return int.from_bytes(hashlib.blake2b(normal.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def parse_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: own words, and (level, whole, hash) of all passages; a whole hash covers a level and the next one."""
    kind = pa.list_(pa.struct([("level", pa.int32()), ("whole", pa.bool_()), ("hash", pa.int64())]))
    for batch in batches:
        own, hashes = [], []
        for text in batch.column("text").to_pylist():
            levels: dict[int, list[str]] = {}
            for level, passage in passages(text or ""):
                levels.setdefault(level, []).append(passage)
            joined = {level: "\n\n".join(parts) for level, parts in levels.items()}
            own.append(joined.get(0, ""))
            hashes.append([{"level": n, "whole": True, "hash": passage_hash(joined[n], joined.get(n + 1, ""))} for n in levels]
                          + [{"level": n, "whole": False, "hash": passage_hash(p)} for n, parts in levels.items() for p in parts])
        yield pa.record_batch([batch.column("id"), pa.array(own, pa.string()), pa.array(hashes, kind)], ["id", "own", "passages"])


def link_quotes(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """Per message: its id, conversation_id, parent_id, depth and own text, in reply order.

    Ids rise with time, so a parent has a smaller id than its reply.  It is found at the nearest quote level that
    holds anything known: the earliest message whose text and quotes are quoted there as a whole; else, of the
    earliest authors of the passages quoted there, the latest.  conversation_id is the id of the message that a chain of parents ends at, depth the
    number of steps to it.  Messages without quotes, or with quotes of nothing known, start a
    conversation; so does an empty one.  Of rows that repeat an id one is kept; rows without an id are left
    out.  Rows are sorted by conversation, depth and id.
    """
    parsed = stored(messages.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
                    .mapInArrow(parse_messages, "id long, own string, passages array<struct<level int, whole boolean, hash long>>"), "messages")
    hashed = parsed.select("id", F.inline("passages"))
    authors = hashed.where("level = 0").groupBy("whole", "hash").agg(F.min("id").alias("author"))
    met = hashed.where("level > 0").join(authors, ["whole", "hash"]).where("author < id")
    nearest = F.min(F.struct("level", (~F.col("whole")).alias("part"), (-F.col("author")).alias("latest")))
    parents = met.groupBy("id").agg((-nearest["latest"]).alias("parent"))

    # each round doubles the distance that a message looks up: its ancestor's ancestor; roots end it
    ids = parsed.select("id").distinct()
    up = stored(ids.join(parents, "id", "left").select(
        "id", F.col("parent").alias("parent_id"), F.coalesce("parent", "id").alias("root"),
        F.col("parent").isNotNull().cast("long").alias("depth"), F.col("parent").isNull().alias("done")), "replies")
    while not up.where("not done").isEmpty():
        above = up.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        further = up.where("not done").join(above, "root").select(
            "id", "parent_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"))
        up = stored(up.where("done").unionByName(further), "replies")
    texts = parsed.select("id", "own").dropDuplicates(["id"])
    return texts.join(up, "id").select(F.col("id").alias(id_column), F.col("root").alias("conversation_id"), "parent_id", "depth",
                                       F.col("own").alias("text")).orderBy("conversation_id", "depth", id_column)
