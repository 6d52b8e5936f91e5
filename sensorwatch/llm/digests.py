"""SHA-256 digests over the ordered texts of each key, however many rows a key has."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20


def joined_digests(rows: DataFrame, separator: str) -> DataFrame:
    """(key, digest) from ``rows`` (key, place, text): the SHA-256, in lowercase hex, of a key's texts in the order of
    their places, with ``separator`` between them.

    Rows are first sorted by key and place over all tasks, which join neighbours to pieces; so a key with very
    many rows reaches the task that hashes it as few pieces, read one after another.  Places of a key differ.  ``rows`` is
    read twice.
    """
    between = separator.encode()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = place = None
        texts, size = [], 0
        for batch in batches:
            done = []
            for k, p, text in zip(*(c.to_pylist() for c in batch.columns)):
                if texts and (k != key or size > PIECE_BYTES):
                    done.append((key, place, between.join(texts)))
                    texts, size = [], 0
                if not texts:
                    key, place = k, p
                texts.append(text)
                size += len(text)
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), schema)], names)
        if texts:
            yield pa.record_batch([pa.array([c], t) for c, t in zip((key, place, between.join(texts)), schema)], names)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for k, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if state is None or k != key:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = k, hashlib.sha256(text)
                else:
                    state.update(between)
                    state.update(text)
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), (schema[0], pa.string()))], ["key", "digest"])
        if state is not None:
            yield pa.record_batch([pa.array([key], schema[0]), pa.array([state.hexdigest()])], ["key", "digest"])

    rows = rows.select("key", F.col("place").cast("long").alias("place"), F.col("text").cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema, names = [pa.int64() if kind == "bigint" else pa.string(), pa.int64(), pa.binary()], ["key", "place", "text"]
    joined = (rows.repartitionByRange("key", "place").sortWithinPartitions("key", "place")
              .mapInArrow(pieces, f"key {kind}, place long, text binary"))
    return joined.repartition("key").sortWithinPartitions("key", "place").mapInArrow(digests, f"key {kind}, digest string")
