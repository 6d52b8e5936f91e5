"""Running streaming jobs: triggers, checkpoints and idempotent micro-batch writes.

Every job reads its topic from the earliest offset and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off.  Micro-batch writes are
keyed by the batch id: a retried batch overwrites exactly what its first attempt wrote.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch"
PACK_CHARACTERS = 1 << 20  # of text to a pack; a longer line has one of its own
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so large keyed state spills to local disk and checkpoints incrementally."""
    try:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", DEFAULT_STATE_STORE)
    except Exception:
        pass


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start ``foreachBatch(handler)``; ``available_now`` processes what exists, then stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Idempotent micro-batch write: partitions ``(*partition_cols, _batch=batch_id)`` are replaced."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols, BATCH).parquet(path))


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``write_batch`` has written to ``path``: the columns of ``schema`` and the batch id.

    Without any row yet, when no folder or no file is there, the table is empty.
    """
    known = T.StructType([f for f in schema if f.name != BATCH] + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(known).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], known)


def stream_output(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of ``write_batch`` as a stream with the columns of ``schema``.

    Start it when the stream that writes has ended: files of a batch that is written again would count twice.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def packed_lines(rows: Iterable[tuple[str]]) -> Iterator[bytes]:
    """The lines of rows of one text, joined and compressed in packs."""
    held, size = [], 0
    for line, in rows:
        held.append(line)
        size += len(line)
        if size >= PACK_CHARACTERS:
            yield zlib.compress("\n".join(held).encode())
            held, size = [], 0
    if held:
        yield zlib.compress("\n".join(held).encode())


def print_records(records: DataFrame) -> None:
    """Print every record whole, as a line of JSON.

    All text of the records goes through the driver.  Tasks compress it first, side by side, and the driver holds one partition of
    packs at a time.
    """
    packs = records.select(F.to_json(F.struct("*"))).rdd.mapPartitions(packed_lines).persist(StorageLevel.DISK_ONLY)
    try:
        packs.count()
        for pack in packs.toLocalIterator():
            print(zlib.decompress(pack).decode())
    finally:
        packs.unpersist()
