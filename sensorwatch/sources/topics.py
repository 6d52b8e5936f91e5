"""Message topics: Kafka envelopes, or the same envelope stored as Parquet.

A record is identified by (topic, partition, offset).  Brokers deliver at least
once, so the same record may arrive twice; ``distinct_records`` keeps one copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.schemas import ENVELOPE_SCHEMA

RECORD_KEY: tuple[str, ...] = ("topic", "partition", "offset")


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """A topic captured as Parquet with the Kafka envelope columns."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_envelopes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet envelope capture from its first file on (the earliest offset).

    ``path`` is a folder of capture files or a single file.  New files appended to the
    folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    bare = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(bare):
        folder, name = os.path.split(bare.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics (needs the spark-sql-kafka connector on the classpath)."""
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", subscribe)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def widen_small_scan(df: DataFrame, key: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Spread a scan with fewer splits than cores over all cores, hash-partitioned by record key.

    Parsing is the costly step and runs where the scan lands.  A capture stored in a few
    row groups would otherwise parse in a few tasks; partitioning by the record key lets the
    later de-duplication reuse this exchange.  Large inputs already have many splits and
    are left as they are, so no raw bytes are shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *key)


def distinct_records(df: DataFrame, key: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """One row per record; repeated deliveries of a record are identical, so any copy will do.

    Call this after projecting to the columns a job needs, so the shuffle on the
    record key moves parsed fields rather than raw message bytes.
    """
    return df.dropDuplicates(list(key))


def message_id(topic: str = "topic", partition: str = "partition", offset: str = "offset"):
    """Stable record id ``topic:partition:offset``; it survives retries and repartitioning."""
    return F.concat_ws(":", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))
