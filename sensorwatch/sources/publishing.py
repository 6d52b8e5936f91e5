"""Publishing messages (key, value, topic) to Kafka topics, or to a topic kept as Parquet files."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.session import materialize, scratch_path
from sensorwatch.sources.topics import read_envelopes

# A message counts as published when all replicas have it.  Sends are repeated until the timeout, without doubles.
KAFKA_DELIVERY = {"kafka.acks": "all", "kafka.enable.idempotence": "true", "kafka.retries": "2147483647",
                  "kafka.delivery.timeout.ms": "600000"}


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Send every message and wait until all replicas have it; a message that can't be sent fails the job.

    Needs the Kafka connector.  ``options`` are further options of its writer.
    """
    (messages.select("key", "value", "topic").write.format("kafka")
     .options(**KAFKA_DELIVERY | {"kafka.bootstrap.servers": bootstrap_servers} | (options or {})).save())


def publish_to_capture(messages: DataFrame, folder: str, partitions: int = 3) -> None:
    """Append the messages to a topic kept in ``folder`` as Parquet files with the columns of a Kafka record.

    Offsets go on from the last ones of each topic partition; other columns of ``messages`` are kept
    beside them.  The files appear when all tasks have written theirs, so a job that fails publishes nothing.  One job
    at a time may publish to a folder.
    """
    spark = messages.sparkSession
    spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
                          ).write.mode("append").parquet(folder)
    # the same rows in the same tasks, however often they are read
    held = materialize(messages).withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id() % (1 << 33)})
    counts = held.groupBy("topic", "_task").agg(F.count("*").alias("n"), F.min("_row").alias("low"), F.max("_row").alias("high")).collect()
    last = {(r.topic, r.partition): r.last for r in read_envelopes(spark, folder).groupBy("topic", "partition").agg(
        F.max("offset").alias("last")).collect()}
    starts = []
    for topic in {r.topic for r in counts}:
        for partition in range(partitions):
            tasks = sorted((r for r in counts if r.topic == topic and r["_task"] % partitions == partition), key=lambda r: r["_task"])
            base = last.get((topic, partition), -1) + 1
            sizes = [r.high - r.low + 1 for r in tasks]  # a task may hold rows of several topics
            starts += [(topic, r["_task"], partition, base + before - r.low) for r, before in zip(tasks, accumulate(sizes, initial=0))]
    if not starts:
        return
    places = spark.createDataFrame(starts, "topic string, _task int, partition int, start long")  # one row a task and topic
    (held.join(F.broadcast(places), ["topic", "_task"]).withColumns({
        "offset": F.col("start") + F.col("_row"), "timestamp": F.current_timestamp(), "timestampType": F.lit(0)})
     .drop("_task", "_row", "start").write.mode("append").parquet(folder))


def published(messages: DataFrame, bootstrap_servers: str | None = None) -> DataFrame:
    """The messages once they are published: to the Kafka cluster at ``bootstrap_servers``, else to a topic folder of this run."""
    if bootstrap_servers:
        messages = materialize(messages)
        publish_to_kafka(messages, bootstrap_servers)
        return messages
    folder = scratch_path(messages.sparkSession, "topic")
    publish_to_capture(messages, folder)
    return messages.sparkSession.read.schema(messages.schema).parquet(folder)
