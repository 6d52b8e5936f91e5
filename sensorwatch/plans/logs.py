"""Log and media-topic jobs: structured documents, search, error spikes, mirroring, delivery quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.text import decode_utf8
from sensorwatch.operators import detectors as det
from sensorwatch.operators.delivery import delivery_report
from sensorwatch.operators.logs import format_logs as structure_logs
from sensorwatch.operators.logs import is_error_log, search, write_documents
from sensorwatch.schemas import LOG_TOPICS, MEDIA_TOPICS
from sensorwatch.session import ensure_utc, materialize, scratch_path
from sensorwatch.sources.tables import read_table
from sensorwatch.sources.topics import distinct_records, widen_small_scan


def raw_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return widen_small_scan(read_table(spark, data_dir, "raw_messages"))


def log_documents(spark: SparkSession, data_dir: str, topics=LOG_TOPICS) -> DataFrame:
    """Structured documents, one per distinct record; parsed before the de-duplication so later
    filters stay above it and never repeat the parse."""
    env = raw_topics(spark, data_dir).where(F.col("topic").isin(*topics))
    return distinct_records(structure_logs(env), ("log_id",))


def format_logs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw log messages of the log topics as structured documents (time, type, host, level, message).

    The documents are also added to ``output`` as JSON lines, one folder per day.
    """
    ensure_utc(spark)
    docs = materialize(log_documents(spark, data_dir))
    write_documents(docs, output or scratch_path(spark, "log-documents"))
    return docs


def search_logs(spark: SparkSession, data_dir: str, terms=("pump", "ERROR"),
                start: dt.datetime = dt.datetime(2026, 3, 9), end: dt.datetime = dt.datetime(2026, 3, 16),
                k: int = 20) -> DataFrame:
    """The newest ``k`` logs in ``[start, end)`` holding every term as a word, ignoring case."""
    ensure_utc(spark)
    return search(log_documents(spark, data_dir), list(terms), start, end, k)


def log_error_spikes(spark: SparkSession, data_dir: str, high: int = 10) -> DataFrame:
    """Error logs per hour on the ``logs`` topic, silent hours included, hours above ``high`` marked."""
    ensure_utc(spark)
    docs = log_documents(spark, data_dir, topics=("logs",))
    hours = docs.select(F.date_trunc("hour", "ts").alias("hour_start"),
                        is_error_log(F.col("level"), F.col("type")).cast("long").alias("_err"))
    per_hour = hours.groupBy("hour_start").agg(F.sum("_err").alias("events"))
    filled = det.fill_periods(per_hour, [], low=None, high=None, period="hour")
    return filled.select("hour_start", F.col("events").alias("errors"), (F.col("events") > high).alias("spike"))


def mirror_records(env: DataFrame) -> DataFrame:
    return distinct_records(env.where(F.col("topic").isin(*MEDIA_TOPICS))).select(
        "topic", "partition", "offset", "timestamp", decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"))


def mirror_media_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the images, logs and audio topics with key and value as text (batch view)."""
    ensure_utc(spark)
    return mirror_records(raw_topics(spark, data_dir))


def topic_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries and producer-time lateness per topic and partition of all three topic captures."""
    ensure_utc(spark)
    cols = ["topic", "partition", "offset", "timestamp"]
    env = (read_table(spark, data_dir, "device_messages").select(*cols)
           .unionByName(read_table(spark, data_dir, "plant_messages").select(*cols))
           .unionByName(raw_topics(spark, data_dir).select(*cols)))
    return delivery_report(env)


# SQL statement of the same result over tables registered under their names, used to cross-check the job.
TOPIC_DELIVERY_REPORT_SQL = """
WITH env AS (
  SELECT topic, "partition", "offset", "timestamp" FROM device_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM plant_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM raw_messages),
rec AS (
  SELECT topic, "partition", "offset", count(*) AS copies, max("timestamp") AS ts FROM env GROUP BY ALL),
run AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM rec),
lat AS (SELECT *, (epoch_us(prev_max) - epoch_us(ts)) / 1e6 AS late_s FROM run)
SELECT topic, "partition", sum(copies) AS deliveries, count(*) AS records, sum(copies) - count(*) AS repeats,
       count(*) FILTER (WHERE late_s > 600) AS late_records, greatest(coalesce(max(late_s), 0), 0) AS max_lateness_s,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM lat GROUP BY ALL
"""
