"""Multimodal fusion: windows in which device, plant and log detectors agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators.network import DenseNetwork
from sensorwatch.operators.plant import accepted, parse_plant_messages
from sensorwatch.operators.telemetry import with_json_object
from sensorwatch.plans.device import deployed_network, device_envelopes, score_readings, valid_readings
from sensorwatch.session import ensure_utc
from sensorwatch.sources.tables import read_table
from sensorwatch.sources.topics import distinct_records, widen_small_scan

KINDS = ("device", "plant", "logs")
SIGNAL_COLUMNS = ("kind", "topic", "partition", "offset", "ts")


def device_signals(env: DataFrame, net: DenseNetwork) -> DataFrame:
    scored = score_readings(valid_readings(env), net)
    hits = scored.where(F.col("prediction") != 0)
    return hits.select(F.lit("device").alias("kind"), "topic", "partition", "offset", F.col("timestamp").alias("ts"))


def plant_signals(env: DataFrame, dedupe: bool = True) -> DataFrame:
    parsed = parse_plant_messages(env).drop("raw_value")
    ok = accepted(distinct_records(parsed) if dedupe else parsed)
    hits = ok.where((F.col("Normal_Attack") == "Attack") & F.col("reading_time").isNotNull())
    return hits.select(F.lit("plant").alias("kind"), "topic", "partition", "offset", F.col("reading_time").alias("ts"))


def log_signals(env: DataFrame, dedupe: bool = True) -> DataFrame:
    parsed = with_json_object(env.where(F.col("topic") == "logs"), ["type"])
    is_error = F.coalesce(F.col("is_object") & (F.col("_j.type") == "error"), F.lit(False))
    flagged = parsed.select("topic", "partition", "offset", "timestamp", is_error.alias("_err"))
    flagged = distinct_records(flagged) if dedupe else flagged
    return flagged.where(F.col("_err")).select(
        F.lit("logs").alias("kind"), "topic", "partition", "offset", F.col("timestamp").alias("ts"))


def fuse(signals: DataFrame, min_modalities: int = 2, width: str = "10 minutes") -> DataFrame:
    """Windows where at least ``min_modalities`` kinds of signal occur; one row per window."""
    unique = distinct_records(signals, ("kind", "topic", "partition", "offset"))
    counts = unique.groupBy(F.window("ts", width).start.alias("window_start")).agg(
        *[F.count(F.when(F.col("kind") == k, F.lit(1))).alias(f"{k}_hits") for k in KINDS])
    modalities = sum((F.col(f"{k}_hits") > 0).cast("int") for k in KINDS)
    return (counts.withColumn("modalities", modalities.cast("int")).where(F.col("modalities") >= min_modalities)
            .select("window_start", "modalities", F.col("device_hits"), F.col("plant_hits"), F.col("logs_hits").alias("log_hits")))


def multimodal_fusion(spark: SparkSession, data_dir: str, min_modalities: int = 2) -> DataFrame:
    """Ten-minute windows in which at least two of device telemetry, plant sensors and logs show an anomaly."""
    ensure_utc(spark)
    net = deployed_network(spark, data_dir)
    signals = (device_signals(device_envelopes(spark, data_dir), net)
               .unionByName(plant_signals(widen_small_scan(read_table(spark, data_dir, "plant_messages"))))
               .unionByName(log_signals(widen_small_scan(read_table(spark, data_dir, "raw_messages")))))
    return fuse(signals, min_modalities)
