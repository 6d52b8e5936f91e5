"""Windowed streaming jobs whose counts are added up from what each micro-batch brought.

Repeated deliveries are dropped by runs of offsets (``repeats``), the only state a stream keeps.  Each micro-batch
writes one row of partial counts, sums and minima for every key and window that it touched, and the table adds
these rows up.  So a late record counts in its window however late it is, no window is held in state, and a retried
micro-batch rewrites its own rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators import detectors as det
from sensorwatch.operators.telemetry import device_of, parse_field_values
from sensorwatch.sources.topics import RECORD_KEY
from sensorwatch.streaming.repeats import first_deliveries
from sensorwatch.streaming.runner import BATCH, read_output, run_until_done, start_batches, write_batch

# A measure: what a micro-batch computes of its rows, and how the results of several are combined.
Measure = tuple[Column, Callable[[str], Column]]


def run_totals(rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure], root: str,
               after_batch: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Run the stream ``rows`` to its end and return ``keys`` with each measure over all rows ever read.

    The partial results lie in ``<root>/partials``.  ``after_batch`` gets them, with their batch ids, once a
    micro-batch is written.
    """
    path = f"{root}/partials"
    partial = lambda df: df.groupBy(*keys).agg(*(made.alias(name) for name, (made, _) in measures.items()))
    schema = partial(rows).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(batch), path, batch_id)
        if after_batch:
            after_batch(read_output(rows.sparkSession, path, schema), batch_id)

    run_until_done(start_batches(rows, handle, f"{root}/checkpoint"))
    return read_output(rows.sparkSession, path, schema).groupBy(*keys).agg(
        *(combined(name).alias(name) for name, (_, combined) in measures.items()))


def counted() -> Measure:
    return F.count(F.lit(1)), F.sum


def time_threshold(spark: SparkSession, envelopes: DataFrame, root: str, field: str = "Temp",
                   width: str = "10 minutes", low: float = 35.0, high: float = 38.5) -> DataFrame:
    """Windows per device whose mean leaves ``[low, high]``."""
    parsed = first_deliveries(parse_field_values(envelopes, [field]), (*RECORD_KEY, "timestamp", "device", field))
    readings = parsed.where(F.col("device").isNotNull() & F.col(field).isNotNull()).select(
        "device", F.window("timestamp", width).alias("w"), F.col(field).alias("value"))
    totals = run_totals(readings.select("device", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value"),
                        ["device", "window_start", "window_end"], {"readings": counted(), "total": (F.sum("value"), F.sum)}, root)
    means = totals.select("device", "window_start", "window_end", "readings", (F.col("total") / F.col("readings")).alias("mean_temp"))
    return means.where((F.col("mean_temp") < low) | (F.col("mean_temp") > high))


def device_hours(spark: SparkSession, envelopes: DataFrame, root: str, low: int = 1, high: int = 20) -> DataFrame:
    """Messages per device and hour; silent hours between a device's first and last hour are filled with
    zero when the table is read.

    ``<root>/silences`` lists (device, hour_start) of silent hours as they pass, before the device sends again.
    """
    events = first_deliveries(device_of(envelopes), (*RECORD_KEY, "timestamp", "device")).where(F.col("device").isNotNull())

    def report_silences(hours: DataFrame, batch_id: int) -> None:
        write_batch(new_silences(hours.select("device", "hour_start", BATCH), batch_id), f"{root}/silences", batch_id)

    totals = run_totals(events.select("device", F.date_trunc("hour", "timestamp").alias("hour_start")), ["device", "hour_start"],
                        {"events": counted()}, root, report_silences)
    return det.fill_periods(totals, ["device"], low, high, "hour")


def new_silences(log: DataFrame, batch_id: int) -> DataFrame:
    """(device, hour_start) of the hours in which a device sent nothing and that micro-batch ``batch_id`` showed to be over.

    ``log`` (device, hour_start, _batch) names the hours that each micro-batch counted messages in.  Time stands at the newest
    of them, whatever device it is from; that hour is still open.  So a device is reported while it is silent, hour by hour.
    """
    log = log.where(F.col(BATCH) <= batch_id)
    now, before = log.agg(F.max("hour_start"), F.max(F.when(F.col(BATCH) < batch_id, F.col("hour_start")))).first()
    hour = F.expr("INTERVAL 1 HOUR")
    first = F.greatest(F.max("hour_start") + hour, F.lit(before).cast("timestamp"))
    last = F.lit(now).cast("timestamp") - hour
    silent = log.groupBy("device").agg(first.alias("first")).where(F.col("first") <= last)
    return silent.select("device", F.explode(F.sequence("first", last, hour)).alias("hour_start"))


def rule_alerts(spark: SparkSession, envelopes: DataFrame, rules: list[det.Rule], root: str) -> tuple[DataFrame, DataFrame]:
    """Alerts per device, rule and hour, plus the alert deliveries (one per alert).

    Returns (current alert table, delivered alerts).  Deliveries come from a second query that
    keeps the key of each alert in its state, so each alert is delivered once across
    repeated records, micro-batches and restarts.
    """
    fields = sorted({r.field for r in rules})
    parsed = parse_field_values(envelopes, fields)

    def hourly_hits(records: DataFrame) -> DataFrame:
        objects = records.where(F.col("is_object")).select("device", F.col("timestamp").alias("ts"), *fields)
        return det.rule_hits(objects, rules).withColumn("period_start", F.date_trunc("hour", "ts"))

    once = first_deliveries(parsed, (*RECORD_KEY, "timestamp", "is_object", "device", *fields))
    alerts = run_totals(hourly_hits(once), ["device", "rule_id", "severity", "period_start"],
                        {"first_ts": (F.min("ts"), F.min), "hits": counted()}, root)
    first_hits = hourly_hits(parsed).dropDuplicates(["device", "rule_id", "period_start"]).select(
        "device", "rule_id", "rule_name", "severity", "period_start", F.col("ts").alias("first_seen_ts"))
    run_until_done(start_batches(first_hits, lambda b, i: write_batch(b, f"{root}/delivered", i), f"{root}/delivery-checkpoint"))
    return alerts, read_output(spark, f"{root}/delivered", first_hits.schema).drop(BATCH)


def fused_windows(spark: SparkSession, signals: DataFrame, root: str, min_modalities: int = 2,
                  width: str = "10 minutes") -> DataFrame:
    """Windows in which signals of at least ``min_modalities`` kinds occur, with the number of each kind."""
    once = first_deliveries(signals, (*RECORD_KEY, "kind", "ts"))
    kinds = ("device", "plant", "logs")
    counts = run_totals(once.select(F.window("ts", width).start.alias("window_start"), "kind"), ["window_start"],
                        {f"{k}_hits": (F.count(F.when(F.col("kind") == k, F.lit(1))), F.sum) for k in kinds}, root)
    modalities = sum((F.col(f"{k}_hits") > 0).cast("int") for k in kinds)
    return (counts.withColumn("modalities", modalities.cast("int")).where(F.col("modalities") >= min_modalities)
            .select("window_start", "modalities", "device_hits", "plant_hits", F.col("logs_hits").alias("log_hits")))
