"""Grouping the hits of an anomaly log into incidents: runs of hits without a longer pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# From the least severe to the most.
SEVERITIES = ("low", "medium", "high")


def incidents(log: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """One row per incident of each ``series_key``, NULL being one series: the hits that follow each other by at most ``gap_seconds``.

    Hits within one slot of ``gap_seconds`` belong together whatever lies between them, so they are counted per slot first, and
    only slots are put in order: a busy device costs a row per slot, not one per hit.  Hits without a time are an incident of
    their own.  Output: device, started, ended, hits, readings (distinct records), sorted detectors, and the highest severity, NULL
    where no hit has one.
    """
    slot = F.floor(F.unix_micros("ts") / F.lit(gap_seconds * 1_000_000))
    level = F.nullif(F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity")), F.lit(0))
    readings = log.groupBy(F.col("series_key").alias("device"), slot.alias("_slot"), "partition", "offset").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("hits"),
        F.collect_set("detector").alias("detectors"), F.max(level).alias("level"))
    names = F.array_distinct(F.flatten(F.collect_set("detectors"))).alias("detectors")
    whole = [F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("hits").alias("hits")]
    slots = readings.groupBy("device", "_slot").agg(*whole, F.count("*").alias("readings"), names, F.max("level").alias("level"))
    in_order = Window.partitionBy("device").orderBy("_slot")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    opens = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("long")
    numbered = slots.withColumn("_opens", opens).withColumn("_incident", F.sum("_opens").over(in_order))
    found = numbered.groupBy("device", "_incident").agg(*whole, F.sum("readings").alias("readings"), names, F.max("level").alias("level"))
    return found.select("device", "started", "ended", "hits", "readings", F.array_sort("detectors").alias("detectors"),
                        F.get(F.array(*map(F.lit, SEVERITIES)), F.col("level").cast("int") - 1).alias("severity"))
