"""Delivery quality of message topics: repeated deliveries and producer-time lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.session import materialize

# Offsets per chunk when scanning a partition for running maxima.
OFFSETS_PER_CHUNK = 1_000_000


def delivery_report(envelopes: DataFrame, late_after_seconds: int = 600,
                    offsets_per_chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Per topic and partition: deliveries, records, repeats, late records and the largest lateness.

    A record is late when its timestamp is more than ``late_after_seconds`` older than the
    largest timestamp among records of lower offset.  The running maximum is computed per
    offset chunk and combined with the maxima of earlier chunks, so one big partition is
    scanned by many tasks rather than one.
    """
    records = materialize(envelopes.groupBy("topic", "partition", "offset")
                          .agg(F.count(F.lit(1)).alias("_copies"), F.max("timestamp").alias("ts")))
    records = records.withColumn("_chunk", F.floor(F.col("offset") / F.lit(offsets_per_chunk)))
    chunk_max = records.groupBy("topic", "partition", "_chunk").agg(F.max("ts").alias("_cmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("topic", "partition", "_chunk", F.max("_cmax").over(earlier).alias("_before"))
    within = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (records.join(carried, ["topic", "partition", "_chunk"], "inner")
               .withColumn("_prev_max", F.greatest(F.max("ts").over(within), F.col("_before"))))
    lateness = (F.unix_micros("_prev_max") - F.unix_micros("ts")) / F.lit(1e6)
    scanned = scanned.withColumn("_late_s", lateness)
    return (scanned.groupBy("topic", "partition")
            .agg(F.sum("_copies").alias("deliveries"), F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_late_s") > late_after_seconds, F.lit(1))).alias("late_records"),
                 F.greatest(F.coalesce(F.max("_late_s"), F.lit(0.0)), F.lit(0.0)).alias("max_lateness_s"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            .select("topic", "partition", "deliveries", "records", (F.col("deliveries") - F.col("records")).alias("repeats"),
                    "late_records", "max_lateness_s", "first_offset", "last_offset"))
