"""Feature drift: how far each day's values lie from the training values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as a float32 rises; equal for values within one percent at most."""
    size = F.floor(F.ln(F.least(F.abs(value.cast("double")), F.lit(3.5e38))) * 100) + 10_500
    return F.when(value == 0, F.lit(0)).otherwise((F.signum(value) * size).cast("long"))


def running_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For ``keys``, ``v``, ``n`` (one row per value): also ``upto``, the rows at or below v, and ``total``.

    Values are summed within their magnitude first, which holds at most some 170,000 different float32
    values, and over the magnitudes next; no task sorts all values of a key.
    """
    parts = counts.withColumn("_m", _magnitude(F.col("v")))
    before = Window.partitionBy(*keys).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*keys, "_m").agg(F.sum("n").alias("_s")).select(
        *keys, "_m", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_before"),
        F.sum("_s").over(Window.partitionBy(*keys)).alias("total"))
    inside = F.sum("n").over(Window.partitionBy(*keys, "_m").orderBy("v"))
    return (parts.withColumn("_inside", inside).join(sums, [*keys, "_m"])
            .select(*keys, "v", "n", (F.col("_before") + F.col("_inside")).alias("upto"), "total"))


def distribution_distance(training: DataFrame, live: DataFrame) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of each (day, feature) of ``live`` to the feature in ``training``.

    Inputs hold ``feature`` and ``v`` (float32, no nulls or NaN), ``live`` also ``day``.  Output: ``day, feature,
    train_rows, live_rows, distance``; the distance is NULL without training rows.  The live share only
    changes at live values, so the distance is reached at one of them or just before it.
    """
    seen = live.groupBy("day", "feature", "v").agg(F.count("*").alias("n"))
    known = (training.groupBy("feature", "v").agg(F.count("*").alias("n"))
             .unionByName(seen.select("feature", "v", F.lit(0).cast("long").alias("n")))
             .groupBy("feature", "v").agg(F.sum("n").alias("n")))
    there = running_counts(known, ["feature"]).withColumnsRenamed({"n": "tn", "upto": "tupto", "total": "train_rows"})
    both = running_counts(seen, ["day", "feature"]).join(there, ["feature", "v"])
    share = lambda part, total: part / F.nullif(F.col(total), F.lit(0))
    at = F.abs(share(F.col("tupto"), "train_rows") - share(F.col("upto"), "total"))
    ahead = F.abs(share(F.col("tupto") - F.col("tn"), "train_rows") - share(F.col("upto") - F.col("n"), "total"))
    return both.groupBy("day", "feature").agg(F.max("train_rows").alias("train_rows"), F.max("total").alias("live_rows"),
                                              F.max(F.greatest(at, ahead)).alias("distance"))
