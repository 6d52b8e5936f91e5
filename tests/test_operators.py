"""Window counts, histograms, rules, the point store, profiles and quantiles on small built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from sensorwatch.operators import detectors as det
from sensorwatch.operators.delivery import delivery_report
from sensorwatch.operators.profile import distinct_profile

T0 = dt.datetime(2026, 3, 2)


def test_count_anomalies_fills_silent_hours(spark):
    rows = [("d", T0 + dt.timedelta(minutes=m)) for m in (1, 2, 3)] + \
           [("d", T0 + dt.timedelta(hours=2, minutes=m)) for m in range(9)] + [(None, T0)]
    df = spark.createDataFrame(rows, "device string, ts timestamp")
    out = det.count_anomalies(df, ["device"], "ts", low=1, high=8).where(F.col("device") == "d").orderBy("hour_start").collect()
    assert [(r.events, r.status) for r in out] == [(3, "normal"), (0, "dip"), (9, "spike")]


def test_rule_hits_skip_null_nan_and_disabled(spark):
    rules = [det.Rule(1, "low", "x", "<", 10.0, "high"), det.Rule(2, "off", "x", ">", 0.0, "low", enabled=False),
             det.Rule(3, "ge", "y", ">=", 5.0, "medium")]
    df = spark.createDataFrame([(1, 5.0, 5.0), (2, None, 4.0), (3, float("nan"), 6.0)], "id int, x double, y double")
    hits = sorted((r.id, r.rule_id) for r in det.rule_hits(df, rules).collect())
    assert hits == [(1, 1), (1, 3), (3, 3)]


def _writes(spark, rows):
    return spark.createDataFrame(rows, "write_id long, measurement string, device string, field string, "
                                       "point_time timestamp, value double, str_value string, written_at timestamp")


def test_distinct_profile_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0, 1.0, None, 1.0), (1.0, None, None, 2.0), (1.0, float("nan"), None, None)],
                               "a double, b double, c double, d double")
    exact = {r.column_name: r.distinct_count for r in distinct_profile(df).collect()}
    approx = {r.column_name: r.distinct_count for r in distinct_profile(df, approx=True).collect()}
    assert exact == {"a": 1, "b": 1, "c": 0, "d": 2} == approx


def test_delivery_report_lateness(spark):
    rows = [("t", 0, 0, T0), ("t", 0, 1, T0 + dt.timedelta(hours=1)), ("t", 0, 2, T0 + dt.timedelta(minutes=30)),
            ("t", 0, 2, T0 + dt.timedelta(minutes=30)), ("t", 0, 3, T0 + dt.timedelta(minutes=55))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    for chunk in (1, 2, 1000):
        r = delivery_report(df, offsets_per_chunk=chunk).first()
        assert (r.deliveries, r.records, r.repeats, r.late_records, r.max_lateness_s) == (5, 4, 1, 1, 1800.0)
