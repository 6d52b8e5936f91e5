"""Inputs that are damaged, missing or unusual, and results that don't depend on the machine."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorwatch.operators import logs, series
from sensorwatch.operators.profile import distinct_profile
from sensorwatch.operators.telemetry import with_json_object
from sensorwatch.sources.csv_exports import cells_by_name


def test_json_objects_are_whole(spark):
    values = {'{"a": "1"}': True, ' {"a": {"b": "}"}} \n': True, '{"a": 1} junk': False, "{'a': 1}": False, '{"a": 1}}': False, '{"a": 1}]': False, '{"a": 1}, {}': False, "[1]": False}
    df = spark.createDataFrame([(k.encode(),) for k in values], "value binary")
    assert [r.is_object for r in with_json_object(df, ["a"]).collect()] == list(values.values())


def test_log_lines_with_impossible_times_and_other_messages(spark):
    texts = ["2026-13-40T00:00:00Z h1 hello", "2026-03-04T05:06:07Z h1 hello", '{"message": 5}', '{"message": "x", "type": "log"}']
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None, t.encode(), "logs", 0, i, at) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [r.format for r in logs.format_logs(df).collect()] == ["raw", "text", "raw", "json"]


@pytest.mark.parametrize("target_rows", [5, 1000])
def test_rows_without_a_time_stay_whatever_the_chunk_size(spark, target_rows):
    df = spark.range(60).select(F.lit("k").alias("k"), "id", F.when(F.col("id") % 6 > 0, F.timestamp_seconds(F.col("id") * 61)).alias("ts"),
                                F.col("id").cast("double").alias("v"))
    got = series.sma(df, ["k"], ["ts", "id"], "ts", "v", n=3, target_rows=target_rows).orderBy("ts", "id").collect()
    values = [r.v for r in got]
    assert len(got) == 60 and [r.sma for r in got[2:]] == pytest.approx([np.mean(values[i - 2:i + 1]) for i in range(2, 60)])


def test_wide_exports_and_repeated_names(spark):
    lines = [("a", 1, ",".join(f"c{i}" for i in range(70)) + ",,"), ("a", 2, ",".join(map(str, range(70))) + ",x,y"), ("b", 1, "t,t"), ("b", 2, "1,2")]
    cells = {r.file_name: r.cells for r in cells_by_name(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    assert cells["a"]["c69"] == "69" and cells["a"][""] == "x" and cells["b"] == {"t": "1", "t#2": "2"}


def test_sketch_counts_empty_text(spark):
    df = spark.createDataFrame([("",), ("",)], "s string")
    assert distinct_profile(df, approx=True).first().distinct_count == 1
