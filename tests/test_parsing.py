"""Message parsing, lenient numbers, labels, scoring and plant records on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from sensorwatch.functions.numbers import lenient_double, truncate_to_long
from sensorwatch.operators.network import DenseNetwork, argmax_column, score_rows
from sensorwatch.operators.telemetry import label_of, parse_telemetry
from sensorwatch.schemas import FEATURES
from sensorwatch.sources.csv_exports import parse_plant_time, plant_readings

T0 = dt.datetime(2026, 3, 2)


def _env(spark, values):
    rows = [(None, v if v is None or isinstance(v, bytes) else v.encode("utf-8"), "iomt-data", 0, i, T0, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")


def _message(**overrides):
    body = {f: "1" for f in FEATURES}
    body.update({"SrcAddr": "10.0.0.1", "Attack Category": "normal"})
    body.update(overrides)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def test_reject_reasons_in_order(spark):
    values = [
        _message(),                              # valid
        _message(Temp=36.6),                     # bare number
        _message(Temp=" 36.6 "),                 # padded text
        "{bad",                                  # truncated
        b"\xff\xfe{}",                           # not UTF-8
        "[1, 2]",                                # not an object
        _message(Temp=...),                      # absent key
        _message(Temp=None),                     # JSON null
        _message(Temp=""),
        _message(Temp="x"),
        _message(Temp="NaN"),
        _message(Temp="-"),
        None,
    ]
    out = {r.offset: r for r in parse_telemetry(_env(spark, values)).collect()}
    assert [out[i].reject_reason for i in range(3)] == [None, None, None]
    assert abs(out[1].Temp - 36.6) < 1e-5 and out[1].Temp == out[2].Temp
    assert [out[i].reject_reason for i in (3, 4, 5)] == ["malformed"] * 3
    assert [out[i].reject_reason for i in (6, 7)] == ["missing_feature"] * 2
    assert [out[i].reject_reason for i in (8, 9, 10, 11)] == ["bad_number"] * 4
    assert out[12].reject_reason == "malformed"


def test_float32_widening_and_truncation(spark):
    df = spark.createDataFrame([("36.6", 97.9), ("1e2", -97.9)], "t string, d double")
    rows = df.select(F.col("t").cast("float").cast("double").alias("w"), truncate_to_long(F.col("d")).alias("i"),
                     lenient_double(F.col("t")).alias("l")).collect()
    assert rows[0].w == 36.599998474121094 and rows[0].i == 97 and rows[1].i == -97 and rows[1].l == 100.0


def test_label_map_is_exact(spark):
    df = spark.createDataFrame([("normal",), ("Spoofing",), ("Data Alteration",), ("Normal",), (" Spoofing",), (None,)], "c string")
    assert [r[0] for r in df.select(label_of(F.col("c"))).collect()] == [0, 1, 2, None, None, None]


def test_argmax_lowest_index_wins_ties(spark):
    df = spark.createDataFrame([(1.0, 3.0, 3.0), (0.0, 0.0, 0.0), (2.0, 1.0, 2.0)], "a double, b double, c double")
    assert [r[0] for r in df.select(argmax_column([F.col("a"), F.col("b"), F.col("c")])).collect()] == [1, 0, 0]


def test_expression_and_numpy_scoring_agree(spark):
    rng = np.random.default_rng(1)
    small = DenseNetwork(layers=[(rng.normal(size=(4, 3)), rng.normal(size=4)), (rng.normal(size=(3, 4)), rng.normal(size=3))],
                         feature_order=["a", "b", "c"])
    big = DenseNetwork(layers=[(rng.normal(size=(70, 3)), rng.normal(size=70)), (rng.normal(size=(3, 70)), rng.normal(size=3))],
                       feature_order=["a", "b", "c"])
    df = spark.createDataFrame([tuple(map(float, rng.normal(size=3))) for _ in range(50)], "a double, b double, c double")
    for net in (small, big):
        got = score_rows(df, net).collect()
        x = np.array([[r.a, r.b, r.c] for r in got])
        logits = net.forward(x)
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        assert [r.prediction for r in got] == list(np.argmax(logits, axis=1))
        assert np.allclose([[r.p0, r.p1, r.p2] for r in got], p, atol=1e-12)


def test_plant_time_parsing(spark):
    df = spark.createDataFrame([("\t29/12/2015 1:00:00 PM",), ("2/1/2016 12:00:00 am",), ("31/02/2015 1:00:00 PM",),
                                ("29/12/2015 13:00:00 PM",), ("not a time",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_plant_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2015, 12, 29, 13), dt.datetime(2016, 1, 2, 0), None, None, None, None]


def test_exports_matched_by_header_name(spark):
    lines = spark.createDataFrame([
        ("a.csv", 1, " x,y"), ("a.csv", 2, "1,2"),
        ("b.csv", 1, "Timestamp, MV101,LIT101 ,Normal/Attack,P101\r"), ("b.csv", 2, ' 18/3/2026 1:00:00 pm,2,"650.5",Attack ,1\r'),
        ("c.csv", 1, "LIT101,Timestamp,Normal/Attack,MV101"), ("c.csv", 2, "700,18/03/2026 2:00:00 PM,Normal,"),
        ("c.csv", 3, ""),
    ], "file_name string, line_no long, line string")
    got = {(r.file_name, r.line_no): r for r in plant_readings(lines).collect()}
    b = got[("b.csv", 2)]
    assert (b.Timestamp, b.MV101, b.LIT101, b["Normal/Attack"]) == (dt.datetime(2026, 3, 18, 13), 2.0, 650.5, "Attack ")
    c = got[("c.csv", 2)]
    assert (c.Timestamp, c.MV101, c.LIT101) == (dt.datetime(2026, 3, 18, 14), None, 700.0)
    assert got[("c.csv", 3)].Timestamp is None
