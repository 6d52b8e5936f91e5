"""Delivery of scored points through a transport, published topics, and the plant backfill."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorwatch.plans.device import scored_points
from sensorwatch.sources.csv_exports import read_csv_folder
from sensorwatch.sources.publishing import KAFKA_DELIVERY, publish_to_capture
from sensorwatch.sources.topics import read_envelopes
from sensorwatch.streaming import jobs


def expected_fields(row) -> dict[str, str]:
    whole = {"Prediction": row.prediction} | {f: row[f] for f in ("SrcBytes", "DstBytes", "SpO2", "Pulse_Rate", "SYS", "DIA", "Heart_rate")}
    return {k: f"{v}i" for k, v in whole.items()} | {f: row[f] for f in ("SrcLoad", "DstLoad", "Temp")}


def test_every_point_arrives(spark, sf0001):
    got = {(r.partition, r.offset): r for r in jobs.deliver_scored_points(spark, sf0001).collect()}
    points = scored_points(spark, sf0001).collect()
    assert len(got) == len(points) > 100
    for p in points:
        row = got[p.partition, p.offset]
        tags, fields, nanos = row.line.split(" ")
        assert tags == f"IoMT,partition={p.partition},offset={p.offset}" and row.point_time == p.event_time
        assert int(nanos) % 1_000_000_000 // 1000 == p.event_time.microsecond
        told = dict(f.split("=") for f in fields.split(","))
        assert {k: float(v) if k in ("SrcLoad", "DstLoad", "Temp") else v for k, v in told.items()} == expected_fields(p)


def test_offsets_go_on_and_a_failed_job_publishes_nothing(spark, tmp_path):
    folder = str(tmp_path / "topic")
    rows = spark.range(50, numPartitions=7).select(
        F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("topic"), F.col("id").alias("source"))
    publish_to_capture(rows, folder)
    publish_to_capture(rows, folder)
    publish_to_capture(rows.where("false"), folder)
    fail = rows.withColumn("value", F.when(F.col("source") == 49, F.raise_error(F.lit("lost")).cast("binary")).otherwise(F.col("value")))
    with pytest.raises(PySparkException, match="lost"):
        publish_to_capture(fail, folder)
    got = read_envelopes(spark, folder).collect()
    assert sorted(int(r.value) for r in got) == sorted([*range(50)] * 2)
    assert len({(r.topic, r.partition, r.offset) for r in got}) == 100 and {r.partition for r in got} == {0, 1, 2}
    assert KAFKA_DELIVERY["kafka.acks"] == "all" and int(KAFKA_DELIVERY["kafka.retries"]) > 0


def test_backfill_keeps_cells_as_they_are(spark, tmp_path):
    # Export lines made up for the test: quoted cells, another order of columns, repeats, impossible times and bad numbers.
    files = {"a.csv": [' Timestamp,"MV101 ",LIT101,Normal/Attack', ' 1/3/2026 1:00:00 PM,2,"500.5", Normal ', ' 1/3/2026 1:00:00 PM,2,"500.5", Normal ',
                       '31/2/2026 1:00:00 PM,1,1,Normal', ' 02/03/2026 12:00:09 am,x,1,Attack', ' 2/3/2026 1:00:00 PM,1,,Attack'],
             "b.csv": ['"Normal/Attack","a, ""b""",LIT101,MV101,Timestamp\r', '"say ""no"", now",7, 1e2 ,0,3/3/2026 11:59:59 PM\r', ',7,3,1,3/3/2026 10:00:00 AM\r']}
    lines = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "plant_lines.parquet"))
    root = str(tmp_path / "out")
    got = sorted((f"{r.reading_time:%d %H:%M:%S}", r.MV101, r.LIT101, r.Normal_Attack) for r in jobs.backfill_plant_history(spark, str(tmp_path), root).collect())
    assert got == [("01 13:00:00", 2.0, 500.5, " Normal "), ("01 13:00:00", 2.0, 500.5, " Normal "),
                   ("03 10:00:00", 1.0, 3.0, ""), ("03 23:59:59", 0.0, 100.0, 'say "no", now')]
    bad = [json.loads(r.raw_value) for r in spark.read.parquet(f"{root}/ingest/quarantine").collect()]
    assert sorted((b["MV101"], b["LIT101"]) for b in bad) == [("1", ""), ("x", "1")]
    assert sorted(d for d in os.listdir(f"{root}/days") if d.startswith("day=")) == ["day=2026-03-01", "day=2026-03-02", "day=2026-03-03"]


def test_backfill_without_readings(spark, tmp_path):
    spark.createDataFrame([("a.csv", 1, "Timestamp,MV101,LIT101,Normal/Attack")], "file_name string, line_no long, line string").write.parquet(
        str(tmp_path / "plant_lines.parquet"))
    assert jobs.backfill_plant_history(spark, str(tmp_path)).count() == 0


def test_folder_of_quoted_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text('"a, ""b""", c\n"x ""y"" z"," 1"\n')
    (tmp_path / "two.csv").write_text("c,d\r\n2,\r\n")
    got = sorted((r["file_name"], r['a, "b"'], r["c"], r["d"]) for r in read_csv_folder(spark, str(tmp_path)).collect())
    assert got == [("one.csv", 'x "y" z', " 1", None), ("two.csv", None, "2", None)]
