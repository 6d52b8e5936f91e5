"""Jobs that write and read again: CSV tables, saved models, the dated anomaly log, log documents by day."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sensorwatch.plans import detectors, flows, logs
from sensorwatch.schemas import LABEL_MAP
from sensorwatch.sources.csv_exports import read_csv_folder, read_typed_csv, write_csv
from sensorwatch.sources.tables import read_table


def same(row) -> tuple:
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v or (None if v == "" else v) for v in row)


def test_training_csv_equals_the_table(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        table = read_table(spark, folder, "device_flows")
        expected = table.collect()
        found = flows.load_training_csv(spark, folder)
        assert dict(found.dtypes)["Label"] == "int" and "Attack_Category" not in found.columns
        plain = [c for c in found.columns if c != "Label"]
        assert (Counter(same([*(r[c] for c in plain), r.Label]) for r in found.collect())
                == Counter(same([*(r[c] for c in plain), LABEL_MAP.get(r.Attack_Category)]) for r in expected))


def test_csv_keeps_odd_text(spark, tmp_path):
    texts = [" padded\t", 'a "quoted", part', "back\\slash\\", "two\nlines", "cr\r\nlf", "\r", "é中🙂", '"', "", None, "#x", "null"]
    df = spark.createDataFrame([(i, t, None, float("nan")) for i, t in enumerate(texts)], "i long, t string, empty double, d double")
    write_csv(df, f"{tmp_path}/t")
    found = {r.i: r for r in read_typed_csv(spark, f"{tmp_path}/t", df.schema).collect()}
    assert [found[i].t for i in range(len(texts))] == [t or None for t in texts]
    assert all(r.empty is None and math.isnan(r.d) for r in found.values())


def test_csv_folder_reads_each_file_by_its_header(spark, tmp_path):
    (tmp_path / "one day.csv").write_text(" b ,a\n1,2\n3,4\n")
    (tmp_path / "two.csv").write_text("a,b,,\n5,6,x,y\n")
    (tmp_path / "notes.txt").write_text("a\n9\n")
    rows = read_csv_folder(spark, str(tmp_path)).select("a", "b").collect()
    assert sorted(map(tuple, rows)) == [("2", "1"), ("4", "3"), ("5", "6")]


def test_log_tables_hold_what_the_jobs_return(spark, sf0001, tmp_path):
    log = detectors.anomaly_log(spark, sf0001, f"{tmp_path}/log")
    written = spark.read.parquet(f"{tmp_path}/log")
    assert written.where(~F.col("date").eqNullSafe(F.to_date("ts"))).isEmpty()
    assert Counter(written.select(*log.columns).collect()) == Counter(log.collect())
    docs = logs.format_logs(spark, sf0001, f"{tmp_path}/docs")
    days = spark.read.schema("log_id string, message string, day date").json(f"{tmp_path}/docs")
    assert Counter(map(tuple, days.collect())) == Counter(map(tuple, docs.select("log_id", "message", F.to_date("ts")).collect()))
