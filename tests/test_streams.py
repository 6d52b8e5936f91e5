"""Streaming jobs equal their batch jobs whatever the micro-batch boundaries, and survive a restart."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from sensorwatch.plans import detectors, plant
from sensorwatch.plans.device import scored_points
from sensorwatch.plans.device import deployed_network
from sensorwatch.schemas import ENVELOPE_SCHEMA, FEATURES
from sensorwatch.streaming import jobs, keyed
from sensorwatch.streaming.runner import packed_lines, print_records
from tests.helpers import assert_same_rows, raw_rows

SPLIT_TABLES = ("device_messages", "plant_messages", "raw_messages")
STATIC_TABLES = ("model_params", "detection_rules", "device_flows")


def _split_capture(src_dir: str, dst_dir: str, parts: int, keep: int) -> None:
    """Copy the tables, cutting each topic capture into ``parts`` files of randomly drawn rows
    (so later files hold records older than earlier ones) and keeping the first ``keep`` files."""
    os.makedirs(dst_dir, exist_ok=True)
    rng = np.random.default_rng(11)
    for t in SPLIT_TABLES:
        table = pq.read_table(f"{src_dir}/{t}.parquet")
        owner = rng.integers(0, parts, size=table.num_rows)
        folder = f"{dst_dir}/{t}.parquet"
        os.makedirs(folder, exist_ok=True)
        for i in range(keep):
            pq.write_table(table.filter(owner == i), f"{folder}/part-{i:03d}.parquet")
    for t in STATIC_TABLES:
        link = f"{dst_dir}/{t}.parquet"
        if not os.path.exists(link):
            os.symlink(f"{src_dir}/{t}.parquet", link)


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory, sf001):
    d = str(tmp_path_factory.mktemp("split"))
    _split_capture(sf001, d, parts=4, keep=4)
    return d


@pytest.mark.parametrize("stream_job,batch_job", [
    (jobs.sma_stream, detectors.sma_heart_rate),
    (jobs.ema_stream, detectors.ema_heart_rate),
    (jobs.rolling_stddev_stream, detectors.rolling_stddev_flags),
    (jobs.error_rate_drift_stream, detectors.error_rate_drift),
    (jobs.anomaly_log_stream, detectors.anomaly_log),
    (jobs.rule_alerts_stream, detectors.dedup_rule_alerts),
    (jobs.count_anomalies_stream, detectors.count_anomalies_hourly),
    (jobs.time_threshold_stream, detectors.time_threshold_temp),
], ids=lambda f: getattr(f, "__name__", ""))
def test_stream_equals_batch_over_micro_batches(spark, sf001, split_dir, stream_job, batch_job):
    got = stream_job(spark, split_dir, max_files_per_trigger=1)
    expected = batch_job(spark, sf001)
    assert_same_rows(raw_rows(got.select(*expected.columns)), raw_rows(expected))


@pytest.mark.parametrize("kernel,tail,batch_job", [
    (keyed.sma_kernel(), 24, detectors.sma_heart_rate),
    (keyed.rolling_kernel(), 21, detectors.rolling_stddev_flags),
    (keyed.ema_kernel(), 3, detectors.ema_heart_rate),
    (keyed.ema_kernel(), 60, detectors.ema_heart_rate),
    (keyed.ddm_kernel(), 2, detectors.error_rate_drift),
    (keyed.ddm_kernel(), 60, detectors.error_rate_drift),
], ids=["sma", "rolling", "ema", "ema-longer", "ddm", "ddm-longer"])
def test_short_tails_correct_late_records(spark, sf001, split_dir, tmp_path, kernel, tail, batch_job):
    if kernel.value == "error":
        net = deployed_network(spark, sf001)
        readings = detectors.scored_labelled_of(jobs.device_stream(spark, split_dir, 1), net)
    else:
        readings = jobs.heart_rate_stream(spark, split_dir, 1)
    job = keyed.KeyedSeriesStream(spark, str(tmp_path / "job"), kernel, tail_rows=tail)
    job.run(readings)
    expected = batch_job(spark, sf001)
    assert_same_rows(raw_rows(job.table().select(*expected.columns)), raw_rows(expected))
    log = spark.read.parquet(job.log)
    rebuilt = log.where("_kind = 1").count()
    corrected = log.where("_kind = 0 AND NOT _rebuild").groupBy("partition", "offset").count().where("count > 1").count()
    print(f"rebuilt={rebuilt} corrected={corrected}")
    assert rebuilt + corrected > 0


def test_restart_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    out = str(tmp_path / "out")
    _split_capture(sf001, data, parts=4, keep=2)
    jobs.ema_stream(spark, data, output=out, max_files_per_trigger=1).count()
    _split_capture(sf001, data, parts=4, keep=4)
    got = jobs.ema_stream(spark, data, output=out, max_files_per_trigger=1)
    expected = detectors.ema_heart_rate(spark, sf001)
    assert_same_rows(raw_rows(got.select(*expected.columns)), raw_rows(expected))


def test_anomaly_log_reads_each_delivery_once_across_a_restart(spark, sf0001, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    (data / "device_messages.parquet").mkdir(parents=True)
    for t in ("model_params", "detection_rules"):
        os.symlink(f"{sf0001}/{t}.parquet", data / f"{t}.parquet")
    # Messages made up for the test: two devices and none, a peak now and then, a null value and broken text; every third comes twice.
    values = [json.dumps({"SrcAddr": (None, "a", "b")[i % 3], **dict.fromkeys(FEATURES, 1), "Heart_rate": 900 if i % 50 == 49 else 60 + i % 5}) for i in range(150)]
    values[3], values[4] = None, values[4][:40]
    rows = [(None, v and bytearray(v, "utf-8"), "t", 0, i, dt.datetime(2024, 1, 1, 0, i % 40), 0) for i, v in enumerate(values)]

    def arrive(some: list[tuple]) -> list[tuple]:
        spark.createDataFrame(some, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(str(data / "device_messages.parquet"))
        return raw_rows(jobs.anomaly_log_stream(spark, str(data), output=out))

    arrive(rows[::2] + rows[::6])
    found = arrive(rows[1::2] + rows[::3])
    expected = raw_rows(detectors.anomaly_log(spark, str(data), str(tmp_path / "log")))
    assert {"rolling_stddev", "model"} & {r[4] for r in expected}
    assert_same_rows(found, expected)
    # One operator drops repeated deliveries and one follows the series: no record is parsed or remembered twice.
    assert [os.listdir(f"{out}/{c}/state") for c in ("checkpoint-hits", "rolling/checkpoint")] == [["0"], ["0"]]


def test_scoring_stream_points_and_quarantine(spark, sf001, split_dir, tmp_path):
    out = str(tmp_path / "score")
    points = jobs.score_device_stream(spark, split_dir, output=out, max_files_per_trigger=1)
    expected = scored_points(spark, sf001)
    assert_same_rows(raw_rows(points.select(*expected.columns)), raw_rows(expected))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{sf001}/device_messages.parquet").select("topic", "partition", "offset").distinct().count()
    assert quarantine.count() + points.count() == total
    assert quarantine.where("raw_value IS NULL AND reject_reason != 'malformed'").count() == 0
    assert os.path.isdir(f"{out}/points") and any(n.startswith("event_date=") for n in os.listdir(f"{out}/points"))


def test_plant_ingest_stream_equals_batch(spark, sf001, split_dir, tmp_path):
    got = jobs.ingest_plant_stream(spark, split_dir, output=str(tmp_path / "plant"), max_files_per_trigger=1)
    expected = plant.ingest_plant_batch(spark, sf001)
    assert_same_rows(raw_rows(got.select(*expected.columns)), raw_rows(expected))


def test_fusion_stream_equals_batch(spark, sf001, split_dir, tmp_path):
    from sensorwatch.plans import fusion
    got = jobs.multimodal_fusion_stream(spark, split_dir, output=str(tmp_path / "fusion"), max_files_per_trigger=1)
    expected = fusion.multimodal_fusion(spark, sf001)
    assert_same_rows(raw_rows(got.select(*expected.columns)), raw_rows(expected))


def test_each_alert_delivered_once_across_restart(spark, sf001, tmp_path):
    from sensorwatch.streaming import windows
    data = str(tmp_path / "data")
    out = str(tmp_path / "alerts")
    _split_capture(sf001, data, parts=4, keep=2)
    rules = detectors.deployed_rules(spark, sf001)
    windows.rule_alerts(spark, jobs.device_stream(spark, data, 1), rules, out)
    _split_capture(sf001, data, parts=4, keep=4)
    table, delivered = windows.rule_alerts(spark, jobs.device_stream(spark, data, 1), rules, out)
    keys = ["device", "rule_id", "period_start"]
    assert delivered.count() == delivered.dropDuplicates(keys).count() == table.count()
    assert table.count() == detectors.dedup_rule_alerts(spark, sf001).count()


def test_printed_records_travel_compressed(spark, capsys):
    # made-up bytes of a picture: as text, every other character stands for a byte that is no UTF-8
    values = [bytes(np.random.default_rng(i).integers(0, 256, 3000, dtype=np.uint8)).decode(errors="replace") for i in range(500)]
    print_records(spark.createDataFrame([(v,) for v in values], "value string"))
    assert sorted(json.loads(line)["value"] for line in capsys.readouterr().out.split("\n") if line) == sorted(values)
    lines = [json.dumps({"value": v}, ensure_ascii=False) for v in values]
    packs = list(packed_lines((line,) for line in lines))
    assert len(packs) > 1 and sum(map(len, packs)) < 0.5 * sum(len(line.encode()) for line in lines)
