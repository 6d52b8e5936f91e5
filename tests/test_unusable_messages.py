"""Topics that hold nothing usable end in empty tables, and only whole JSON objects count as JSON."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.logs import format_logs
from sensorwatch.plans.fusion import log_signals
from sensorwatch.streaming import jobs
from sensorwatch.streaming.windows import new_silences

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
NOON = dt.datetime(2026, 3, 5, 12)


def envelopes(spark, values: list[str], topic: str):
    return spark.createDataFrame([(None, v.encode(), topic, 0, i, NOON, 0) for i, v in enumerate(values)], ENVELOPE)


@pytest.fixture(scope="module")
def broken_dir(spark, sf0001, tmp_path_factory):
    """Captures made up for the test: cut-off and empty messages only."""
    folder = tmp_path_factory.mktemp("broken")
    for table, topic in (("device_messages", "iomt-data"), ("plant_messages", "industry_logs"), ("raw_messages", "images")):
        envelopes(spark, ['{"SrcAddr": "10.0.', "", "[]"], topic).write.parquet(str(folder / f"{table}.parquet"))
    for table in ("model_params", "detection_rules", "device_flows"):
        os.symlink(f"{sf0001}/{table}.parquet", folder / f"{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    jobs.score_device_stream, jobs.ingest_plant_stream, jobs.deliver_scored_points, jobs.format_logs_stream, jobs.sma_stream, jobs.ema_stream,
    jobs.rolling_stddev_stream, jobs.error_rate_drift_stream, jobs.count_anomalies_stream, jobs.time_threshold_stream, jobs.rule_alerts_stream,
    jobs.anomaly_log_stream, jobs.multimodal_fusion_stream, jobs.kmeans_score_stream], ids=lambda f: f.__name__)
def test_streams_end_with_an_empty_table(spark, broken_dir, job):
    assert job(spark, broken_dir).collect() == []


def test_media_records_are_printed_whole(spark, tmp_path, capsys):
    envelopes(spark, ["x" * 5000, "short"], "images").write.parquet(str(tmp_path / "raw_messages.parquet"))
    assert jobs.mirror_media_topics(spark, str(tmp_path)).count() == 2
    told = capsys.readouterr().out
    assert "x" * 5000 in told and '"short"' in told


def test_silence_is_reported_before_the_next_message(spark):
    at = lambda h: NOON + dt.timedelta(hours=h)
    # device a is silent from hour 1 on while b sends; a comes back in batch 3
    log = spark.createDataFrame([("a", at(0), 0), ("b", at(0), 0), ("b", at(3), 1), ("b", at(4), 2), ("a", at(6), 3)],
                                "device string, hour_start timestamp, _batch long")
    told = lambda batch: sorted((r.device, (r.hour_start - NOON).seconds // 3600) for r in new_silences(log, batch).collect())
    assert [told(k) for k in range(4)] == [[], [("a", 1), ("a", 2)], [("a", 3)], [("b", 5)]]
    assert new_silences(log.where(F.lit(False)), 0).collect() == []
