"""Jobs over the sf0.01 tables and the odd tables against SQL statements of the same results run in DuckDB."""

from __future__ import annotations

import pytest

from sensorwatch.plans import detectors, device, flows


def test_events_known_answers(spark, sf001):
    got = {(r.category, r.prediction): r.readings for r in device.events_telemetry_confusion(spark, sf001).collect()}
    assert got == {("normal", 0): 7817, ("normal", 2): 169, ("Spoofing", 0): 88, ("Spoofing", 1): 887,
                   ("Spoofing", 2): 3, ("Data Alteration", 0): 192, ("Data Alteration", 2): 844}
    assert detectors.events_rolling_stddev(spark, sf001).where("flagged").count() == 223


def test_rejects_plus_valid_equal_all_records(spark, sf001):
    rejected = sum(r.records for r in device.reject_reasons_summary(spark, sf001).collect())
    valid = device.scored_points(spark, sf001).count()
    total = device.device_envelopes(spark, sf001).select("topic", "partition", "offset").distinct().count()
    assert rejected + valid == total
    counts = sum(r.readings for r in device.confusion_counts(spark, sf001).collect())
    assert counts == valid


def test_attach_predictions_one_row_per_record(spark, sf001):
    out = device.attach_predictions_by_message(spark, sf001)
    total = device.device_envelopes(spark, sf001).select("topic", "partition", "offset").distinct().count()
    assert out.count() == total == out.select("message_id").distinct().count()
    assert out.where("prediction != offset % 3").count() == 0
