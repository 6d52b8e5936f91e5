"""Jobs against plain Python or pandas over the same tables."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from sensorwatch.operators.profile import prune_constant_columns
from sensorwatch.plans import flows, logs, plant
from sensorwatch.streaming import jobs
from tests.helpers import assert_same_rows, raw_rows


def number(text: str | None) -> float | None:
    """A finite decimal number, else None."""
    try:
        value = float(text.strip())
    except (AttributeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def test_daily_summary_of_plant_exports(spark, sf001):
    lines = pd.read_parquet(f"{sf001}/plant_lines.parquet").sort_values(["file_name", "line_no"])
    days = defaultdict(list)
    for _, of_file in lines.groupby("file_name"):
        header, *rows = [next(csv.reader([line.rstrip("\r")], skipinitialspace=False), []) for line in of_file.line]
        header = [name.strip() for name in header]
        for row in rows:
            cells = dict(zip(header, row))
            try:
                at = dt.datetime.strptime(cells.get("Timestamp", "").strip(), "%d/%m/%Y %I:%M:%S %p")
            except ValueError:
                continue
            days[at.date()].append((number(cells.get("LIT101")), cells.get("Normal/Attack", "").strip() == "Attack"))
    expected = []
    for day, rows in days.items():
        levels = [v for v, _ in rows if v is not None]
        stats = (sum(levels) / len(levels), min(levels), max(levels)) if levels else (None,) * 3
        expected.append((day, len(rows), len(levels), *stats, sum(a for _, a in rows) / len(rows)))
    assert len(expected) > 1
    assert_same_rows(raw_rows(plant.plant_daily_summary(spark, sf001)), expected)


def plant_levels(data_dir: str) -> pd.DataFrame:
    """Accepted plant messages with a level and a time, in series order."""
    found = {}
    for r in pd.read_parquet(f"{data_dir}/plant_messages.parquet").itertuples():
        try:
            message = json.loads(r.value.decode())
            at = dt.datetime.strptime(message["Timestamp"], "%Y-%m-%d %H:%M:%S")
        except (AttributeError, KeyError, TypeError, ValueError):
            continue
        level, valve, label = (message.get(k, "0") for k in ("LIT101", "MV101", "Normal/Attack"))
        if "LIT101" in message and label is not None and None not in (number(str(level)), number(str(valve))):
            found[r.partition, r.offset] = (at, r.partition, r.offset, number(str(level)), label)
    return pd.DataFrame(sorted(found.values(), key=lambda r: r[:3]), columns=["at", "partition", "offset", "level", "label"])


def test_plant_levels_against_pandas(spark, sf001):
    levels = plant_levels(sf001)
    before = levels.level.shift(1).rolling(20)
    mean, sd = before.mean(), before.std()
    found = plant.plant_level_rolling_stddev(spark, sf001).toPandas().sort_values(["reading_time", "partition", "offset"])
    assert (found.offset.to_numpy() == levels.offset.to_numpy()).all() and len(found) > 100
    np.testing.assert_allclose(found["mean"], mean, rtol=1e-9)
    np.testing.assert_allclose(found["sd"], sd, rtol=1e-6, atol=1e-6)
    assert (found.flagged.to_numpy() == ((levels.level - mean).abs() > 3 * sd).to_numpy()).all()
    expected = []
    for start, rows in levels.groupby(levels["at"].dt.floor("10min")):
        if rows.level.min() < 450 or rows.level.max() > 850:
            expected.append((start.to_pydatetime(), len(rows), rows.level.min(), rows.level.max(), int((rows.label == "Attack").sum())))
    assert_same_rows(raw_rows(plant.plant_level_threshold(spark, sf001)), expected)


def test_profiles_of_the_flow_table(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        table = pd.read_parquet(f"{data_dir}/device_flows.parquet")
        counts = [(i, c, table[c].nunique()) for i, c in enumerate(table.columns)]
        profile = flows.profile_and_prune_flows(spark, data_dir)
        assert sorted(map(tuple, profile.collect())) == [(*row, row[2] > 1) for row in counts]
        near = {r.column_name: r.distinct_estimate for r in flows.distinct_profile_approx(spark, data_dir).collect()}
        assert all(near[c] == pytest.approx(n, rel=0.05) for _, c, n in counts)
        pruned, kept = prune_constant_columns(flows.flows(spark, data_dir), profile.drop("kept"))
        assert pruned.columns == kept == [c for _, c, n in counts if n > 1]


def test_error_logs_by_hour(spark, sf001):
    docs = logs.log_documents(spark, sf001, topics=("logs",)).select("ts", "level", "type").collect()
    hour = lambda ts: ts.replace(minute=0, second=0, microsecond=0)
    errors = Counter(hour(d.ts) for d in docs if d.level == "ERROR" or d.type == "error")
    times = [hour(d.ts) for d in docs if d.ts]
    span = int((max(times) - min(times)).total_seconds()) // 3600 + 1
    hours = [min(times) + dt.timedelta(hours=h) for h in range(span)]
    assert sorted(raw_rows(logs.log_error_spikes(spark, sf001))) == [(h, errors[h], errors[h] > 10) for h in hours]


def test_streamed_log_documents_equal_the_batch(spark, sf001):
    expected = logs.format_logs(spark, sf001)
    assert_same_rows(raw_rows(jobs.format_logs_stream(spark, sf001).select(*expected.columns)), raw_rows(expected))
