"""Row-ordered detectors: hand-worked cases and the chunked path against a single window."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.operators import series
from sensorwatch.operators.detectors import ddm_states, error_rate_drift

T0 = dt.datetime(2026, 3, 2)


def _series(spark, values, key="d1", minutes=1):
    rows = [(key, T0 + dt.timedelta(minutes=i * minutes), 0, i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "device string, ts timestamp, partition int, offset long, value double")


ORDER = ("ts", "partition", "offset")


def test_sma_short_start(spark):
    out = series.sma(_series(spark, [10, 20, 30, 40]), ["device"], ORDER, "ts", "value", n=3)
    assert [r.sma for r in out.orderBy("offset").collect()] == [10, 15, 20, 30]


def test_ema_seeded_with_first(spark):
    out = series.ema(_series(spark, [10, 20, 30, 40]), ["device"], ORDER, "ts", "value", alpha=0.25)
    assert [r.ema for r in out.orderBy("offset").collect()] == [10, 12.5, 16.875, 22.65625]


def test_rolling_deviation_flags_only_outlier(spark):
    out = series.rolling_deviation(_series(spark, [1, 2, 3, 10]), ["device"], ORDER, "ts", "value", n=3, z=3)
    rows = out.orderBy("offset").collect()
    assert [r.flagged for r in rows] == [False, False, False, True]
    assert rows[3].mean == 2 and rows[3].sd == 1 and rows[3].score == 8
    assert rows[0].mean is None and rows[0].sd is None


def test_zero_deviation_flags_any_other_value(spark):
    out = series.rolling_deviation(_series(spark, [5, 5, 5, 5, 6]), ["device"], ORDER, "ts", "value", n=3, z=3)
    rows = out.orderBy("offset").collect()
    assert rows[3].flagged is False and rows[3].score is None
    assert rows[4].flagged is True


def _many_series(spark):
    # a hot key with most rows, a few small keys, a NULL key, ties in time and a late row
    rows = []
    for i in range(600):
        rows.append(("hot", T0 + dt.timedelta(seconds=37 * i), i % 3, i, float((i * 7919) % 101)))
    for k in range(4):
        for i in range(30):
            rows.append((f"k{k}", T0 + dt.timedelta(minutes=5 * i), 1, 10_000 + 100 * k + i, float((i * 31 + k) % 17)))
    rows.append((None, T0, 0, 99_999, 1.0))
    rows.append((None, T0, 0, 99_998, 2.0))
    rows.append(("hot", T0 + dt.timedelta(seconds=5), 2, 50_000, 3.0))
    return spark.createDataFrame(rows, "device string, ts timestamp, partition int, offset long, value double")


def test_chunked_windows_equal_single_window(spark):
    df = _many_series(spark)
    n = 20
    w = Window.partitionBy("device").orderBy(*ORDER)
    expected_sma = {r.offset: r.s for r in df.select("offset", F.avg("value").over(w.rowsBetween(-(n - 1), 0)).alias("s")).collect()}
    frame = w.rowsBetween(-n, -1)
    expected_sd = {r.offset: r.s for r in df.select("offset", F.stddev_samp("value").over(frame).alias("s"),
                                                    F.count("value").over(frame).alias("c")).collect() if True}
    for target in (7, 50, 10_000):
        got = series.sma(df, ["device"], ORDER, "ts", "value", n=n, target_rows=target)
        assert {r.offset: r.sma for r in got.collect()} == expected_sma
        dev = series.rolling_deviation(df, ["device"], ORDER, "ts", "value", n=n, target_rows=target)
        for r in dev.collect():
            if r.sd is not None:
                assert abs(r.sd - expected_sd[r.offset]) < 1e-9
        assert dev.count() == df.count()


def test_chunked_ema_equals_sequential(spark):
    df = _many_series(spark)
    pdf = df.toPandas().sort_values(["device", "ts", "partition", "offset"], na_position="first")
    expected = {}
    for _, g in pdf.groupby(pdf["device"].fillna("\0null"), sort=False):
        e = None
        for off, x in zip(g["offset"], g["value"]):
            e = x if e is None else 0.25 * x + 0.75 * e
            expected[off] = e
    for target in (9, 100_000):
        got = series.ema(df, ["device"], ORDER, "ts", "value", alpha=0.25, target_rows=target)
        rows = got.collect()
        assert len(rows) == len(expected)
        for r in rows:
            assert abs(r.ema - expected[r.offset]) < 1e-9


def test_ddm_drift_after_clean_run():
    errors = [0] * 100 + [1]
    (n, p, s, state), _ = ddm_states(pd.Series(errors).to_numpy(dtype=bool), None)
    assert state[:100] == ["normal"] * 100
    assert state[100] == "drift"


def test_ddm_state_carries_across_batches():
    errs = ([0] * 40 + [1] * 3 + [0] * 20) * 3
    whole, _ = ddm_states(pd.Series(errs).to_numpy(dtype=bool), None)
    first, st = ddm_states(pd.Series(errs[:70]).to_numpy(dtype=bool), None)
    second, _ = ddm_states(pd.Series(errs[70:]).to_numpy(dtype=bool), st)
    assert list(whole[3]) == list(first[3]) + list(second[3])


def test_trailing_range_mean_equals_range_window(spark):
    rows = []
    for i in range(400):
        rows.append(("hot", T0 + dt.timedelta(hours=3 * i), float((i * 37) % 23)))
    for i in range(40):
        rows.append(("cold", T0 + dt.timedelta(days=i // 3), float(i)))
    rows += [(None, T0, 1.0), (None, T0 + dt.timedelta(days=7), 3.0), (None, T0 + dt.timedelta(days=7, seconds=1), 5.0),
             ("cold", T0 + dt.timedelta(days=2), 7.0), ("cold", T0 + dt.timedelta(days=2), 7.0)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double").withColumn("id", F.monotonically_increasing_id())
    w = Window.partitionBy("k").orderBy(F.unix_micros("t")).rangeBetween(-7 * 86400 * 1_000_000, 0)
    expected = sorted((r.id, r.a, r.c) for r in df.select("id", F.avg("v").over(w).alias("a"), F.count("v").over(w).alias("c")).collect())
    got = sorted((r.id, r._avg, r._cnt) for r in series.trailing_range_mean(df, ["k"], "t", "v", 7 * 86400).collect())
    assert [g[0] for g in got] == [e[0] for e in expected]
    for (_, a, c), (_, ea, ec) in zip(got, expected):
        assert c == ec and (a == ea or abs(a - ea) < 1e-9)


def test_trailing_range_mean_keeps_small_values_after_large_ones(spark):
    rows = [(T0 + dt.timedelta(days=i), 1e17 if i < 5 else 0.1) for i in range(40)]
    df = spark.createDataFrame(rows, "t timestamp, v double").withColumn("k", F.lit("a"))
    late = series.trailing_range_mean(df, ["k"], "t", "v", 7 * 86400).where(F.col("t") > F.lit(T0 + dt.timedelta(days=12)))
    assert {(round(r._avg, 12), r._cnt) for r in late.collect()} == {(0.1, 8)}


def test_drift_of_a_hot_device_equals_a_row_scan(spark):
    rng = np.random.default_rng(5)
    errors = np.concatenate([rng.random(400) < rate for rate in (0.02, 0.3, 0.0, 0.6, 0.05)])
    rows = [("hot", T0 + dt.timedelta(seconds=7 * i), i, bool(e)) for i, e in enumerate(errors)]
    rows += [(None, T0 + dt.timedelta(seconds=i), i, bool(e)) for i, e in enumerate(errors[300:700])]
    rows += [("quiet", T0, 0, False), ("hot", None, -1, False)]
    df = spark.createDataFrame(rows, "device string, ts timestamp, offset long, error boolean")
    expected = {}
    for device in ("hot", None, "quiet"):
        own = sorted((r for r in rows if r[0] == device), key=lambda r: (r[1] is not None, r[1] or T0, r[2]))
        expected |= {(device, r[2]): state for r, state in zip(own, _ddm_row_by_row([r[3] for r in own]))}
    assert sum(state[3] == "drift" for state in expected.values()) > 3
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for target, batch in ((50, 20), (300, 10_000), (1_000_000, 10_000)):
            spark.conf.set(key, str(batch))
            got = error_rate_drift(df, ["device"], ["ts", "offset"], target_rows=target)
            assert got.columns == [*df.columns, "n", "p", "s", "state"]
            assert {(r.device, r.offset): (r.n, r.p, r.s, r.state) for r in got.collect()} == expected
    finally:
        spark.conf.set(key, before)


def _ddm_row_by_row(errors, min_n=30, warn=2.0, drift=3.0):
    n, errs, p_min, s_min = 0, 0, math.inf, math.inf
    out = []
    for e in errors:
        n += 1
        errs += int(e)
        p = errs / n
        s = math.sqrt(p * (1.0 - p) / n)
        if n >= min_n and p + s < p_min + s_min:
            p_min, s_min = p, s
        if n >= min_n and p + s > p_min + drift * s_min:
            label = "drift"
        elif n >= min_n and p + s > p_min + warn * s_min:
            label = "warning"
        else:
            label = "normal"
        out.append((n, p, s, label))
        if label == "drift":
            n, errs, p_min, s_min = 0, 0, math.inf, math.inf
    return out


@pytest.mark.parametrize("seed", range(6))
def test_ddm_blocks_equal_row_by_row(seed):
    rng = np.random.default_rng(seed)
    parts = []
    for _ in range(12):
        rate = rng.choice([0.0, 0.02, 0.1, 0.4, 0.9])
        parts.append(rng.random(int(rng.integers(1, 900))) < rate)
    errors = np.concatenate(parts)
    expected = _ddm_row_by_row(errors)
    for block, max_block in ((1, 1), (7, 64), (256, 1 << 16)):
        (n, p, s, state), _ = ddm_states(errors, None, block=block, max_block=max_block)
        assert list(n) == [r[0] for r in expected]
        assert list(p) == [r[1] for r in expected]
        assert list(s) == [r[2] for r in expected]
        assert list(state) == [r[3] for r in expected]


def test_sequential_scan_carries_state_per_key(spark):
    rows = [("a", i, 1.0) for i in range(50)] + [(None, i, 2.0) for i in range(30)] + [("b", i, 3.0) for i in range(7)]
    rows += [("a", 50, 5.0), (None, 30, 7.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    schema = T.StructType(df.schema.fields + [T.StructField("running", T.DoubleType()),
                                              T.StructField("seen", T.LongType())])

    def step(_key, batch, state):
        total, count = state if state is not None else (0.0, 0)
        out = batch.copy()
        sums = total + batch["v"].cumsum().to_numpy()
        counts = count + np.arange(1, len(batch) + 1)
        out["running"], out["seen"] = sums, counts
        return out, (float(sums[-1]), int(counts[-1]))

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for batch_rows in (3, 10_000):
            spark.conf.set(key, str(batch_rows))
            for parts in (1, 3):
                got = sorted((r.k or "", r.t, r.running, r.seen) for r in
                             series.sequential_scan(df, ["k"], ["t"], step, schema, parts).collect())
                expected = []
                for k in ("a", None, "b"):
                    acc = 0.0
                    for n, (_, t, v) in enumerate(sorted(r for r in rows if r[0] == k), 1):
                        acc += v
                        expected.append((k or "", t, acc, n))
                assert got == sorted(expected)
    finally:
        spark.conf.set(key, before)
