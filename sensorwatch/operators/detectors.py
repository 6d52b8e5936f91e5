"""Detectors over keyed event streams: counts per window, thresholds, rules and drift.

Row-ordered detectors (moving averages, rolling deviation) live in ``series``; the
functions here are either window aggregations, which Spark combines map-side so a
hot key costs no more than any other, or the DDM drift state machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.operators.series import (CHUNK, DEFAULT_TARGET_ROWS, assign_chunks, needs_chunks, null_safe_keys,
                                          sequential_scan)
from sensorwatch.session import materialize

HOUR_US = 3_600_000_000


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def count_anomalies(events: DataFrame, keys: Sequence[str], ts: str, low: int | None = 1, high: int | None = 20,
                    period: str = "hour") -> DataFrame:
    """Events per key and period, every period from a key's first to its last event included.

    Empty periods count 0.  ``status`` is ``dip`` below ``low``, ``spike`` above ``high``,
    else ``normal``.  Output: keys, ``{period}_start``, ``events``, ``status``.
    """
    start_col = f"{period}_start"
    counts = (events.select(*keys, F.date_trunc(period, F.col(ts)).alias(start_col))
              .groupBy(*keys, start_col).agg(F.count(F.lit(1)).alias("events")))
    return fill_periods(counts, keys, low, high, period)


def fill_periods(counts: DataFrame, keys: Sequence[str], low: int | None = 1, high: int | None = 20,
                 period: str = "hour") -> DataFrame:
    """Complete per-key period counts (``keys, {period}_start, events``) with zero periods and a status.

    Each counted period emits itself plus the empty periods up to the key's next counted one, so
    the gaps are filled in one pass over the counts (one window per key over at most its number
    of periods), with no grid join.
    """
    keys = list(keys)
    start_col = f"{period}_start"
    step = F.expr(f"INTERVAL 1 {period.upper()}")
    nxt = F.lead(start_col).over(Window.partitionBy(*keys).orderBy(start_col))
    with_next = counts.withColumn("_next", nxt)
    gap = F.when(F.col("_next") > F.col(start_col) + step,
                 F.sequence(F.col(start_col) + step, F.col("_next") - step, step)).otherwise(
        F.array().cast(T.ArrayType(T.TimestampType())))
    entries = F.concat(F.array(F.struct(F.col(start_col).alias("p"), F.col("events").cast("long").alias("e"))),
                       F.transform(gap, lambda p: F.struct(p.alias("p"), F.lit(0).cast("long").alias("e"))))
    filled = with_next.select(*keys, F.inline(entries)).withColumnsRenamed({"p": start_col, "e": "events"})
    status = F.lit("normal")
    if high is not None:
        status = F.when(F.col("events") > high, "spike").otherwise(status)
    if low is not None:
        status = F.when(F.col("events") < low, "dip").otherwise(status)
    return filled.withColumn("status", status)


def time_threshold(readings: DataFrame, keys: Sequence[str], ts: str, value: str, width: str = "10 minutes",
                   low: float | None = None, high: float | None = None, stat: str = "avg") -> DataFrame:
    """Flag tumbling windows whose statistic of ``value`` lies outside ``[low, high]``.

    Output: keys, ``window_start``, ``window_end``, ``readings``, ``stat_value``.
    """
    agg = {"avg": F.avg, "min": F.min, "max": F.max, "sum": F.sum}[stat]
    w = (readings.groupBy(*keys, F.window(ts, width).alias("_w"))
         .agg(F.count(F.lit(1)).alias("readings"), agg(value).alias("stat_value")))
    outside = F.lit(False)
    if low is not None:
        outside = outside | (F.col("stat_value") < low)
    if high is not None:
        outside = outside | (F.col("stat_value") > high)
    return w.where(outside).select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                                   "readings", "stat_value")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_name: str
    field: str
    op: str
    threshold: float
    severity: str
    enabled: bool = True


_OPS = {"<": lambda v, t: v < t, ">": lambda v, t: v > t, "<=": lambda v, t: v <= t, ">=": lambda v, t: v >= t}
MAX_RULES = 10_000


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rule table (a configuration table, bounded in size; checked before it is read)."""
    rows = rules.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError("rule table too large")
    out = []
    for r in rows:
        if r["op"] not in _OPS:
            raise ValueError(f"unknown operator {r['op']!r} in rule {r['rule_id']}")
        out.append(Rule(int(r["rule_id"]), r["rule_name"], r["field"], r["op"], float(r["threshold"]), r["severity"],
                        bool(r["enabled"])))
    return sorted(out, key=lambda r: r.rule_id)


def rule_hits(readings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per reading and firing rule, with ``rule_id``, ``rule_name``, ``severity``, ``value``.

    Rules compile into one array of conditional structs that is exploded, so every rule
    is evaluated in the same pass with no join.  A NULL or NaN value never fires;
    disabled rules are skipped.  ``readings`` holds one double column per rule field.
    """
    cases = []
    for r in rules:
        if not r.enabled:
            continue
        v = F.col(r.field)
        fires = v.isNotNull() & ~F.isnan(v) & _OPS[r.op](v, F.lit(r.threshold))
        cases.append(F.when(fires, F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.rule_name).alias("rule_name"),
                                            F.lit(r.severity).alias("severity"), v.alias("value"))))
    fields = sorted({r.field for r in rules})
    base = readings.drop(*fields)
    if not cases:
        empty = T.StructType([T.StructField("rule_id", T.IntegerType()), T.StructField("rule_name", T.StringType()),
                              T.StructField("severity", T.StringType()), T.StructField("value", T.DoubleType())])
        return readings.select(*base.columns, F.inline(F.array().cast(T.ArrayType(empty)))).limit(0)
    hits = readings.select(*base.columns, F.inline(F.array_compact(F.array(*cases))))
    return hits


def alerts(hits: DataFrame, keys: Sequence[str], ts: str, period: str = "hour",
           carry: Sequence[str] = ()) -> DataFrame:
    """One alert per key and tumbling period: the earliest hit time and the number of hits."""
    return (hits.groupBy(*keys, *carry, F.date_trunc(period, F.col(ts)).alias("period_start"))
            .agg(F.min(ts).alias("first_ts"), F.count(F.lit(1)).alias("hits")))


# DDM drift detection (Gama et al., 2004).
DDM_SCHEMA_FIELDS = [T.StructField("n", T.LongType()), T.StructField("p", T.DoubleType()),
                     T.StructField("s", T.DoubleType()), T.StructField("state", T.StringType())]

# A DDM state: rows and errors since the last reset, and p and s where their sum was least.
START = ("_n", "_errs", "_p_min", "_s_min")
FRESH = (0, 0, math.inf, math.inf)


def ddm_states(errors: np.ndarray, state, min_n: int = 30, warn: float = 2.0, drift: float = 3.0,
               block: int = 256, max_block: int = 1 << 16):
    """Run DDM over a run of 0/1 errors from ``state = (n, errs, p_min, s_min)`` (None = fresh).

    Between two drifts every quantity is a prefix sum or a running minimum, so the run is
    evaluated a block at a time with NumPy: cumulative counts give ``p`` and ``s``, the running
    minimum of ``p + s`` (strict improvements only) gives ``p_min`` and ``s_min``, and the first
    drift in the block ends it, resetting the state.  Blocks double while no drift occurs.  The
    arithmetic is the same as a row-by-row scan, so the states are identical.
    """
    n, errs, p_min, s_min = state if state is not None else FRESH
    errors = np.asarray(errors, dtype=np.int64)
    m = len(errors)
    out_n = np.empty(m, dtype=np.int64)
    out_p = np.empty(m)
    out_s = np.empty(m)
    out_code = np.zeros(m, dtype=np.int8)
    pos = 0
    size = block
    while pos < m:
        chunk = errors[pos:pos + size]
        k = len(chunk)
        nn = n + np.arange(1, k + 1, dtype=np.int64)
        ee = errs + np.cumsum(chunk)
        p = ee / nn
        s = np.sqrt(p * (1.0 - p) / nn)
        ps = p + s
        eligible = nn >= min_n
        cand = np.where(eligible, ps, math.inf)
        before = np.minimum.accumulate(np.concatenate(([p_min + s_min], cand)))[:-1]
        improved = cand < before
        last = np.maximum.accumulate(np.where(improved, np.arange(k), -1))
        has = last >= 0
        idx = np.where(has, last, 0)
        pm = np.where(has, p[idx], p_min)
        sm = np.where(has, s[idx], s_min)
        is_drift = eligible & (ps > pm + drift * sm)
        is_warn = eligible & ~is_drift & (ps > pm + warn * sm)
        hits = np.flatnonzero(is_drift)
        stop = hits[0] + 1 if len(hits) else k
        sl = slice(pos, pos + stop)
        out_n[sl], out_p[sl], out_s[sl] = nn[:stop], p[:stop], s[:stop]
        out_code[sl] = np.where(is_drift[:stop], 2, np.where(is_warn[:stop], 1, 0))
        pos += stop
        if len(hits):
            n, errs, p_min, s_min = FRESH
            size = block
        else:
            n, errs = int(nn[-1]), int(ee[-1])
            p_min, s_min = float(pm[-1]), float(sm[-1])
            size = min(size * 2, max_block)
    labels = np.array(["normal", "warning", "drift"], dtype=object)[out_code]
    return (out_n, out_p, out_s, list(labels)), (n, errs, p_min, s_min)


def _packed_errors(chunked: DataFrame, keys: list[str], order_cols: Sequence[str], error_col: str) -> DataFrame:
    """Each chunk's errors in order as runs of one bit a row: (keys, chunk, ``_run``, ``_rows``, ``_bits``)."""
    slim = chunked.select(*keys, CHUNK, *[c for c in order_cols if c not in keys], error_col)
    schema = T.StructType([slim.schema[k] for k in (*keys, CHUNK)] + [
        T.StructField("_run", T.LongType()), T.StructField("_rows", T.LongType()), T.StructField("_bits", T.BinaryType())])

    def pack(_key, batch: pd.DataFrame, run):
        run = run or 0
        out = batch[[*keys, CHUNK]].iloc[:1].copy()
        out["_run"], out["_rows"] = run, len(batch)
        out["_bits"] = [np.packbits(batch[error_col].to_numpy(dtype=bool)).tobytes()]
        return out, run + 1

    return sequential_scan(slim, [*keys, CHUNK], order_cols, pack, schema)


def _chunk_starts(packed: DataFrame, keys: list[str], rule: tuple) -> DataFrame:
    """The DDM state in which each chunk starts, from one pass over the packed errors of its series."""
    schema = T.StructType([packed.schema[k] for k in (*keys, CHUNK)] + [
        T.StructField(c, t()) for c, t in zip(START, (T.LongType, T.LongType, T.DoubleType, T.DoubleType))])

    def follow(_key, batch: pd.DataFrame, state):
        state = state or FRESH
        starts = []
        for run, rows, bits in zip(batch["_run"], batch["_rows"], batch["_bits"]):
            if run == 0:
                starts.append(state)
            _, state = ddm_states(np.unpackbits(np.frombuffer(bits, np.uint8), count=rows), state, *rule)
        out = batch.loc[batch["_run"] == 0, [*keys, CHUNK]].copy()
        for column, values in zip(START, zip(*starts)):
            out[column] = values
        return out, state

    return sequential_scan(packed, keys, [CHUNK, "_run"], follow, schema)


def error_rate_drift(scored: DataFrame, keys: Sequence[str], order_cols: Sequence[str], error_col: str = "error",
                     min_n: int = 30, warn: float = 2.0, drift: float = 3.0,
                     target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """DDM per series over a boolean error column; adds ``n``, ``p``, ``s`` and ``state``.

    The state machine resets on drift, so a row's state depends on all rows before it.  Series longer than
    ``target_rows`` are cut into chunks by time (the first of ``order_cols``).  One pass over a series' errors,
    a bit a row, finds the state in which each chunk starts; then all chunks are evaluated side by side.
    Rows stream through sorted partitions, so memory stays bounded.
    """
    rule = (min_n, warn, drift)
    work, wkeys = null_safe_keys(scored, keys)
    work = materialize(work)
    series = wkeys
    if needs_chunks(work, wkeys, target_rows):
        chunked = assign_chunks(work, wkeys, order_cols[0], target_rows)
        starts = _chunk_starts(_packed_errors(chunked, wkeys, order_cols, error_col), wkeys, rule)
        work, series = chunked.join(starts, [*wkeys, CHUNK], "inner"), [*wkeys, CHUNK]
    out_schema = T.StructType(list(scored.schema.fields) + DDM_SCHEMA_FIELDS)

    def step(_key, batch: pd.DataFrame, state):
        if state is None and CHUNK in series:
            state = tuple(batch[c].iloc[0] for c in START)
        (n, p, s, st), state = ddm_states(batch[error_col].to_numpy(dtype=bool), state, *rule)
        out = batch[scored_columns].copy()
        out["n"], out["p"], out["s"], out["state"] = n, p, s, st
        return out, state

    scored_columns = scored.columns
    return sequential_scan(work, series, order_cols, step, out_schema)
