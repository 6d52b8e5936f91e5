"""Per-device series detectors with their state in the streaming checkpoint.

Each device's state (``applyInPandasWithState``) holds its last ``tail_rows`` rows in series
order and, for recurrences, the detector state just before the first of them.  A micro-batch
merges its rows into the tail and recomputes results from the first position it changes:
rows in order cost only their own work, and a late record that lands inside the tail
corrects exactly the results it changes (they are emitted again).

A record older than a device's whole tail cannot be placed from state.  Its rows are emitted
unscored with a rebuild mark, and the sink recomputes that device from the result log with
the batch operator.  Window detectors keep going from state afterwards (their tail is still
the true suffix of the series); recurrences cannot, so such a device stays on the rebuild
path until the stream ends.

Every emitted row goes to a log partitioned by key bucket and batch id, so a retried
micro-batch rewrites the same partitions; the result table keeps the newest version of each
record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from sensorwatch.operators import series
from sensorwatch.operators.detectors import ddm_states, error_rate_drift
from sensorwatch.streaming.runner import BATCH, read_output, run_until_done, start_batches, write_batch

KEY_COLUMNS = ("device", "partition", "offset", "ts")
BUCKET = "_bucket"
REBUILD = "_rebuild"
KIND = "_kind"
ORDER = ("ts", "partition", "offset")
DEFAULT_TAIL_ROWS = 1024

STATE_SCHEMA = T.StructType([
    T.StructField("ts", T.ArrayType(T.LongType())), T.StructField("part", T.ArrayType(T.IntegerType())),
    T.StructField("off", T.ArrayType(T.LongType())), T.StructField("val", T.ArrayType(T.DoubleType())),
    T.StructField("snap", T.ArrayType(T.DoubleType())), T.StructField("head", T.BooleanType()),
    T.StructField("external", T.BooleanType())])


def bucket_of(keys, buckets: int):
    """Hash bucket of the key columns, a partition column that keeps one device's rows together."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class SeriesKernel:
    """A detector over one ordered series of numbers.

    ``lookback`` rows before a position are enough to compute its result (window detectors);
    ``recurrent`` detectors instead carry ``snap`` (a list of floats) from row to row.
    ``compute(vals, start, head, snap)`` returns result columns for ``vals[start:]``, where
    ``vals[0]`` is the series' first row when ``head`` and ``snap`` is the state before
    ``vals[0]``.  ``advance(vals, snap)`` is the state after ``vals``.  ``batch(readings)``
    computes the same results over whole series with Spark.
    """
    value: str
    value_type: T.DataType
    outputs: tuple[T.StructField, ...]
    lookback: int
    recurrent: bool
    compute: Callable
    advance: Callable | None
    batch: Callable[[DataFrame], DataFrame]


def sma_kernel(n: int = 20) -> SeriesKernel:
    def compute(vals, start, head, snap):
        lo_all = max(0, start - (n - 1))
        seg = vals[lo_all:]
        c = np.concatenate(([0.0], np.cumsum(seg)))
        idx = np.arange(start, len(vals)) - lo_all
        lo = np.maximum(0, idx - (n - 1))
        return {"sma": (c[idx + 1] - c[lo]) / (idx + 1 - lo)}

    return SeriesKernel("value", T.DoubleType(), (T.StructField("sma", T.DoubleType()),), n - 1, False, compute, None,
                        lambda r: series.sma(r, ["device"], ORDER, "ts", "value", n=n))


def rolling_kernel(n: int = 20, z: float = 3.0) -> SeriesKernel:
    def compute(vals, start, head, snap):
        rows = np.arange(start, len(vals))
        m = len(rows)
        mean = np.full(m, np.nan)
        sd = np.full(m, np.nan)
        full = rows >= n
        if full.any() and len(vals) >= n:
            windows = np.lib.stride_tricks.sliding_window_view(vals, n)
            w = windows[rows[full] - n]
            mean[full] = w.mean(axis=1)
            sd[full] = w.std(axis=1, ddof=1)
        x = vals[start:]
        dev = np.abs(x - mean)
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(full & (sd != 0), dev / sd, np.nan)
        flagged = full & (dev > z * sd)
        return {"mean": mean, "sd": sd, "score": score, "flagged": flagged}

    outs = (T.StructField("mean", T.DoubleType()), T.StructField("sd", T.DoubleType()),
            T.StructField("score", T.DoubleType()), T.StructField("flagged", T.BooleanType()))
    return SeriesKernel("value", T.DoubleType(), outs, n, False, compute, None,
                        lambda r: series.rolling_deviation(r, ["device"], ORDER, "ts", "value", n=n, z=z))


def ema_kernel(alpha: float = 0.25) -> SeriesKernel:
    def start_value(vals, snap):
        return float(snap[0]) if snap else float(vals[0])

    def compute(vals, start, head, snap):
        before = advance(vals[:start], snap) if start else snap
        seg = vals[start:]
        return {"ema": series.ema_values(seg, start_value(seg, before), alpha)}

    def advance(vals, snap):
        if len(vals) == 0:
            return snap
        return [float(series.ema_values(vals, start_value(vals, snap), alpha)[-1])]

    return SeriesKernel("value", T.DoubleType(), (T.StructField("ema", T.DoubleType()),), 0, True, compute, advance,
                        lambda r: series.ema(r, ["device"], ORDER, "ts", "value", alpha=alpha))


def ddm_kernel(min_n: int = 30, warn: float = 2.0, drift: float = 3.0) -> SeriesKernel:
    def as_state(snap):
        return None if not snap else (int(snap[0]), int(snap[1]), snap[2], snap[3])

    def compute(vals, start, head, snap):
        before = advance(vals[:start], snap) if start else snap
        (n, p, s, st), _ = ddm_states(vals[start:].astype(bool), as_state(before), min_n, warn, drift)
        return {"n": n, "p": p, "s": s, "state": np.asarray(st, dtype=object)}

    def advance(vals, snap):
        if len(vals) == 0:
            return snap
        _, (n, errs, p_min, s_min) = ddm_states(vals.astype(bool), as_state(snap), min_n, warn, drift)
        return [float(n), float(errs), p_min, s_min]

    outs = (T.StructField("n", T.LongType()), T.StructField("p", T.DoubleType()), T.StructField("s", T.DoubleType()),
            T.StructField("state", T.StringType()))
    return SeriesKernel("error", T.BooleanType(), outs, 0, True, compute, advance,
                        lambda r: error_rate_drift(r, ["device"], ORDER, "error", min_n, warn, drift))


def _output_schema(kernel: SeriesKernel) -> T.StructType:
    return T.StructType([T.StructField("device", T.StringType()), T.StructField("partition", T.IntegerType()),
                         T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
                         T.StructField(kernel.value, kernel.value_type), *kernel.outputs,
                         T.StructField(REBUILD, T.BooleanType())])


def _handler(kernel: SeriesKernel, tail_rows: int):
    need = max(1, kernel.lookback)

    def emit(device, ts, part, off, vals, results, rebuild):
        frame = {"device": device, "partition": part.astype(np.int32), "offset": off,
                 "ts": pd.to_datetime(ts, unit="us", utc=True).tz_localize(None),
                 kernel.value: vals.astype(bool) if kernel.value_type == T.BooleanType() else vals}
        for f in kernel.outputs:
            if results is None:
                frame[f.name] = None
            elif isinstance(f.dataType, T.DoubleType):
                frame[f.name] = pd.Series(results[f.name], dtype="float64").astype("Float64")
            else:
                frame[f.name] = results[f.name]
        frame[REBUILD] = rebuild
        return pd.DataFrame(frame)

    def handle(key, pdfs, state):
        new = pd.concat(list(pdfs), ignore_index=True)
        device = key[0]
        if new.empty:
            return
        n_ts = (new["ts"].astype("datetime64[us]").astype(np.int64)).to_numpy()
        n_part = new["partition"].to_numpy(dtype=np.int64)
        n_off = new["offset"].to_numpy(dtype=np.int64)
        n_val = new[kernel.value].to_numpy(dtype=np.float64)
        if state.exists:
            ts0, part0, off0, val0, snap, head, external = state.get
            ts0, part0 = np.asarray(ts0, dtype=np.int64), np.asarray(part0, dtype=np.int64)
            off0, val0 = np.asarray(off0, dtype=np.int64), np.asarray(val0, dtype=np.float64)
            snap = list(snap) if snap is not None else []
        else:
            ts0 = part0 = off0 = np.empty(0, dtype=np.int64)
            val0 = np.empty(0)
            snap, head, external = [], True, False
        order = np.lexsort((n_off, n_part, n_ts))
        n_ts, n_part, n_off, n_val = n_ts[order], n_part[order], n_off[order], n_val[order]
        if external:
            yield emit(device, n_ts, n_part, n_off, n_val, None, True)
            return
        ts = np.concatenate((ts0, n_ts))
        part = np.concatenate((part0, n_part))
        off = np.concatenate((off0, n_off))
        val = np.concatenate((val0, n_val))
        is_new = np.concatenate((np.zeros(len(ts0), bool), np.ones(len(n_ts), bool)))
        merged = np.lexsort((off, part, ts))
        ts, part, off, val, is_new = ts[merged], part[merged], off[merged], val[merged], is_new[merged]
        pos = int(np.argmax(is_new))
        if not head and pos < need:
            yield emit(device, n_ts, n_part, n_off, n_val, None, True)
            if kernel.recurrent:
                state.update(([], [], [], [], [], False, True))
                return
            first_old = int(np.argmax(~is_new))
            keep = ~(is_new & (np.arange(len(ts)) < first_old))
            ts, part, off, val = ts[keep], part[keep], off[keep], val[keep]
        else:
            results = kernel.compute(val, pos, head, snap)
            yield emit(device, ts[pos:], part[pos:], off[pos:], val[pos:], results, False)
        cut = max(0, len(ts) - tail_rows)
        if kernel.recurrent and cut:
            snap = kernel.advance(val[:cut], snap)
        state.update((ts[cut:].tolist(), part[cut:].tolist(), off[cut:].tolist(), val[cut:].tolist(),
                      list(snap), bool(head and cut == 0), False))

    return handle


class KeyedSeriesStream:
    """Run ``kernel`` per device over a stream of readings (``device, partition, offset, ts, <value>``).

    ``publish(rows, batch_id, kind)``, when given, also receives every written version of the
    results, so another table can follow them (``kind`` 1 marks rebuilt rows).
    """

    def __init__(self, spark: SparkSession, root: str, kernel: SeriesKernel, tail_rows: int = DEFAULT_TAIL_ROWS,
                 buckets: int = 64, publish: Callable[[DataFrame, int, int], None] | None = None):
        self.spark = spark
        self.publish = publish
        self.root = root.rstrip("/")
        self.kernel = kernel
        self.tail_rows = tail_rows
        self.buckets = buckets
        self.log = f"{self.root}/log"
        self.checkpoint = f"{self.root}/checkpoint"
        self.schema = _output_schema(kernel).add(BUCKET, T.IntegerType()).add(KIND, T.IntegerType())

    def results(self, readings: DataFrame) -> DataFrame:
        """The stateful per-device stream of (re)computed results."""
        return (readings.where(F.col("device").isNotNull())
                .select("device", "partition", "offset", "ts", self.kernel.value)
                .groupBy("device")
                .applyInPandasWithState(_handler(self.kernel, self.tail_rows), _output_schema(self.kernel),
                                        STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))

    def _write(self, df: DataFrame, batch_id: int, kind: int) -> None:
        tagged = df.withColumns({BUCKET: bucket_of(["device"], self.buckets), KIND: F.lit(kind)})
        write_batch(tagged.sortWithinPartitions("device", *ORDER), self.log, batch_id, (BUCKET, KIND))
        if self.publish is not None:
            written = (read_output(self.spark, self.log, self.schema)
                       .where((F.col(BATCH) == batch_id) & (F.col(KIND) == kind) & ~F.col(REBUILD)))
            self.publish(written.drop(BUCKET, BATCH, REBUILD), batch_id, kind)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, batch_id, 0)
        marked = read_output(self.spark, self.log, self.schema).where((F.col(BATCH) == batch_id) & (F.col(KIND) == 0) & F.col(REBUILD))
        devices = marked.select("device", BUCKET).distinct()
        buckets = [r[0] for r in devices.select(BUCKET).distinct().collect()]
        if not buckets:
            return
        history = (read_output(self.spark, self.log, self.schema).where(F.col(BUCKET).isin(buckets))
                   .join(devices.select("device"), "device", "left_semi")
                   .select(*KEY_COLUMNS, self.kernel.value).dropDuplicates(["partition", "offset"]))
        rebuilt = self.kernel.batch(history).select(*KEY_COLUMNS, self.kernel.value,
                                                    *[f.name for f in self.kernel.outputs])
        self._write(rebuilt.withColumn(REBUILD, F.lit(False)), batch_id, 1)

    def run(self, readings: DataFrame, available_now: bool = True) -> None:
        run_until_done(start_batches(self.results(readings), self.handle, self.checkpoint, available_now))

    def table(self) -> DataFrame:
        """Newest version of every record's result."""
        cols = [*KEY_COLUMNS, self.kernel.value, *[f.name for f in self.kernel.outputs]]
        log = read_output(self.spark, self.log, self.schema).where(~F.col(REBUILD))
        newest = Window.partitionBy("partition", "offset").orderBy(F.col(BATCH).desc(), F.col(KIND).desc())
        return (log.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).select(*cols))


def run_keyed(spark: SparkSession, readings: DataFrame, root: str, kernel: SeriesKernel,
              tail_rows: int = DEFAULT_TAIL_ROWS) -> DataFrame:
    job = KeyedSeriesStream(spark, root, kernel, tail_rows)
    job.run(readings)
    return job.table()
