"""Ordered series split into bounded chunks, so one hot key never lands in one task.

A series is the rows sharing ``keys``, ordered by ``order_cols`` (time first).  Row-
frame windows over ``Window.partitionBy(keys)`` put a whole series in one task; when
one device holds a third of all rows that task holds a third of the data.  Here each
series is cut into chunks of about ``target_rows`` rows:

1. count rows per key and time bucket (map-side combined; the count table grows with
   time span, not with rows);
2. give each bucket a chunk number from the running count of earlier buckets;
3. for each chunk, bring along the last ``lookback`` rows before it (its halo), taken
   from the tails of earlier chunks, so row-frame windows over (keys, chunk) see
   exactly the rows they would see over the whole series.

Recurrences (exponential averages) carry one state value per chunk instead of a halo.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.session import materialize

CHUNK = "_chunk"
HALO = "_halo"
_BUCKET = "_bucket"
_RANK = "_rank"
NO_TIME_BUCKET = -(1 << 62)

# Rows per chunk: large enough that ordinary series stay whole, small enough for one task.
DEFAULT_TARGET_ROWS = 2_000_000
DEFAULT_BUCKET_SECONDS = 60
# Slots in a span of time; a divisor of a million, so that slots of whole microseconds fill any span of whole seconds.
SPAN_SLOTS = 160


def _time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """The bucket of a time; rows without one share a bucket before all others, as they sort first."""
    bucket = F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    return F.coalesce(bucket, F.lit(NO_TIME_BUCKET))


def chunk_layout(df: DataFrame, keys: Sequence[str], ts_col: str, target_rows: int = DEFAULT_TARGET_ROWS,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Rows with ``_bucket`` and ``_chunk``, and the bucket table ``(keys, _bucket, _n, _chunk)``.

    Consecutive time buckets of a series are grouped into chunks of about ``target_rows``;
    chunk numbers rise with time within a series, so (chunk, order) sorts like order.
    """
    keys = list(keys)
    bucketed = df.withColumn(_BUCKET, _time_bucket(F.col(ts_col), bucket_seconds))
    counts = bucketed.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.select(*keys, _BUCKET, "_n",
                            F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / F.lit(target_rows)).cast("long").alias(CHUNK))
    rows = bucketed.join(buckets.drop("_n"), [*keys, _BUCKET], "inner")
    return rows, buckets


def assign_chunks(df: DataFrame, keys: Sequence[str], ts_col: str,
                  target_rows: int = DEFAULT_TARGET_ROWS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``_chunk``: consecutive time buckets of a series grouped into chunks of about ``target_rows``."""
    rows, _ = chunk_layout(df, keys, ts_col, target_rows, bucket_seconds)
    return rows.drop(_BUCKET)


def with_halo(rows: DataFrame, buckets: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
              lookback: int) -> DataFrame:
    """Union the chunk rows (``_halo`` false) with, per chunk, the ``lookback`` rows that precede it.

    A chunk's last ``lookback`` rows lie in its last few buckets, which the bucket counts
    identify, so only rows of those buckets are ranked; the work per key grows with its number
    of chunks, never with its rows, and no extra sort of all rows is needed.
    """
    keys = list(keys)
    out = rows.withColumn(HALO, F.lit(False))
    if lookback <= 0:
        return out.drop(_BUCKET)
    multi = buckets.groupBy(*keys).agg(F.max(CHUNK).alias("_last")).where(F.col("_last") > 0).select(*keys)
    later = Window.partitionBy(*keys, CHUNK).orderBy(F.col(_BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    tail_buckets = (buckets.join(multi, keys, "left_semi")
                    .withColumn("_after", F.coalesce(F.sum("_n").over(later), F.lit(0)))
                    .where(F.col("_after") < lookback).select(*keys, _BUCKET))
    candidates = rows.join(tail_buckets, [*keys, _BUCKET], "left_semi").drop(_BUCKET)
    last_first = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c).desc() for c in order_cols])
    tails = candidates.withColumn("_rd", F.row_number().over(last_first)).where(F.col("_rd") <= lookback).drop("_rd")
    tails = tails.withColumn(_RANK, F.row_number().over(Window.partitionBy(*keys).orderBy(CHUNK, *order_cols)))
    ends = tails.groupBy(*keys, CHUNK).agg(F.max(_RANK).alias("_end"))
    prev_end = F.lag("_end").over(Window.partitionBy(*keys).orderBy(CHUNK))
    wanted = (ends.withColumn("_prev_end", prev_end).where(F.col("_prev_end").isNotNull())
              .select(*keys, CHUNK, F.explode(F.sequence(F.greatest(F.col("_prev_end") - lookback + 1, F.lit(1)),
                                                         F.col("_prev_end"))).alias(_RANK)))
    halo = (wanted.join(tails.drop(CHUNK), [*keys, _RANK], "inner").drop(_RANK)
            .withColumn(HALO, F.lit(True)))
    out = out.drop(_BUCKET)
    return out.unionByName(halo.select(*out.columns))


def null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable string keys by a non-null stand-in so joins treat NULL as one key of its own."""
    out_keys = []
    for k in keys:
        alias = f"_k_{k}"
        df = df.withColumn(alias, F.struct(F.col(k).isNull().alias("n"), F.col(k).alias("v")).cast("string"))
        out_keys.append(alias)
    return df, out_keys


def needs_chunks(work: DataFrame, keys: Sequence[str], target_rows: int) -> bool:
    """True when some series holds more than ``target_rows`` rows (a hot key)."""
    largest = work.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    return largest is not None and largest > target_rows


def rolling_rows(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], ts_col: str, lookback: int,
                 compute, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Run row-frame window expressions over each series without one task per hot key.

    ``compute(window)`` returns a dict of new columns built on ``window`` (ordered by
    ``order_cols``); frames may reach ``lookback`` rows back.  The input is materialized once;
    series no longer than ``target_rows`` use one window per series, and only when a series is
    longer are series cut into chunks with halos.
    """
    original = df.columns
    work, wkeys = null_safe_keys(df, keys)
    work = materialize(work)
    if not needs_chunks(work, wkeys, target_rows):
        out = work.withColumns(compute(Window.partitionBy(*wkeys).orderBy(*order_cols)))
        return out.drop(*wkeys).select(*original, *[c for c in out.columns if c not in original and c not in wkeys])
    rows, buckets = chunk_layout(work, wkeys, ts_col, target_rows)
    both = with_halo(rows, buckets, wkeys, order_cols, lookback)
    w = Window.partitionBy(*wkeys, CHUNK).orderBy(*order_cols)
    out = both.withColumns(compute(w)).where(~F.col(HALO))
    return out.drop(HALO, CHUNK, *wkeys).select(*original, *[c for c in out.columns if c not in original and c not in (HALO, CHUNK, *wkeys)])


def sma(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], ts_col: str, value: str, n: int = 20,
        out: str = "sma", target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Simple moving average of the last ``n`` rows of each series, the current row included."""
    return rolling_rows(df, keys, order_cols, ts_col, n - 1,
                        lambda w: {out: F.avg(value).over(w.rowsBetween(-(n - 1), 0))}, target_rows)


def rolling_deviation(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], ts_col: str, value: str,
                      n: int = 20, z: float = 3.0, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Mean and sample deviation of the previous ``n`` rows; flag rows more than ``z`` deviations away.

    ``mean``/``sd`` are NULL until ``n`` rows precede; ``score = |x - mean| / sd`` (NULL when sd
    is NULL or 0); ``flagged`` needs a full frame and ``|x - mean| > z * sd``.
    """
    def compute(w):
        frame = w.rowsBetween(-n, -1)
        return {"_cnt": F.count(value).over(frame), "_mean": F.avg(value).over(frame),
                "_sd": F.stddev_samp(value).over(frame)}

    rolled = rolling_rows(df, keys, order_cols, ts_col, n, compute, target_rows)
    full = F.col("_cnt") >= n
    mean = F.when(full, F.col("_mean"))
    sd = F.when(full, F.col("_sd"))
    dev = F.abs(F.col(value) - mean)
    return (rolled.withColumns({"mean": mean, "sd": sd})
            .withColumns({"score": F.when(F.col("sd") != 0, dev / F.col("sd")),
                          "flagged": F.coalesce(full & (dev > F.lit(z) * F.col("sd")), F.lit(False))})
            .drop("_cnt", "_mean", "_sd"))


def ema_values(xs: np.ndarray, start: float, alpha: float) -> np.ndarray:
    """``e[i] = alpha * xs[i] + (1 - alpha) * e[i-1]`` with ``e[-1] = start``, without a loop per value.

    Within a block of ``B`` values the recurrence from zero is a scaled cumulative sum,
    ``alpha * d**i * cumsum(x[k] * d**-k)``; ``B`` keeps ``d**-B`` far from overflow.  One step
    per block carries the end value into the next block.
    """
    xs = np.asarray(xs, dtype=np.float64)
    decay = 1.0 - alpha
    n = len(xs)
    if decay <= 0.0:
        return alpha * xs + decay * start * (np.arange(n) == 0)
    block = 8192 if decay >= 1.0 else int(min(8192, max(1, math.log(1e12) / -math.log(decay))))
    m = -(-n // block)
    padded = np.zeros(m * block)
    padded[:n] = xs
    blocks = padded.reshape(m, block)
    j = np.arange(block)
    grow = decay ** j
    zero_start = alpha * grow * np.cumsum(blocks / grow, axis=1)
    carry_factor = decay ** (j + 1)
    ends = zero_start[:, -1]
    full = decay ** block
    incoming = np.empty(m)
    e = float(start)
    for b in range(m):
        incoming[b] = e
        e = full * e + ends[b]
    return (zero_start + incoming[:, None] * carry_factor).reshape(-1)[:n]


def ema(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], ts_col: str, value: str, alpha: float = 0.25,
        out: str = "ema", target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Exponential moving average per series: ``e1 = x1``, ``e = alpha*x + (1-alpha)*e_prev``.

    Each chunk is summarised on the JVM side by its length and its end value from a zero
    start; a per-key fold over those few summaries gives each chunk its incoming value;
    then each chunk runs the recurrence in NumPy from that value.
    """
    original = df.columns
    work, wkeys = null_safe_keys(df, keys)
    work = materialize(work)
    decay = 1.0 - alpha
    order = list(order_cols)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        xs = pdf[value].to_numpy(dtype=np.float64)
        start = pdf["_in"].iloc[0] if len(xs) else None
        e = float(xs[0]) if len(xs) and (start is None or pd.isna(start)) else start
        pdf[out] = ema_values(xs, e, alpha) if len(xs) else np.empty(0)
        return pdf

    if not needs_chunks(work, wkeys, target_rows):
        whole = work.withColumns({CHUNK: F.lit(0).cast("long"), "_in": F.lit(None).cast("double")})
        schema = T.StructType(whole.schema.fields + [T.StructField(out, T.DoubleType())])
        return whole.groupBy(*wkeys).applyInPandas(run, schema).select(*original, out)
    rows, buckets = chunk_layout(work, wkeys, ts_col, target_rows)
    chunked = rows.drop(_BUCKET)
    chunks = buckets.select(*wkeys, CHUNK).distinct()
    chunks = chunks.withColumn("_final", F.col(CHUNK) == F.max(CHUNK).over(Window.partitionBy(*wkeys)))
    # Summaries (length and end value from a zero start) are needed only for chunks that have a successor;
    # the first value of a series seeds it.  Single-chunk series need neither.
    open_rows = chunked.join(chunks.where(~F.col("_final")).select(*wkeys, CHUNK), [*wkeys, CHUNK], "left_semi")
    last_first = Window.partitionBy(*wkeys, CHUNK).orderBy(*[F.col(c).desc() for c in order_cols])
    summaries = (open_rows.withColumn("_rd", F.row_number().over(last_first))
                 .groupBy(*wkeys, CHUNK)
                 .agg(F.count(F.lit(1)).alias("_len"),
                      F.sum(F.lit(alpha) * F.col(value) * F.pow(F.lit(decay), F.col("_rd") - 1)).alias("_tail"),
                      F.min_by(F.col(value), F.struct(*order_cols)).alias("_first")))
    summaries = chunks.select(*wkeys, CHUNK).join(summaries, [*wkeys, CHUNK], "left")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        state = None
        incoming = []
        for length, tail, first in zip(pdf["_len"], pdf["_tail"], pdf["_first"]):
            if state is None and not pd.isna(first):
                state = float(first)
            incoming.append(state)
            if not pd.isna(length):
                state = decay ** int(length) * state + float(tail)
        return pd.DataFrame({**{k: pdf[k].to_numpy() for k in wkeys}, CHUNK: pdf[CHUNK].to_numpy(), "_in": incoming})

    key_fields = [T.StructField(k, T.StringType()) for k in wkeys]
    starts = summaries.groupBy(*wkeys).applyInPandas(
        fold, T.StructType(key_fields + [T.StructField(CHUNK, T.LongType()), T.StructField("_in", T.DoubleType())]))

    with_start = chunked.join(starts, [*wkeys, CHUNK], "inner")
    schema = T.StructType(with_start.schema.fields + [T.StructField(out, T.DoubleType())])
    result = with_start.groupBy(*wkeys, CHUNK).applyInPandas(run, schema)
    return result.select(*original, out)


def sequential_scan(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], step, out_schema: T.StructType,
                    partitions: int | None = None) -> DataFrame:
    """Run a per-key state machine over each series in order, streaming through sorted partitions.

    ``step(key, batch: pd.DataFrame, state) -> (out: pd.DataFrame, state)`` sees the rows of one
    key in order, possibly split over several Arrow batches; state starts as None for each key.
    Memory stays bounded by the Arrow batch size however long a series is.  The scan of one key
    is sequential, so use this only for recurrences that cannot be split (state with resets).
    """
    keys = list(keys)
    shuffled = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    ordered = shuffled.sortWithinPartitions(*keys, *order_cols)

    def scan(batches):
        current_key = None
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            key_frame = pdf[keys].astype(object).where(pdf[keys].notna(), None)
            prev = key_frame.shift()
            differs = (key_frame != prev) & ~(key_frame.isna() & prev.isna())
            bounds = np.flatnonzero(differs.any(axis=1).to_numpy())
            bounds = np.append(np.union1d(bounds, [0]), len(pdf))
            for start, end in zip(bounds[:-1], bounds[1:]):
                k = tuple(key_frame.iloc[start])
                if k != current_key:
                    current_key, state = k, None
                part, state = step(k, pdf.iloc[start:end], state)
                if len(part):
                    yield part

    return ordered.mapInPandas(scan, out_schema)


def trailing_range_mean(df: DataFrame, keys: Sequence[str], ts_col: str, value: str, span_seconds: int) -> DataFrame:
    """Mean and count of each series' values with time in ``[t - span, t]`` (both ends included).

    Time is cut into slots, ``SPAN_SLOTS`` to a span.  The range of a row holds the start of its own slot up to
    the row, the whole slots before it, and the end of the slot in which the range begins.  Whole slots are summed
    once for all their rows, so the work grows with the rows however many a range holds, and no task holds more of
    a series than one slot.  Rows without a time are a range of their own.  Adds ``_avg`` and ``_cnt``.
    """
    original = df.columns
    work, wkeys = null_safe_keys(df, keys)
    span = span_seconds * 1_000_000
    time = F.coalesce(F.unix_micros(F.col(ts_col).cast("timestamp")), F.lit(NO_TIME_BUCKET))
    work = materialize(work.withColumns({"_t": time, "_v": F.col(value).cast("double")}))
    width = span // SPAN_SLOTS
    rows = work.withColumn("_slot", F.expr(f"(_t - pmod(_t, {width}L)) div {width}L"))

    def total(window) -> tuple[Column, Column]:
        return F.coalesce(F.sum("_v").over(window), F.lit(0.0)), F.count("_v").over(window)

    slots = rows.groupBy(*wkeys, "_slot").agg(F.sum("_v").alias("_sum"), F.count("_v").alias("_n"))
    between = Window.partitionBy(*wkeys).orderBy("_slot").rangeBetween(1 - SPAN_SLOTS, -1)
    whole = slots.select(*wkeys, "_slot", F.coalesce(F.sum("_sum").over(between), F.lit(0.0)).alias("_sum"),
                         F.coalesce(F.sum("_n").over(between), F.lit(0)).alias("_n"))
    in_slot = Window.partitionBy(*wkeys, "_slot").orderBy("_t")
    own_sum, own_n = total(in_slot.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    asking = (rows.withColumns({"_own_sum": own_sum, "_own_n": own_n}).join(whole, [*wkeys, "_slot"])
              .select(*original, *wkeys, (F.col("_slot") - SPAN_SLOTS).alias("_slot"), (F.col("_t") - span).alias("_t"),
                      (F.col("_own_sum") + F.col("_sum")).alias("_sum"), (F.col("_own_n") + F.col("_n")).alias("_n")))
    both = asking.unionByName(rows.select(*wkeys, "_slot", "_t", "_v"), allowMissingColumns=True)
    first_sum, first_n = total(in_slot.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    answered = both.withColumns({"_first_sum": first_sum, "_cnt": F.col("_n") + first_n}).where(F.col("_n").isNotNull())
    mean = F.when(F.col("_cnt") > 0, (F.col("_sum") + F.col("_first_sum")) / F.col("_cnt"))
    return answered.select(*original, mean.alias("_avg"), "_cnt")
