"""Training attack classifiers on Spark.

``train_network`` fits a ReLU network with dropout and Adam by iterative parameter
mixing: every epoch each partition trains a copy of the current weights on its own
rows, and the copies are averaged by row count.  Rows lie in an order drawn once by hash
and stream through a task in Arrow batches, each cut anew into mini-batches every epoch, so
a task's memory does not grow with its rows.  Copies are averaged in groups before
the driver averages the groups.  Early stopping watches the loss on validation rows after
every epoch and keeps the best epoch's weights.
"""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.operators.network import DenseNetwork
from sensorwatch.schemas import FEATURES


@dataclass
class TrainConfig:
    hidden: Sequence[int] = (128, 64, 32)
    dropout: Sequence[float] = (0.3, 0.2, 0.1)
    classes: int = 3
    batch_size: int = 32
    max_epochs: int = 50
    patience: int = 5
    learning_rate: float = 1e-3
    seed: int = 42
    partitions: int = 8
    # with more rows than these for each of ``partitions``, there are more partitions
    partition_rows: int = 1_000_000


@dataclass
class TrainResult:
    network: DenseNetwork
    history: list[dict] = field(default_factory=list)
    best_epoch: int = 0


def _pack(arrays: list[np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *arrays)
    return buf.getvalue()


def _unpack(blob: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return [z[f"arr_{i}"] for i in range(len(z.files))]


def init_layers(sizes: Sequence[int], seed: int) -> list[np.ndarray]:
    """He-uniform weights and zero biases, as ``[W1, b1, W2, b2, ...]`` with ``W[in, out]``."""
    rng = np.random.default_rng(seed)
    params = []
    for n_in, n_out in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / n_in)
        params += [rng.uniform(-limit, limit, size=(n_in, n_out)), np.zeros(n_out)]
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        h = h @ params[2 * i]
        h += params[2 * i + 1]
        if i < n_layers - 1:
            np.maximum(h, 0.0, out=h)
    return h


def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def cross_entropy(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    return -np.log(np.clip(p[np.arange(len(y)), y], 1e-7, 1.0))


def train_partition_epoch(params, m, v, step, x, y, dropout, lr, batch_size, rng):
    """One epoch of Adam over ``x, y`` with inverted dropout after each hidden layer.

    Weights, gradients and moments lie in one array each, which every step changes in place: few passes over memory, no new arrays.
    ``params``, ``m`` and ``v`` stay as they are.
    """
    b1, b2, eps = 0.9, 0.999, 1e-7
    n_layers = len(params) // 2
    shapes = [p.shape for p in params]
    ends = np.cumsum([p.size for p in params])
    flat = lambda arrays: np.concatenate([a.ravel() for a in arrays])
    views = lambda whole: [part.reshape(s) for part, s in zip(np.split(whole, ends[:-1]), shapes)]
    weights, mean, square = flat(params), flat(m), flat(v)
    gradient, change, root = (np.empty_like(weights) for _ in range(3))
    params, grads = views(weights), views(gradient)
    rates = [dropout[i] if i < len(dropout) else 0.0 for i in range(n_layers - 1)]
    order = rng.permutation(len(x))
    x, y = x[order], y[order]
    loss_sum = 0.0
    for start in range(0, len(x), batch_size):
        h, yb = x[start:start + batch_size], y[start:start + batch_size]
        acts = [h]
        for i, rate in enumerate(rates):
            h = h @ params[2 * i]
            h += params[2 * i + 1]
            np.maximum(h, 0.0, out=h)
            if rate > 0:
                h *= (rng.random(h.shape) >= rate) * (1.0 / (1.0 - rate))
            acts.append(h)
        grad = softmax(h @ params[-2] + params[-1])
        loss_sum += float(cross_entropy(grad, yb).sum())
        grad[np.arange(len(yb)), yb] -= 1.0
        grad /= len(yb)
        for i in reversed(range(n_layers)):
            np.matmul(acts[i].T, grad, out=grads[2 * i])
            grad.sum(axis=0, out=grads[2 * i + 1])
            if i > 0:
                grad = grad @ params[2 * i].T
                grad *= (acts[i] > 0) * (1.0 / (1.0 - rates[i - 1]))  # dropped units are zero, too
        step += 1
        mean *= b1
        mean += np.multiply(gradient, 1 - b1, out=change)
        square *= b2
        np.multiply(gradient, 1 - b2, out=change)
        change *= gradient
        square += change
        np.divide(square, 1 - b2 ** step, out=root)
        np.sqrt(root, out=root)
        root += eps
        np.divide(mean, 1 - b1 ** step, out=change)
        change *= lr
        change /= root
        weights -= change
    return params, views(mean), views(square), step, loss_sum


def _rows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features, a row each, and classes of prepared rows."""
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return x.reshape(batch.num_rows, -1), batch.column("y").to_numpy(zero_copy_only=False).astype(np.int64)


def standardiser(train: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and 1/deviation per feature over the training rows (zero deviation maps the feature to 0)."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")), F.stddev_samp(F.col(f).cast("double"))]
    row = train.agg(*aggs).first()
    mean = np.array([row[2 * i] or 0.0 for i in range(len(features))], dtype=np.float64)
    sd = np.array([row[2 * i + 1] or 0.0 for i in range(len(features))], dtype=np.float64)
    scale = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    return mean, scale


def _prepared(df: DataFrame, features: Sequence[str], label: str, mean: np.ndarray, scale: np.ndarray,
              partitions: int, seed: int) -> DataFrame:
    x = F.array(*[(F.col(f).cast("double") - F.lit(float(mu))) * F.lit(float(s)) for f, mu, s in zip(features, mean, scale)])
    spread = F.xxhash64(F.lit(seed), *[F.col(f) for f in features], F.col(label))
    dealt = df.select(x.alias("x"), F.col(label).cast("int").alias("y"), spread.alias("spread")).repartition(partitions, "spread")
    return dealt.sortWithinPartitions(F.xxhash64("spread")).drop("spread")


def evaluate_loss(prepared: DataFrame, params: list[np.ndarray]) -> tuple[float, float, int]:
    """(mean cross-entropy, accuracy, rows) of ``params`` over prepared rows."""
    blob = _pack(params)
    schema = T.StructType([T.StructField("loss", T.DoubleType()), T.StructField("correct", T.LongType()),
                           T.StructField("n", T.LongType())])

    def run(batches):
        ps = _unpack(blob)
        loss, correct, n = 0.0, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = _rows_of(batch)
            p = softmax(forward(ps, x))
            loss += float(cross_entropy(p, y).sum())
            correct += int((p.argmax(axis=1) == y).sum())
            n += len(y)
        yield pa.RecordBatch.from_pydict({"loss": [loss], "correct": [correct], "n": [n]})

    tot = prepared.mapInArrow(run, schema).agg(F.sum("loss"), F.sum("correct"), F.sum("n")).first()
    n = int(tot[2] or 0)
    return (float(tot[0]) / n if n else float("nan"), float(tot[1]) / n if n else float("nan"), n)


# Copies of the weights that the driver averages itself; of more, it gets about the square root of their number.
COLLECTED_COPIES = 32
_COPY = "n long, loss double, steps double, state binary"


def mixed(copies: pd.DataFrame) -> pd.DataFrame:
    """One copy of the training state from several: the mean by row count, losses summed."""
    total = copies["n"].sum()
    mean = None
    for n, state in zip(copies["n"], copies["state"]):
        weighted = [a * (n / total) for a in _unpack(state)]
        mean = weighted if mean is None else [x + y for x, y in zip(mean, weighted)]
    steps = (copies["steps"] * copies["n"]).sum() / total
    return pd.DataFrame({"n": [total], "loss": [copies["loss"].sum()], "steps": [steps], "state": [_pack(mean)]})


def train_network(train: DataFrame, validation: DataFrame | None, features: Sequence[str] = FEATURES,
                  label: str = "label", config: TrainConfig | None = None) -> TrainResult:
    """Fit the network; with ``validation`` rows, stop early on validation loss and keep the best epoch."""
    cfg = config or TrainConfig()
    mean, scale = standardiser(train, features)
    parts = max(cfg.partitions, -(-train.count() // cfg.partition_rows))
    groups = math.isqrt(parts)
    tr = _prepared(train, features, label, mean, scale, parts, cfg.seed).persist(StorageLevel.MEMORY_AND_DISK)
    va = None
    if validation is not None:
        va = _prepared(validation, features, label, mean, scale, parts, cfg.seed).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = [len(features), *cfg.hidden, cfg.classes]
    params = init_layers(sizes, cfg.seed)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    step = 0
    history: list[dict] = []
    best = (np.inf, 0, [p.copy() for p in params])
    try:
        for epoch in range(1, cfg.max_epochs + 1):
            blob = _pack(params + m + v)
            k = len(params)

            def run(batches, blob=blob, epoch=epoch, step0=step):
                import pyspark
                pid = pyspark.TaskContext.get().partitionId()
                state = _unpack(blob)
                ps, ms, vs = state[:k], state[k:2 * k], state[2 * k:]
                rng = np.random.default_rng([cfg.seed, epoch, pid])
                steps, n, loss = step0, 0, 0.0
                for batch in batches:
                    if not batch.num_rows:
                        continue
                    x, y = _rows_of(batch)
                    ps, ms, vs, steps, lost = train_partition_epoch(ps, ms, vs, steps, x, y, cfg.dropout, cfg.learning_rate,
                                                                    cfg.batch_size, rng)
                    n, loss = n + len(y), loss + lost
                if n:
                    yield pa.RecordBatch.from_pydict({"n": [n], "loss": [loss], "steps": [float(steps - step0)], "state": [_pack(ps + ms + vs)]})

            copies = tr.mapInArrow(run, _COPY)
            if parts > COLLECTED_COPIES:
                copies = copies.groupBy(F.pmod(F.xxhash64("state"), F.lit(groups))).applyInPandas(mixed, _COPY)
            whole = mixed(copies.toPandas()).iloc[0]
            state = _unpack(whole["state"])
            params, m, v = state[:k], state[k:2 * k], state[2 * k:]
            step += int(round(whole["steps"]))
            train_loss = whole["loss"] / whole["n"]
            record = {"epoch": epoch, "train_loss": float(train_loss)}
            if va is not None:
                val_loss, val_acc, _ = evaluate_loss(va, params)
                record["val_loss"] = val_loss
                if val_loss < best[0]:
                    best = (val_loss, epoch, [p.copy() for p in params])
                history.append(record)
                if epoch - best[1] >= cfg.patience:
                    break
            else:
                history.append(record)
                best = (train_loss, epoch, [p.copy() for p in params])
    finally:
        tr.unpersist()
        if va is not None:
            va.unpersist()
    weights = best[2]
    layers = [(weights[2 * i].T.copy(), weights[2 * i + 1].copy()) for i in range(len(weights) // 2)]
    net = DenseNetwork(layers=layers, feature_order=list(features), name="trained", input_mean=mean, input_scale=scale)
    return TrainResult(network=net, history=history, best_epoch=best[1])


def save_network(spark, net: DenseNetwork, path: str) -> None:
    """Write a network (weights, feature order, scaling, label map) as one JSON document in ``path``."""
    spark.createDataFrame([(net.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(path)


def load_network(spark, path: str) -> DenseNetwork:
    text = spark.read.text(path).first()[0]
    return DenseNetwork.from_json(text)
