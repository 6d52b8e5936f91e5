"""Dense feed-forward networks: loading weights and scoring rows on Spark.

A network is a list of layers ``(W, b)`` with ReLU between layers and softmax on
the logits.  Small networks (such as the deployed two-unit scorer) are compiled
into plain Spark expressions, so scoring stays inside whole-stage code
generation with no Python and no shuffle.  Larger networks score in Arrow
batches with NumPy inside a pandas UDF; the weights ride along in the closure,
which Spark ships to each executor once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.schemas import FEATURES, LABEL_MAP

# Above this many non-zero weights a network is scored with NumPy rather than expressions.
EXPRESSION_WEIGHT_LIMIT = 4096
# A weight table larger than this is not a model this loader will pull to the driver.
MAX_WEIGHT_ROWS = 5_000_000


@dataclass
class DenseNetwork:
    """Weights of a ReLU network with a softmax output, plus its input contract."""
    layers: list[tuple[np.ndarray, np.ndarray]]  # (W[out, in], b[out]) per layer
    feature_order: list[str] = field(default_factory=lambda: list(FEATURES))
    label_map: dict[str, int] = field(default_factory=lambda: dict(LABEL_MAP))
    name: str = "network"
    # Optional standardisation applied to inputs before the first layer.
    input_mean: np.ndarray | None = None
    input_scale: np.ndarray | None = None

    @property
    def n_classes(self) -> int:
        return int(self.layers[-1][0].shape[0])

    def nonzero_weights(self) -> int:
        return int(sum(np.count_nonzero(w) + np.count_nonzero(b) for w, b in self.layers))

    def to_json(self) -> str:
        return json.dumps({
            "name": self.name,
            "feature_order": self.feature_order,
            "label_map": self.label_map,
            "layers": [{"W": w.tolist(), "b": b.tolist()} for w, b in self.layers],
            "input_mean": None if self.input_mean is None else self.input_mean.tolist(),
            "input_scale": None if self.input_scale is None else self.input_scale.tolist(),
        })

    @staticmethod
    def from_json(text: str) -> "DenseNetwork":
        d = json.loads(text)
        return DenseNetwork(
            layers=[(np.asarray(l["W"], dtype=np.float64), np.asarray(l["b"], dtype=np.float64)) for l in d["layers"]],
            feature_order=list(d["feature_order"]), label_map={k: int(v) for k, v in d["label_map"].items()},
            name=d.get("name", "network"),
            input_mean=None if d.get("input_mean") is None else np.asarray(d["input_mean"], dtype=np.float64),
            input_scale=None if d.get("input_scale") is None else np.asarray(d["input_scale"], dtype=np.float64),
        )

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Logits for a batch ``x[n, features]`` (float64)."""
        if self.input_mean is not None:
            x = (x - self.input_mean) * self.input_scale
        h = x
        for i, (w, b) in enumerate(self.layers):
            h = h @ w.T + b
            if i < len(self.layers) - 1:
                h = np.maximum(h, 0.0)
        return h


def load_network_table(params: DataFrame, model_name: str | None = None) -> DenseNetwork:
    """Read a network stored one weight per row.

    Columns: ``model_name, layer, out_unit, in_unit, input_name, weight``; ``in_unit = -1`` is
    the bias, layer-1 ``input_name`` gives the feature at each input position.  The table
    is a model, bounded by its architecture, so it is read to the driver once; its size
    is checked first.
    """
    if model_name is not None:
        params = params.where(F.col("model_name") == model_name)
    rows = params.select("model_name", "layer", "out_unit", "in_unit", "input_name", "weight").limit(MAX_WEIGHT_ROWS + 1).toPandas()
    if len(rows) > MAX_WEIGHT_ROWS:
        raise ValueError("weight table too large to be a dense network")
    if rows.empty:
        raise ValueError("no weights for the requested model")
    names = rows["model_name"].unique()
    if len(names) != 1:
        raise ValueError(f"weight table holds several models: {sorted(names)}; pass model_name")
    rows = rows.drop_duplicates(["layer", "out_unit", "in_unit"], keep="first")
    layers: list[tuple[np.ndarray, np.ndarray]] = []
    first = rows[(rows.layer == rows.layer.min()) & (rows.in_unit >= 0)]
    order = first.sort_values("input_name", na_position="last").drop_duplicates("in_unit").sort_values("in_unit")  # one name is enough
    feature_order = [str(n) for n in order["input_name"]]
    prev_out = len(feature_order)
    for layer in sorted(rows["layer"].unique()):
        lr = rows[rows.layer == layer]
        n_out = int(lr.out_unit.max()) + 1
        n_in = max(int(lr.in_unit.max()) + 1, prev_out)
        w = np.zeros((n_out, n_in))
        b = np.zeros(n_out)
        for o, i, wt in zip(lr.out_unit, lr.in_unit, lr.weight):
            if i < 0:
                b[int(o)] = float(wt)
            else:
                w[int(o), int(i)] = float(wt)
        layers.append((w, b))
        prev_out = n_out
    return DenseNetwork(layers=layers, feature_order=feature_order, name=str(names[0]))


def _linear(inputs: Sequence[Column], w: np.ndarray, b: np.ndarray) -> list[Column]:
    outs = []
    for o in range(w.shape[0]):
        acc = None
        for i in range(w.shape[1]):
            if w[o, i] != 0.0:
                term = inputs[i] * F.lit(float(w[o, i]))
                acc = term if acc is None else acc + term
        bias = F.lit(float(b[o]))
        outs.append(bias if acc is None else acc + bias)
    return outs


def logit_columns(net: DenseNetwork, inputs: Sequence[Column]) -> list[Column]:
    """Spark expressions for the logits, given input columns in the network's feature order."""
    h: list[Column] = [c.cast("double") for c in inputs]
    if net.input_mean is not None:
        h = [(c - F.lit(float(m))) * F.lit(float(s)) for c, m, s in zip(h, net.input_mean, net.input_scale)]
    for i, (w, b) in enumerate(net.layers):
        h = _linear(h, w, b)
        if i < len(net.layers) - 1:
            h = [F.greatest(c, F.lit(0.0)) for c in h]
    return h


def argmax_column(values: Sequence[Column]) -> Column:
    """Zero-based index of the largest value; the lowest index wins a tie."""
    best_idx: Column = F.lit(0)
    best_val: Column = values[0]
    for k in range(1, len(values)):
        better = values[k] > best_val
        best_idx = F.when(better, F.lit(k)).otherwise(best_idx)
        best_val = F.when(better, values[k]).otherwise(best_val)
    return best_idx.cast("int")


def softmax_columns(logits: Sequence[Column]) -> list[Column]:
    m = F.greatest(*logits) if len(logits) > 1 else logits[0]
    exps = [F.exp(l - m) for l in logits]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    return [e / total for e in exps]


def _numpy_scorer(net: DenseNetwork):
    k = net.n_classes
    schema = T.StructType([T.StructField("prediction", T.IntegerType())] +
                          [T.StructField(f"p{j}", T.DoubleType()) for j in range(k)])

    @F.pandas_udf(schema)
    def score(x: pd.Series) -> pd.DataFrame:
        mat = np.stack(x.to_numpy()).astype(np.float64) if len(x) else np.zeros((0, len(net.feature_order)))
        logits = net.forward(mat)
        pred = np.argmax(logits, axis=1).astype(np.int32)
        z = logits - logits.max(axis=1, keepdims=True)
        e = np.exp(z)
        p = e / e.sum(axis=1, keepdims=True)
        out = {"prediction": pred}
        for j in range(k):
            out[f"p{j}"] = p[:, j]
        return pd.DataFrame(out)

    return score


def score_rows(df: DataFrame, net: DenseNetwork, feature_cols: Sequence[str] | None = None,
               prob_prefix: str = "p") -> DataFrame:
    """Add ``prediction`` and class probabilities ``p0..p{k-1}`` to each row.

    Rows must hold every feature as a non-null number.  Scoring is row-local: no
    shuffle, no driver round trip.
    """
    cols = list(feature_cols or net.feature_order)
    if net.nonzero_weights() <= EXPRESSION_WEIGHT_LIMIT:
        logits = logit_columns(net, [F.col(c) for c in cols])
        probs = softmax_columns(logits)
        out = df.withColumns({"prediction": argmax_column(logits),
                              **{f"{prob_prefix}{j}": p for j, p in enumerate(probs)}})
        return out
    scorer = _numpy_scorer(net)
    scored = df.withColumn("_scores", scorer(F.array(*[F.col(c).cast("double") for c in cols])))
    names = ["prediction"] + [f"p{j}" for j in range(net.n_classes)]
    out = scored.withColumns({("prediction" if n == "prediction" else f"{prob_prefix}{n[1:]}"): F.col("_scores")[n] for n in names})
    return out.drop("_scores")
