"""The network trainer on small made-up rows: the epoch kept is the best, and many partitions learn as few do."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.training import TrainConfig, _pack, _prepared, _unpack, cross_entropy, evaluate_loss, forward, mixed, softmax, train_network, train_partition_epoch

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def rows(spark):
    """Two noisy classes parted by the sign of a + b, sorted by class."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 2))
    y = (x.sum(axis=1) + rng.normal(scale=0.3, size=3000) > 0).astype(int)
    data = sorted((int(c), float(a), float(b)) for c, (a, b) in zip(y, x))
    return spark.createDataFrame(data, "label int, a double, b double").withColumn("held", F.xxhash64("a") % 5 == 0)


def loss_of(result, df, config) -> tuple[float, float]:
    net = result.network
    params = [array for weights, bias in net.layers for array in (np.asarray(weights).T, np.asarray(bias))]
    return evaluate_loss(_prepared(df, FEATURES, "label", net.input_mean, net.input_scale, 2, config.seed), params)[:2]


@pytest.mark.parametrize("partition_rows", [1_000_000, 60])
def test_the_network_kept_has_the_least_validation_loss(spark, rows, partition_rows):
    config = TrainConfig(hidden=(8,), dropout=(0.1,), classes=2, max_epochs=12, patience=3, learning_rate=0.02, partitions=2,
                         partition_rows=partition_rows)
    result = train_network(rows.where("not held"), rows.where("held"), FEATURES, config=config)
    losses = [epoch["val_loss"] for epoch in result.history]
    loss, accuracy = loss_of(result, rows.where("held"), config)
    assert losses.index(min(losses)) + 1 == result.best_epoch
    assert loss == pytest.approx(min(losses)) and accuracy > 0.85


def test_copies_are_averaged_by_rows():
    copies = pd.DataFrame({"n": [1, 3], "loss": [2.0, 5.0], "steps": [4.0, 8.0],
                           "state": [_pack([np.array([0.0, 4.0])]), _pack([np.array([4.0, 8.0])])]})
    whole = mixed(copies).iloc[0]
    assert (whole["n"], whole["loss"], whole["steps"]) == (4, 7.0, 7.0)
    assert _unpack(whole["state"])[0].tolist() == [3.0, 7.0]


def test_a_step_moves_weights_against_the_slope_and_leaves_its_input():
    rng = np.random.default_rng(5)
    params = [rng.normal(size=s) for s in ((4, 6), (6,), (6, 3), (3,))]
    m, v = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    before = [[a.copy() for a in arrays] for arrays in (params, m, v)]
    x, y = rng.normal(size=(8, 4)), rng.integers(0, 3, 8)
    new, first, second, steps, loss = train_partition_epoch(params, m, v, 0, x, y, (), 0.01, 8, rng)
    for arrays, old in zip((params, m, v), before):
        assert all(np.array_equal(a, b) for a, b in zip(arrays, old))
    lost = lambda: cross_entropy(softmax(forward(params, x)), y)
    assert steps == 1 and loss == pytest.approx(lost().sum())
    for array, moved, mean, square in zip(params, new, first, second):
        for at in np.ndindex(array.shape):  # slopes by small differences
            kept = array[at]
            array[at] = kept + 1e-5
            high = lost().mean()
            array[at] = kept - 1e-5
            slope = (high - lost().mean()) / 2e-5
            array[at] = kept
            assert mean[at] == pytest.approx(0.1 * slope, abs=1e-8) and square[at] == pytest.approx(0.001 * slope ** 2, abs=1e-8)
            assert moved[at] == pytest.approx(kept - (0.01 * np.sign(slope) if abs(slope) > 1e-4 else 0), abs=1e-4 if abs(slope) > 1e-4 else 0.011)
