"""Distribution distances against plain counting; the scorecard of detectors on hand-worked rows."""

from __future__ import annotations

import numpy as np
import pytest

from sensorwatch.operators.drift import distribution_distance
from sensorwatch.plans import detectors
from sensorwatch.schemas import FEATURES


def plain_distance(a: np.ndarray, b: np.ndarray) -> float:
    at = np.concatenate([a, b])
    share = lambda x: np.searchsorted(np.sort(x), at, "right") / len(x)
    return float(np.abs(share(a) - share(b)).max())


def test_distance_equals_plain_counting(spark):
    rng = np.random.default_rng(2)
    train = {"x": [1, 2, 3, 4], "y": [*rng.normal(0, 50, 500), 0, -0.0, np.inf, -np.inf, 1e-45], "z": rng.integers(-3, 3, 300)}
    live = {(1, "x"): [3, 4], (1, "y"): rng.normal(5, 50, 200), (2, "y"): [1e9], (2, "z"): rng.integers(-3, 5, 100), (2, "new"): [1.0]}
    rows = lambda held: [(*(k if isinstance(k, tuple) else (k,)), float(v)) for k, vs in held.items() for v in vs]
    found = distribution_distance(spark.createDataFrame(rows(train), "feature string, v float"),
                                  spark.createDataFrame(rows(live), "day int, feature string, v float")).collect()
    assert {(r.day, r.feature) for r in found} == set(live)
    for r in found:
        assert (r.train_rows, r.live_rows) == (len(train.get(r.feature, [])), len(live[r.day, r.feature]))
        if r.feature == "new":
            assert r.distance is None
        else:
            f32 = lambda x: np.asarray(x, np.float32)
            assert r.distance == pytest.approx(plain_distance(f32(train[r.feature]), f32(live[r.day, r.feature])), abs=1e-12)
    assert next(r for r in found if r.feature == "x").distance == 0.5


def test_scorecard_by_hand(spark):
    labelled = spark.createDataFrame([(0, 1, 0), (0, 2, 1), (0, 3, 2), (1, 1, 0)], "partition int, offset long, label int")
    log = spark.createDataFrame([("a", 0, 2), ("a", 0, 2), ("a", 0, 1), ("a", 9, 9), ("b", 0, 3)], "detector string, partition int, offset long")
    found = {r[0]: tuple(r[1:]) for r in detectors.scorecard(labelled, log, ["a", "b", "c"]).collect()}
    assert found == {"a": (2, 1, 2, 0.5, 0.5), "b": (1, 1, 2, 1.0, 0.5), "c": (0, 0, 2, None, 0.0)}


def test_jobs_on_odd_tables(spark, odd_dir):
    drift = detectors.live_feature_drift(spark, odd_dir).collect()
    assert len(drift) % len(FEATURES) == 0 and all(0 <= r.distance <= 1 for r in drift if r.distance is not None)
    card = detectors.detector_scorecard(spark, odd_dir).collect()
    assert {"model", "rolling_stddev"} < {r.detector for r in card} and len({r.attacks for r in card}) == 1
    assert all(r.true_hits <= min(r.hits, r.attacks) for r in card)
