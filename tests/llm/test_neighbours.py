"""Nearest neighbours against brute force: exact scores and order, and recall."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorwatch.llm import neighbours
from sensorwatch.llm.neighbours import embedding_neighbours, nearest_neighbours


def brute_force(rows: dict[int, np.ndarray], queries, k: int) -> dict[int, list[int]]:
    ids = np.array(sorted(rows))
    x = np.array([rows[i] for i in ids])
    out = {}
    for q in queries:
        s = (x * rows[q]).sum(axis=1)
        order = [int(ids[j]) for j in np.lexsort((ids, -s)) if ids[j] != q]
        out[q] = order[:k]
    return out


def recall(found: dict[int, list[int]], want: dict[int, list[int]]) -> float:
    return np.mean([len(set(found.get(q, [])) & set(w)) / len(w) for q, w in want.items()])


def by_query(df) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_embeddings(spark, sf001):
    rows = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    want = brute_force(rows, [i for i in rows if i % 20 == 0], 20)
    found = embedding_neighbours(spark, sf001)
    assert recall(by_query(found), want) >= 0.9
    scores = {(r.query_id, r.vec_id): r.score for r in found.collect()}
    assert all(abs(score - rows[q] @ rows[v]) < 1e-12 for (q, v), score in scores.items())


def test_only_part_of_the_vectors_is_verified(spark):
    """Vectors in groups: a query needs few beyond its own group."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 32))
    rows = {i: centres[i % 40] + 0.2 * rng.normal(size=32) for i in range(6000)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<double>")
    result = nearest_neighbours(df, F.col("vec_id") % 20 == 0)
    assert recall(by_query(result), brute_force(rows, range(0, 6000, 20), 20)) >= 0.9
    assert result.agg(F.avg("verified")).first()[0] < 0.25 * len(rows)


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_small_cells_copies_and_lengths(spark, monkeypatch, spread):
    for name, value in {"CELL_ROWS": 100, "QUERY_ROWS": 30, "BOX_ROWS": 16}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 10)) * spread
    rows = {i: centres[i % 12] + rng.normal(size=10) for i in range(900)}
    rows |= {i: rows[0] for i in range(900, 1300)}
    data = [(i, v.tolist(), 1) for i, v in rows.items()]
    data += [(5000, None, 1), (5020, [0.0] * 10, 1), (5040, [float("nan")] * 10, 1), (5060, [1.0, None] * 5, 1), (5080, [1.0], 1), (None, [1.0] * 10, 1), data[20]]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, rank int")
    found = by_query(nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=7))
    want = brute_force(rows, [i for i in rows if i % 20 == 0], 7)
    assert set(found) == set(want) and recall(found, want) >= 0.9
    assert nearest_neighbours(df.where("false"), F.lit(True)).collect() == []
    assert by_query(nearest_neighbours(df.where("vec_id < 3"), F.lit(True), k=7)).keys() == {0, 1, 2}
