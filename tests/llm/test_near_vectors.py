"""The tiled comparison against all pairs, with copies, scaled vectors and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from sensorwatch.llm import near_vectors as nv

SCHEMA = "vec_id long, embedding array<double>, id string"


def all_pairs(rows):
    """(n_links, component) by id from every pair, one at a time."""
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    linked = {i: set() for i, _ in rows}
    for i, x in good.items():
        for j, y in good.items():
            if i < j and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= nv.THRESHOLD:
                linked[i].add(j)
                linked[j].add(i)
    out = {}
    for i in linked:
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(linked[i]), min(seen))
    return out


def made_up_vectors():
    """Random directions, chains of near copies, a large group of copies and odd rows, all made for the test."""
    rng = np.random.default_rng(5)
    single = rng.normal(size=(150, 40))
    chain = [rng.normal(size=40)]
    for _ in range(30):  # neighbours in the chain link, its ends don't
        chain.append(chain[-1] + 0.35 * rng.normal(size=40))
    near = rng.normal(size=40) + 0.1 * rng.normal(size=(90, 40))
    same = np.repeat(rng.normal(size=(1, 40)), 60, axis=0) * rng.uniform(0.1, 9, size=(60, 1))
    rows = [list(map(float, v)) for v in np.vstack([single, chain, near, same])]
    rows += [None, [], [0.0] * 40, [float("nan")] * 40, [None] + [1.0] * 39, [float("inf")] * 40, [1.0, 2.0]]
    return list(zip(map(int, rng.permutation(len(rows))), rows))


@pytest.mark.parametrize("tile_rows", [32_768, 25])
def test_equals_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(nv, "TILE_ROWS", tile_rows)
    rows = made_up_vectors()
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows + rows[:20]] + [(None, rows[0][1], "no id")], SCHEMA)
    got = nv.near_vectors(frame).collect()
    assert {r.id: (r.n_links, r.component_id) for r in got} == all_pairs(rows)
    assert len(got) == len(rows)


def test_without_usable_vectors(spark):
    assert nv.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert nv.near_vectors(spark.createDataFrame([(3, None, "")], SCHEMA)).collect() == [(3, 0, 3)]


def test_bounds_give_up_no_pair():
    rng = np.random.default_rng(1)
    x = nv.unit_rows(rng.normal(size=(300, 64)) + 3 * rng.normal(size=64))
    axes = nv.leading_axes(x[:50])
    i, j = (np.concatenate(c) for c in zip(*nv.linked_pairs(x, x, axes, 0.9)))
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(c.tolist() for c in np.nonzero(x @ x.T >= 0.9))))


def test_given_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    got = {r.vec_id: (r.n_links, r.component_id) for r in nv.near_duplicate_embeddings(spark, sf001).collect()}
    assert got == all_pairs(rows)
