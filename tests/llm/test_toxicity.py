"""The classifier chain on held-out documents of made-up words, and on odd rows."""

from __future__ import annotations

import random

from sensorwatch.llm.toxicity import drop_toxic_documents, toxicity

SCHEMA = "doc_id long, text string, labelled string, y0 double"
LABELS = "doc_id long, quality int, toxic int, text string"


def made_up(rng: random.Random, toxic: bool) -> str:
    """Harmless syllables stand for ordinary and for toxic words."""
    words = [f"plain{rng.randrange(300)}" for _ in range(60)]
    for _ in range(4 if toxic else 0):
        words[rng.randrange(60)] = f"RUDE{rng.randrange(8)}!".lower() if rng.random() < .5 else f"Rude{rng.randrange(8)},"
    return " ".join(words)


def test_held_out_documents(spark):
    rng = random.Random(8)
    kinds = [rng.random() < .3 for _ in range(900)]
    docs = spark.createDataFrame([(i, made_up(rng, t), "x", None) for i, t in enumerate(kinds)], SCHEMA)
    labels = spark.createDataFrame([(i, int(not t), int(t), None) for i, t in enumerate(kinds[:600])], LABELS)
    rows = {r.doc_id: r for r in toxicity(docs, labels).collect()}
    right = sum(rows[i].toxic == kinds[i] for i in range(600, 900))
    assert right >= 291  # 97 percent of 300
    kept = drop_toxic_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r.toxic}


def test_odd_rows(spark):
    rng = random.Random(9)
    long_text = f"{made_up(rng, False)} " * 2000 + "rude1 rude2 rude3 rude4"
    rows = [(i, made_up(rng, i % 2 == 1), None, None) for i in range(200)]
    odd = [(500, None, None, 1.0), (501, "", "", None), (None, "plain1", None, None), (502, long_text, None, None), (0, rows[0][1], None, None)]
    labels = [(i, 1, i % 2, None) for i in range(200)] + [(None, 1, 1, None), (501, None, None, None), (7, 1, 1, "again")]
    found = toxicity(spark.createDataFrame(rows + odd, SCHEMA), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(rows + odd) and all(0 <= r.p_toxic <= 1 for r in found)
    assert next(r for r in found if r.doc_id == 502).toxic  # the end of a long text counts
    assert len({r.p_toxic for r in found if r.doc_id == 0}) == 1


def test_without_rows_or_labels(spark):
    docs, labels = spark.createDataFrame([(1, "plain1 plain2", None, None)], SCHEMA), spark.createDataFrame([], LABELS)
    assert [(r.doc_id, r.p_toxic) for r in toxicity(docs, labels).collect()] == [(1, 0.5)]
    assert toxicity(docs.limit(0), labels).collect() == []
    unusable = [labels, spark.createDataFrame([(1, 1, None, None)], LABELS), spark.createDataFrame([(2, 0, 1, None)], LABELS)]
    for some in unusable:  # none at all, null only, of no document
        assert [r.toxic for r in toxicity(docs, some).collect()] == [False]
        assert drop_toxic_documents(docs, some).collect() == docs.collect()
