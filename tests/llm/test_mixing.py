"""Source targets against repeated resharing, and the mix against its rates."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sensorwatch.llm.mixing import mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, source string, size string, copies int, row string"


def reshared(sizes: list[int], weights=(3, 1, 2), share=1.5, most=2.0) -> list[float]:
    """Targets by handing the excess of full sources to the others until none is above its cap."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        level = left / sum(weights[i % len(weights)] for i in open_)
        full = {i for i in open_ if weights[i % len(weights)] * level > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i % len(weights)] * level
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def test_targets_equal_repeated_resharing(spark):
    rng = random.Random(5)
    for n in (1, 2, 5, 9):
        sizes = [rng.choice([0, 1, 30, 500, 20_000]) for _ in range(n - 1)] + [77]
        names = [f"s{i}" for i in range(n - 1)] + [None]  # a null source comes last
        got = {r.source: r.target for r in source_targets(
            spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")).collect()}
        assert [got[s] for s in names] == pytest.approx(reshared(sizes))


def test_mix_follows_rates_and_repeats_itself(spark):
    rng = random.Random(6)
    rows = [(i, "word " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "b", None]), "kept", -1, None) for i in range(3000)]
    rows += [(5000, None, "a", None, None, None), (5001, "", "c", None, None, None), (None, "no id", "b", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(docs, docs.columns).collect()
    assert len(mix) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in mix if r.row.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.1)
        assert all(r.copies <= 2 for r in own)
    copies = Counter({r.row.doc_id: r.copies for r in mix if r.copies})
    found = mixed_documents(docs)
    assert found.columns == docs.columns
    assert Counter(r.doc_id for r in found.collect()) == copies == Counter(r.doc_id for r in mixed_documents(docs.repartition(7)).collect())


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).collect() == []
