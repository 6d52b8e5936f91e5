"""The n-gram Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sensorwatch.llm import ngram_join
from sensorwatch.llm.ngram_join import crowd_links, near_duplicate_groups, required_overlap, tree_links


def shingles(text: str | None) -> frozenset:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def by_all_pairs(rows: list[tuple]) -> dict:
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_rows(seed: int) -> list[tuple]:
    """Texts made up for the test: random words, copies changed in a few places, shared passages, odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    rows: list[tuple] = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three")]
    for base in range(25):
        text = rng.choices(words, k=rng.choice([6, 20, 80, 200]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(text)
            for _ in range(rng.randrange(0, max(2, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) + 10, " ".join(copy) + (" " + passage if base % 3 == 0 else "")))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("frequent", [2, 16])
def test_equals_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "CROWD", frequent)
    monkeypatch.setattr(ngram_join, "CROWD_ROWS", 3)
    rows = made_up_rows(frequent)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == by_all_pairs(rows)


def test_empty_table_repeated_rows_and_missing_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).collect() == []
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (None, "alone here"), (8, "a b c d e f")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 1, 0), (0, 2, 7), (7, 2, 7), (7, 2, 7), (8, 2, 7)]


def test_tree_walk_finds_every_similar_set():
    rng = np.random.default_rng(5)
    for _ in range(60):
        base = rng.choice(400, rng.integers(1, 150), replace=False)
        sets = {}
        for k in range(12):
            kept = base[rng.random(len(base)) < rng.choice([1, .95, .8, .5])]
            more = rng.choice(400, rng.integers(0, 12))
            sets[k] = np.unique(np.concatenate([kept, more])).astype(np.uint64)
        sets = {k: s for k, s in sets.items() if len(s)}
        probe = np.unique(base).astype(np.uint64)
        want = {k for k, s in sets.items()
                if len(np.intersect1d(s, probe)) >= required_overlap(len(s), len(probe), 75)}
        assert set(tree_links(probe, sets, 75)) == want


def test_crowd_links_connect_what_all_links_connect():
    rng = np.random.default_rng(8)
    for _ in range(40):
        base = rng.choice(3000, 200, replace=False)
        sets = {k: np.unique(np.where(rng.random(200) < rng.choice([.02, .1, .3]), rng.choice(3000, 200), base)).astype(np.uint64)
                for k in range(30)}
        left, right = {k: s for k, s in sets.items() if k < 12}, {k: s for k, s in sets.items() if k >= 9}
        every = [(a, b) for a in left for b in right if a != b
                 and len(np.intersect1d(left[a], right[b])) >= required_overlap(len(left[a]), len(right[b]), 75)]
        some = list(crowd_links(left, right, 75))
        assert {(min(p), max(p)) for p in every} >= set(some)
        assert parts(every) == parts(some)


def parts(links: list[tuple[int, int]]) -> set[frozenset]:
    part = {x: frozenset([x]) for link in links for x in link}
    for a, b in links:
        whole = part[a] | part[b]
        part |= dict.fromkeys(whole, whole)
    return set(part.values())
