"""License phrases against a word-by-word scan, notices against a comparison of every block."""

from __future__ import annotations

import random
import re

from sensorwatch.llm.licenses import CONTAINMENT, NOTICES, PHRASES, scan_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def scanned(text: str | None) -> tuple:
    words = re.findall(WORD, lower(text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    labels = {label for _, label in places}
    score = 1.0 if places else 0.0
    more = set()
    for notice in NOTICES:
        wanted, needs, bars = (re.findall(WORD, lower(t)) for t in (notice.text, notice.needs, notice.bars))
        for i in range(len(words)):  # every run of words as long as the notice, or up to the end of the text
            run = set(words[i:i + len(wanted)])
            if run >= set(needs) and not run & set(bars) and (part := len(run & set(wanted)) / len(set(wanted))) >= CONTAINMENT - 1e-12:
                more.add(notice.label)
                score = max(score, part)
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | more)), round(score, 9))


def test_equals_plain_scan(spark):
    rng = random.Random(4)
    pieces = [*(n.text for n in NOTICES), "Under-the MIT\nlicense", "apache license version 2", "apache license version 20", "CC by-nc", "xcc by nc",
              "licensed under", "the GNU public", "é", "the", "of", "\n", "MİT License", "under the mit licenseé", "K 4.0", "a"]
    texts = [None, "", "\n\n", *("".join(rng.choice(pieces) + rng.choice([" ", "\n", ", ", "."]) for _ in range(rng.randrange(1, 12)))
                                 for _ in range(250))]
    texts += [" ".join(rng.sample(n.text.split(), len(n.text.split()) - 1)) for n in NOTICES]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: (*r[1:7], round(r.score, 9)) for r in scan_licenses(docs).collect()}
    assert got == {i: scanned(t) for i, t in enumerate(texts)}
    assert scan_licenses(docs.where("false")).collect() == []


def test_wrapped_notices(spark):
    bsd = """/* Copyright (c) the authors.  All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met: */"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this file"""
    narrow = "Some words first. " + next(n.text for n in NOTICES if n.label == "mpl-2").replace(" ", "\n\n")
    apart = "Redistribution and use in source and binary forms\n" + "other words stand here\n" * 4 + "with or without modification, are permitted"
    docs = spark.createDataFrame(list(enumerate([bsd, mpl, narrow, apart])), "doc_id long, text string")
    assert {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).collect()} == {
        0: ("bsd", 1.0), 1: ("mpl-2", 1.0), 2: ("mpl-2", 1.0), 3: ("", 0.0)}


def test_licenses_are_told_apart(spark):
    told = {
        "The album was released under license": "", "Released under the BSD License": "", "Licensed under CC BY 4.0": "",
        "Licensed under the Eclipse Public License, Version 2.0": "",
        "This work is licensed under the GNU General Public License, version 2": "",
        "This work is licensed under the GNU Lesser General Public License, version 3": "",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "it is licensed under the terms of the GNU General Public License version 3": "gpl-3",
        "released by them " + "and others " * 20 + "under pressure of the MIT, with a license": "",
        "This code is released under the terms of the MIT license": "mit",
    }
    docs = spark.createDataFrame(list(enumerate(told)), "doc_id long, text string")
    assert {list(told)[r.doc_id]: r.labels for r in scan_licenses(docs).collect()} == told
