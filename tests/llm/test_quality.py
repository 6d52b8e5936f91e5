"""Quality measures against plain counting, and the verdict on prose, tables and noise."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from sensorwatch.llm.quality import REFERENCES, judge_documents, keep_good_documents

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, row string"


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    places = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(places),
            len(words) < 50 or 100 * len(places) > 50 * len(words))


def made_up_texts() -> list[str | None]:
    """Texts made up for the test: few different words, so that windows and lines repeat."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t ", "a", "a a", "a a a", "a a a a", "x y z x y z", "é ü  b\x0bc\x1fd"]
    for k in range(120):
        words = [f"{'#*é' [i % 3]}w{i}" for i in range(rng.choice([2, 5, 40, 400]))]
        texts.append("".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\r\n", " \t"]) for _ in range(rng.choice([4, 60, 300]))))
    return texts


def test_measures_equal_plain_counts(spark):
    texts = made_up_texts()
    rows = [(i, t, "en" if i % 3 else None, "kept") for i, t in enumerate(texts)]
    found = judge_documents(spark.createDataFrame(rows, SCHEMA), ["doc_id", "row"]).collect()
    got = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found}
    assert got == {i: counted(t) for i, t in enumerate(texts)}
    assert all(r.row.row == "kept" and not (r.base_failed and r.kept) for r in found)


def prose(rng: random.Random, language: str, n: int = 400) -> str:
    """Made-up words between common ones, which are as frequent as the language has them."""
    usual = REFERENCES[language].per_word()
    rare = ["".join(rng.choices("bdfglmnrsuaeio", k=6)) for _ in range(900)]
    words = rng.choices([*usual, None], [*usual.values(), 1000 - sum(usual.values())], k=n)
    return " ".join((w or rng.choice(rare)).capitalize() if i % 12 == 0 else w or rng.choice(rare) for i, w in enumerate(words))


def noise(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("#*$%&|<>0123456789", k=6)) for _ in range(300))


def table(rng: random.Random) -> str:
    rare = ["".join(rng.choices("bdfglmnrsu", k=6)) for _ in range(900)]
    return "\n".join(" | ".join(rng.choices(rare, k=4)) for _ in range(100))


def test_prose_stays_and_noise_goes(spark):
    rng = random.Random(9)
    languages = [*REFERENCES, "en-GB", "DE", None]
    rows = [(i, prose(rng, (lang or "fr").lower()[:2]), lang, None) for i, lang in enumerate(languages * 4)]
    bad = [(1000 + i, make(rng), lang, None) for i, lang in enumerate(languages) for make in (noise, table)] + [(2000, None, None, None)]
    kept = [r.doc_id for r in keep_good_documents(spark.createDataFrame(rows + bad, SCHEMA)).collect()]
    assert sorted(kept) == list(range(len(rows)))


def test_a_verdict_depends_on_the_document_alone(spark):
    rng = random.Random(10)
    rows = [(i, noise(rng), "en", None) for i in range(20)] + [(99, prose(rng, "en"), "en", None)]
    assert [r.doc_id for r in keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()] == [99]


def test_without_a_reference_only_the_base_rules_count(spark):
    found = judge_documents(spark.createDataFrame([(1, noise(random.Random(1)), "xx", None)], SCHEMA), ["doc_id"]).first()
    assert (found.kept, found.class_distance, found.word_distance) == (True, None, None)


def distance(p: list[float], q: list[float]) -> float:
    """Jensen-Shannon distance by the entropies of both histograms and of their mean."""
    entropy = lambda h: -sum(x * math.log2(x) for x in h if x > 0)
    return math.sqrt(max(0.0, entropy([(x + y) / 2 for x, y in zip(p, q)]) - (entropy(p) + entropy(q)) / 2))


def test_distances_equal_plain_ones(spark):
    rng = random.Random(12)
    texts = [prose(rng, "de"), prose(rng, "en") + " É% 7", table(rng), noise(rng), "the " * 150]
    found = judge_documents(spark.createDataFrame([(i, t, "de", None) for i, t in enumerate(texts)], SCHEMA), ["doc_id"]).collect()
    reference, every = REFERENCES["de"], sorted({w for r in REFERENCES.values() for w in r.per_word()})
    for r in found:
        text = texts[r.row.doc_id]
        words, size = re.findall(WORD, text), len(text.encode())
        some = [len(re.findall(c, text)) for c in ("[A-Z]", "[0-9]", r"[#*$%&|<>]", r"[\x20\x09-\x0D]")] + [size - len(text)]
        classes = distance([n / size for n in [*some, size - sum(some)]], [n / sum(reference.classes) for n in reference.classes])
        counts = Counter(w[0].lower() + w[1:] for w in words)
        held = [counts[w] / len(words) for w in every]
        usual = [reference.per_word().get(w, 0) / 1000 for w in every]
        common = distance([*held, 1 - sum(held)], [*usual, 1 - sum(usual)])
        assert math.isclose(r.class_distance, classes, abs_tol=1e-6) and math.isclose(r.word_distance, common, abs_tol=1e-6)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert keep_good_documents(docs).columns == docs.columns and keep_good_documents(docs).collect() == []
