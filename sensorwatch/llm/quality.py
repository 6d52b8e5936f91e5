"""Quality rules: how far a document's characters and words diverge from its language.

Each document gets two histograms: its characters by class and its most common function words.  Their
Jensen-Shannon distance (base 2, from 0 to 1) to the fixed references of its language tells ordinary prose
from tables, markup, lists and noise.  Short texts have rough histograms, so each distance counts only from a
minimum length on.

A verdict depends on the document alone, whatever else the table holds.  Everything is built from column
expressions; texts are read once and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class LanguageReference:
    """What ordinary prose of a language looks like.

    ``words``: common words, each followed by its parts per thousand words.  ``classes``: parts per thousand
    of capitals, digits, symbols, white space, bytes beyond ASCII and all other characters.
    """

    words: str
    classes: tuple[int, int, int, int, int, int]

    def per_word(self) -> dict[str, int]:
        entries = self.words.split()
        return dict(zip(entries[::2], map(int, entries[1::2])))


# Rounded shares of the commonest words and of character classes in prose, by language code.
REFERENCES = {
    "en": LanguageReference("the 60 of 30 and 27 to 25 a 22 in 19 is 10 that 10 for 9 it 9 was 8 on 7 with 7 as 7", (30, 10, 0, 165, 0, 795)),
    "de": LanguageReference("der 34 die 34 und 27 in 18 den 12 von 10 zu 10 das 10 mit 9 sich 8 des 8 auf 8 ist 8 nicht 7", (55, 10, 0, 140, 20, 775)),
    "fr": LanguageReference("de 50 la 30 le 22 et 22 les 19 des 16 en 14 un 11 du 11 une 10 que 9 est 9 pour 8 dans 8", (30, 10, 0, 165, 35, 760)),
    "es": LanguageReference("de 60 la 37 que 30 el 28 en 26 y 26 los 16 las 11 se 11 del 11 un 10 por 9 con 9 no 9", (30, 10, 0, 165, 25, 770)),
    "it": LanguageReference("di 35 e 27 che 20 la 18 il 18 in 14 a 13 un 12 per 12 del 11 non 10 una 8 con 8 le 8", (30, 10, 0, 155, 10, 795)),
    "pt": LanguageReference("de 45 a 32 e 29 o 29 que 26 do 18 da 17 em 12 um 10 para 10 com 9 os 9 no 9 uma 8", (30, 10, 0, 165, 30, 765)),
    "nl": LanguageReference("de 50 van 26 het 23 een 22 en 21 in 20 is 11 dat 11 te 10 op 10 met 8 voor 8 zijn 7 niet 7", (30, 10, 0, 155, 2, 803)),
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 100
# Of labelled documents that pass the base rules, these two limits reject 285 of 291 bad and 3 of 3,243 good ones.
MAX_CLASS_DISTANCE = 0.22
MAX_WORD_DISTANCE = 0.28

_PLACE_BITS = 30  # a text of 2 GB has fewer than 2^30 words
_PLACE_MASK = (1 << _PLACE_BITS) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def _window_hash(w: Column, i: Column) -> Column:
    return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))


def packed_windows(words: Column) -> Column:
    """Every three-word window as a number, 33 bits of its hash before its place, in ascending order."""
    high = lambda i: F.shiftrightunsigned(F.shiftleft(_window_hash(words, i), _PLACE_BITS + 1), 1)
    return F.when(F.size(words) > 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: high(i).bitwiseOR(i.cast("long")))))


def repeated_window_words(words: Column, windows: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice.

    ``windows`` (packed_windows as a column) brings windows that may be equal side by side; the few
    that are close there are compared by their whole hash.
    """

    def alike(s: Column, close: Callable[[Column, Column], Column]) -> Column:  # sorted entries like a neighbour
        first = F.filter(F.sequence(F.lit(0), F.size(s) - 2), lambda i: close(F.get(s, i), F.get(s, i + 1)))
        return F.transform(F.array_distinct(F.flatten(F.transform(first, lambda i: F.array(i, i + 1)))), lambda i: F.get(s, i))

    maybe = alike(windows, lambda x, y: y - x < 1 << _PLACE_BITS)
    exact = F.sort_array(F.transform(maybe, lambda x: let(
        x.bitwiseAND(_PLACE_MASK).cast("int"), lambda i: F.struct(_window_hash(words, i).alias("h"), i.alias("i")))))
    places = let(exact, lambda s: F.when(F.size(s) > 1, alike(s, lambda x, y: x["h"] == y["h"])))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    counted = F.aggregate(F.sort_array(F.transform(places, lambda x: x["i"])), start, lambda a, i: F.struct(
        i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])
    return F.coalesce(counted, F.lit(0).cast("long"))


def class_counts(text: Column, word_chars: Column, n_symbols: Column) -> Column:
    """Characters by class: capitals, digits, symbols, white space, bytes beyond ASCII, all others."""
    capitals, digits = (F.regexp_count(text, F.lit(c)) for c in ("[A-Z]", "[0-9]"))
    beyond, spaces = F.octet_length(text) - F.length(text), F.length(text) - word_chars
    return let(F.array(capitals, digits, n_symbols, spaces, beyond),
               lambda c: F.concat(c, F.array(F.octet_length(text) - c[0] - c[1] - c[2] - c[3] - c[4])))


def common_words(words: Column, known: Sequence[str]) -> Column:
    """The words that are in ``known``, in either case of their first letter, as lower case."""
    return F.transform(F.filter(words, lambda w: w.isin([form for k in known for form in (k, k.capitalize())])), F.lower)


def common_counts(words: Column, held: Column, known: Sequence[str]) -> Column:
    """How often each known word occurs in ``held`` (common_words as a column), and last all other words."""
    return F.array(*(F.size(held) - F.size(F.array_remove(held, w)) for w in known), F.size(words) - F.size(held))


def shares(counts: Column) -> Column:
    """Counts as parts of one; nulls where there is nothing to count."""
    return let(counts.cast("array<double>"), lambda c: let(F.aggregate(c, F.lit(0.0), lambda a, x: a + x), lambda n: F.transform(
        c, lambda x: F.when(n > 0, x / n))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, base 2; null if either is missing."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    root = F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))
    return F.when(p.isNotNull() & q.isNotNull(), root)


def nearest_distance(histogram: Column, language: Column, references: Mapping[str, Sequence[float]]) -> Column:
    """Distance to the reference of ``language``, or to the nearest of all where it is null; null without a reference."""
    every = [F.array(*map(F.lit, r)) for r in references.values()]
    own = F.create_map(*(c for code, r in zip(references, every) for c in (F.lit(code), r)))
    usual = F.when(language.isNull(), F.array(*every)).otherwise(F.array(F.try_element_at(own, language)))
    return F.array_min(F.transform(usual, lambda q: js_distance(histogram, q)))


def judge_documents(documents: DataFrame, keep: list[str], text_column: str = "text", language_column: str = "lang",
                    references: Mapping[str, LanguageReference] = REFERENCES) -> DataFrame:
    """One row per document: ``row`` (struct of the columns in ``keep``), its measures and verdict.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words measure the text.  ``base_failed``
    marks texts under 50 words or with over half of their words in repeated windows.
    ``class_distance`` and ``word_distance`` are null for texts under their minimum length and for
    languages without a reference.  ``kept`` is false for base_failed rows and for those with a distance above
    its maximum.

    A null text counts as empty.  Of a language only the code before a hyphen counts (``en-GB``).  Documents
    without a language are compared with the nearest reference.  Rows that repeat are judged each; names of kept
    columns can't clash with the measures.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = sorted({w for r in references.values() for w in r.per_word()})
    usual_words = {code: [r.per_word().get(w, 0) / 1000 for w in known] for code, r in references.items()}
    usual_words = {code: [*parts, 1 - sum(parts)] for code, parts in usual_words.items()}
    usual_classes = {code: [x / sum(r.classes) for x in r.classes] for code, r in references.items()}
    split = documents.select(F.struct(*keep).alias("row"), F.lower(F.substring_index(language_column, "-", 1)).alias("language"),
                             text.alias("text"), words_of(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = split.select(
        "row", "language", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        packed_windows(F.col("words")).alias("windows"), common_words(F.col("words"), known).alias("held"))
    # a generator keeps later filters above it, so that no measure is computed a second time for them
    measured = counted.select(F.inline(F.array(F.struct(
        "row", "language", "n_words", "word_chars", "n_symbols",
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words"), F.col("windows")).alias("n_repeat_words"),
        shares(class_counts(F.col("text"), F.col("word_chars"), F.col("n_symbols"))).alias("classes"),
        shares(common_counts(F.col("words"), F.col("held"), known)).alias("common")))))

    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    distance = lambda long_enough, found, usual: F.when(long_enough, nearest_distance(F.col(found), F.col("language"), usual))
    judged = measured.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        distance(F.col("word_chars") >= MIN_CHARS_FOR_CLASSES, "classes", usual_classes).alias("class_distance"),
        distance(F.col("n_words") >= MIN_WORDS_FOR_COMMON, "common", usual_words).alias("word_distance"))
    within = lambda name, most: F.coalesce(F.col(name) <= most, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & within("class_distance", MAX_CLASS_DISTANCE)
                             & within("word_distance", MAX_WORD_DISTANCE))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their own columns."""
    return judge_documents(documents, documents.columns).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, by its whole text."""
    return judge_documents(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")
