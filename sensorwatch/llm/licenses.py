"""License scans: exact phrases, and an exact set-similarity join of blocks of text with license notices.

A block is a run of words as long as the notice, wherever its lines break.  A notice matches a block that holds at least
CONTAINMENT of its different words, all those that it can't do without, and none that belong to another license.  Words have
one order by their frequency in the whole corpus, rare ones first.  A block that holds enough of a notice
holds one of the notice's first words in that order (prefix filter), so only blocks around such words are looked at.
They are passed on if the words nearby can be enough (length filter) and if enough of the notice is left from that word on
(positional filter).  Only what passes is compared word by word.  Everything is built from column expressions.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.quality import let
from sensorwatch.sources.tables import read_table

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


class Notice(NamedTuple):
    """A usual notice of a license, the words without which it means nothing, and words that tell of another license."""

    label: str
    text: str
    needs: str
    bars: str = ""


# Usual notices of well-known licenses: their short forms and the beginnings of their headers.
NOTICES = (
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mit", "Released under the terms of the MIT License", "mit license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files", "permission granted software"),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0", "apache license 2"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
           "commons attribution noncommercial"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "commons attribution",
           "noncommercial sharealike noderivatives noderivs"),
    Notice("gpl-3", "This work is licensed under the GNU General Public License, version 3", "gnu general public 3", "lesser affero"),
    Notice("gpl-3", "Licensed under the terms of the GNU General Public License version 3", "gnu general public 3", "lesser affero"),
    Notice("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
                    "of the License", "gnu general public 3", "lesser affero"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution source binary"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public 2"),
)
CONTAINMENT = 0.8

LETTERS = "0-9A-Za-z\\x80-\\x{10FFFF}"  # what words consist of: ASCII letters and digits, and all beyond ASCII
_WORD = f"[{LETTERS}]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD)).cast("long")


def phrase_pattern(phrase: str) -> str:
    """The phrase's words one after another, whatever stands between them."""
    return f"(?i)(?<![{LETTERS}])(?=" + f"[^{LETTERS}]+".join(map(re.escape, phrase.split())) + f"(?![{LETTERS}]))"


def phrase_places(text: Column, phrases: dict[str, str]) -> dict[str, Column]:
    """n_base, first_word, last_word and base (array of labels) of the phrases in a text."""
    found = {p: F.regexp_count(text, F.lit(phrase_pattern(p))) for p in phrases}
    before_first = lambda p: F.regexp_extract(text, "(?s)^(.*?)" + phrase_pattern(p), 1)
    before_last = lambda p: F.regexp_extract(text, "(?s)^(.*)" + phrase_pattern(p), 1)
    # least and greatest skip nulls, but need two columns
    starts = lambda before: [F.when(n > 0, count_words(before(p))) for p, n in found.items()] + [F.lit(None).cast("long")] * 2
    return {"n_base": sum(found.values(), F.lit(0)).cast("long"), "first_word": F.least(*starts(before_first)),
            "last_word": F.greatest(*starts(before_last)),
            "base": F.array_compact(F.array(*(F.when(n > 0, F.lit(phrases[p])) for p, n in found.items())))}


def notice_matches(documents: DataFrame, notices: tuple[Notice, ...], containment: float = CONTAINMENT) -> DataFrame:
    """(id, label, score) for each license of which a text (columns id, text) holds a notice; score is the part held."""
    split = lambda text: re.findall("[0-9a-z]+", text.lower())
    sets = [set(split(n.text)) for n in notices]
    vocabulary = sorted(set().union(*sets))
    seen = documents.agg(*(F.count_if(F.contains(F.col("text"), F.lit(w))).alias(w) for w in vocabulary)).first().asDict()
    order = sorted(vocabulary, key=lambda w: (seen[w], w))
    index = []
    for notice, words in zip(notices, sets):
        enough = math.ceil(containment * len(words))
        ranked = sorted(words, key=order.index)
        index += [(word, notice.label, len(split(notice.text)), len(words) - place, enough, len(words), ranked, split(notice.needs), split(notice.bars))
                  for place, word in enumerate(ranked) if len(words) - place >= enough]
    index = documents.sparkSession.createDataFrame(index, "word string, label string, length int, left int, enough int, size int, "
                                                          "notice array<string>, needs array<string>, bars array<string>")
    first_words = sorted({row.word for row in index.select("word").distinct().collect()})
    reach = max(len(split(n.text)) for n in notices) - 1  # words that a block can have on either side of one of its own
    anywhere = f"(?i)(?<![{LETTERS}])(" + "|".join(first_words) + f")(?![{LETTERS}])"
    listed = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(f"({_WORD})"), F.lit(1))
    met = let(listed, lambda words: F.filter(F.transform(words, lambda word, i: F.when(word.isin(first_words), F.struct(
        word.alias("word"), F.least(i, F.lit(reach)).alias("at"),
        F.slice(words, F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near")))), lambda x: x.isNotNull()))
    near = (documents.where(F.col("text").rlike(anywhere)).select("id", F.explode(met).alias("met")).select("id", "met.*").distinct()
            .join(F.broadcast(index), "word")  # as many rows as the notices have words
            .where(F.col("left") >= F.col("enough")).where(F.size(F.array_intersect("notice", "near")) >= F.col("enough")))
    starts = F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), F.col("at"))
    held = F.transform(starts, lambda start: let(F.slice("near", start + 1, F.col("length")), lambda block: F.when(
        (F.size(F.array_except("needs", block)) == 0) & ~F.arrays_overlap("bars", block), F.size(F.array_intersect("notice", block)))))
    return (near.select("id", "label", "enough", "size", F.array_max(held).alias("held")).where("held >= enough")
            .groupBy("id", "label").agg(F.max(F.col("held") / F.col("size")).alias("score")))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License phrases and notices per document, by whole texts.

    n_words counts words; n_base the places where a phrase stands; first_word and last_word are the first
    and last such place in words from 0, null without one.  base_labels are the phrases' labels, labels
    those and the ones of matching notices, both sorted and joined by commas.  score is 1 with a phrase,
    else the largest part of a notice that a block holds, or 0.  A null text counts as empty.  Notices
    belong to an id: rows that repeat an id share them.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    based = docs.select("id", count_words(F.col("text")).alias("n_words"),
                        *(c.alias(n) for n, c in phrase_places(F.col("text"), phrases).items()))
    told = notice_matches(docs, notices).groupBy(F.col("id").alias("of")).agg(
        F.collect_set("label").alias("more"), F.max("score").alias("score"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return based.join(told, F.col("id").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_column), "n_words", "n_base", "first_word", "last_word", listed(F.col("base")).alias("base_labels"),
        listed(F.concat("base", F.coalesce("more", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
