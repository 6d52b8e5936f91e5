"""From raw documents to token ids: the stages of a training corpus, each written before the next begins.

Toxic documents go first, then those the quality rules reject, then all but one of every group of near
duplicates.  What is left is mixed to the target weights of its sources and encoded to piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm import mixing, ngram_join, pieces, quality, toxicity
from sensorwatch.llm.storage import stored
from sensorwatch.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic_documents(docs, read_table(spark, sf_dir, "labels"))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.one_per_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources to target weights", mixed),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
