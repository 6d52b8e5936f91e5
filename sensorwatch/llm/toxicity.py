"""Toxicity: a chain of linear classifiers over the words of a document.

The categories, columns of a label table, are predicted one after another.  Every later model sees the
probabilities of the earlier categories; in training those come from models fitted without the row at
hand (out-of-fold), so that a later model learns how far the earlier ones can be trusted.

The chain is fitted on a bounded sample of labelled documents: the MAX_LABELLED rows with the smallest
hash of their id.  Its features are the words that tell most about a category in that sample.
Scoring runs over whole texts, in Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.wordhash import NO_LETTER, slices, word_hashes
from sensorwatch.sources.tables import read_table

CHAIN = ("quality", "toxic")
MAX_LABELLED = 20_000
WORDS_PER_CATEGORY = 100
MIN_TEXTS = 5
FOLDS = 3
PENALTY = 1.0
TOXIC_FROM = 0.5


@dataclass(frozen=True)
class ToxicityChain:
    """Word hashes (sorted), and per category the weights of bias, words and earlier probabilities.

    A text is toxic from a probability of ``toxic_from`` of the last category.
    """

    words: np.ndarray
    weights: tuple[np.ndarray, ...]
    toxic_from: float = TOXIC_FROM

    def probabilities(self, strings: pa.Array) -> np.ndarray:
        """A row per text with the probability of each category, in chain order."""
        features = word_features(strings, self.words)
        for w in self.weights:
            features = np.column_stack([features, sigmoid(w[0] + features @ w[1:])])
        return features[:, len(self.words):]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_features(strings: pa.Array, words: np.ndarray) -> np.ndarray:
    """Which of the words (sorted hashes) each text holds, as zeros and ones."""
    hashes, bounds = word_hashes(strings, NO_LETTER)
    out = np.zeros((len(strings), len(words)))
    if len(words) and len(hashes):
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        held = np.flatnonzero(words[at] == hashes)
        out[np.searchsorted(bounds, held, "right") - 1, at[held]] = 1
    return out


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Logistic regression with a quadratic penalty on all weights but the first, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[0] = 1e-6
    for _ in range(30):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> tuple[np.ndarray, ...]:
    """Weights of each category's model; ``labels`` holds a column per category, NaN where unknown."""
    weights, fold = [], np.arange(len(x)) % folds
    for y in labels.T:
        known = ~np.isnan(y)
        weights.append(fit_linear(x[known], y[known]))
        ahead = np.zeros(len(x))
        for k in range(folds):
            others, own = known & (fold != k), fold == k
            w = fit_linear(x[others], y[others])
            ahead[own] = sigmoid(w[0] + x[own] @ w[1:])
        x = np.column_stack([x, ahead])
    return tuple(weights)


def _word_counts(categories: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: per word the texts that hold it, and those among them in each category."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = word_hashes(batch.column("text"), NO_LETTER)
            rows = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            words, index = np.unique(np.concatenate(rows), return_inverse=True)
            row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            marks = [np.nan_to_num(batch.column(f"y{k}").to_numpy(zero_copy_only=False).astype(float)) for k in range(categories)]
            columns = [np.bincount(index, m[row], len(words)) for m in [np.ones(len(rows)), *marks]]
            yield pa.record_batch([pa.array(words.view(np.int64)), *map(pa.array, columns)],
                                  ["word", "n", *(f"y{k}" for k in range(categories))])

    return run


def train_toxicity_chain(documents: DataFrame, labels: DataFrame, chain: tuple[str, ...] = CHAIN,
                         id_column: str = "doc_id", text_column: str = "text", max_labelled: int = MAX_LABELLED) -> ToxicityChain:
    """Fit the chain on at most ``max_labelled`` labelled documents.

    Labels that are null, and documents without a text or id, take no part.  Without labelled rows, or
    if a category has one value only, its probability is near that value everywhere (0.5 without rows).
    If the last category has no labelled rows, nothing is toxic.
    """
    marks = [F.col(c).cast("double").alias(f"y{k}") for k, c in enumerate(chain)]
    sample = (labels.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("labelled"), *marks)
              .orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled))
    # the sample is bounded by max_labelled, so it can go to every task
    held = (documents.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(sample), F.col("id") == F.col("labelled")).select("id", "text", *(f"y{k}" for k in range(len(chain)))))
    schema = "word long, n double, " + ", ".join(f"y{k} double" for k in range(len(chain)))
    counts = held.mapInArrow(_word_counts(len(chain)), schema).groupBy("word").agg(
        F.sum("n").alias("n"), *(F.sum(f"y{k}").alias(f"y{k}") for k in range(len(chain)))).where(F.col("n") >= MIN_TEXTS)
    totals = held.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(f"y{k}"), F.lit(0.0)).alias(f"y{k}") for k in range(len(chain)))).first()
    told = []
    for k in range(len(chain)):
        expected = F.col("n") * (totals[f"y{k}"] / max(1, totals["n"]))
        surprise = F.pow(F.col(f"y{k}") - expected, 2) / (expected + 1)
        told += [r.word for r in counts.orderBy(surprise.desc(), "word").limit(WORDS_PER_CATEGORY).collect()]
    words = np.unique(np.array(told, np.int64).view(np.uint64))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = np.packbits(word_features(batch.column("text"), words).astype(bool), axis=1)
            yield pa.record_batch([batch.column("id"), pa.array([b.tobytes() for b in bits], pa.binary()),
                                   *(batch.column(f"y{k}") for k in range(len(chain)))], ["id", "bits", *schema_marks])

    schema_marks = [f"y{k}" for k in range(len(chain))]
    rows = held.mapInArrow(present, "id long, bits binary, " + ", ".join(f"{m} double" for m in schema_marks)).toArrow().sort_by("id")
    bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint8).reshape(rows.num_rows, -1 if rows.num_rows else 0)
    x = np.unpackbits(bits, axis=1)[:, :len(words)].astype(float) if rows.num_rows else np.zeros((0, len(words)))
    y = np.column_stack([rows.column(m).to_numpy().astype(float) for m in schema_marks])
    return ToxicityChain(words, fit_chain(x, y), math.inf if np.isnan(y[:, -1]).all() else TOXIC_FROM)


def toxicity(documents: DataFrame, labels: DataFrame, chain: tuple[str, ...] = CHAIN, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """(id, p_<category> for each category, toxic) per document, by its whole text.

    ``toxic`` is true from a probability of TOXIC_FROM of the chain's last category, and false everywhere
    if no document has a label of that category.  A null text counts as empty.  Repeated rows are scored
    each; other columns are not read.
    """
    trained = train_toxicity_chain(documents, labels, chain, id_column, text_column)
    model = documents.sparkSession.sparkContext.broadcast(trained)
    names = [f"p_{c}" for c in chain]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column("id"), *map(pa.array, model.value.probabilities(batch.column("text")).T)],
                                  [id_column, *names])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"`{id_column}` long, " + ", ".join(f"`{n}` double" for n in names)).withColumn(
        "toxic", F.col(names[-1]) >= trained.toxic_from)


def drop_toxic_documents(documents: DataFrame, labels: DataFrame, chain: tuple[str, ...] = CHAIN,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that the chain doesn't call toxic, with their own columns; all of them without labels to learn from."""
    model = documents.sparkSession.sparkContext.broadcast(
        train_toxicity_chain(documents, labels, chain, id_column, text_column))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield batch.filter(pa.array(model.value.probabilities(batch.column(text_column))[:, -1] < model.value.toxic_from))

    return documents.mapInArrow(clean, documents.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a chain fitted on the labelled ones."""
    return toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
