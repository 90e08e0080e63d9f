"""Text quality by a factorisation machine.

Features are present or absent: hashed words of a text, the range that each of
its structure statistics falls in, and the range of its declared length.  Every
feature has a weight and a short vector, and a pair of features counts by the
product of their vectors.  All pairs together cost no more than one pass over
the features, as their sum is half of the square of the summed vectors less the
sum of their squares.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.learning import Adam, dense, is_held_out, joined_to_few, sigmoid, some_ids
from netloom.llm.quality_rules import statistics_of
from netloom.llm.tables import id_and_text, read_table, with_computed_columns

WORD_FEATURES = 1 << 12
VECTOR = 8
#: The model is fitted on at most so many labelled documents.
MAX_SAMPLE = 12_000
EPOCHS = 12
BATCH = 256
#: A score from here on predicts good quality.
GOOD = 0.7
SHARE_EDGES = np.array([0.001, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5, 1.0])
LENGTH_EDGES = np.array([20, 50, 100, 200, 500, 1000, 3000, 10000]) * 1.0
WORD_LENGTH_EDGES = np.array([3.5, 4, 4.5, 5, 5.5, 6, 7, 9])
RANGES = 9
STRUCTURES = 8
FEATURES = WORD_FEATURES + RANGES * STRUCTURES


def features(text: str, n_chars: int | None) -> np.ndarray:
    """Numbers of the features that a text has."""
    n_words, chars, symbols, dup_lines, repeated, lines, capitals = statistics_of(text)
    data = text.encode()
    words = {zlib.crc32(w) % WORD_FEATURES for w in set(data.split())}
    shares = (symbols / max(n_words, 1), dup_lines / max(lines, 1), repeated / max(n_words, 1), capitals / max(chars, 1),
              (data.count(b"!") + data.count(b"?")) / max(n_words, 1))
    ranges = [*np.searchsorted(SHARE_EDGES, shares), np.searchsorted(LENGTH_EDGES, n_words),
              np.searchsorted(WORD_LENGTH_EDGES, chars / max(n_words, 1)),
              np.searchsorted(LENGTH_EDGES * 6, len(text) if n_chars is None else n_chars)]
    return np.array([*words, *(WORD_FEATURES + RANGES * i + int(r) for i, r in enumerate(ranges))], np.int32)


@dataclass
class FactorisationMachine:
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, own: np.ndarray) -> float:
        """Log-odds for one row's feature numbers."""
        v = self.vectors[own]
        return float(self.bias[0] + self.weights[own].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v * v).sum()))


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> FactorisationMachine:
    """Least logistic loss with a small penalty, by mini-batches.  Without rows, every score is 0.5."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(np.zeros(1), np.zeros(FEATURES), random.normal(0, 0.01, (FEATURES, VECTOR)))
    adam = Adam([model.bias, model.weights, model.vectors], 0.01)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for lo in range(0, len(rows), BATCH):
            own = order[lo:lo + BATCH]
            x = dense([rows[i] for i in own], FEATURES)
            sums = x @ model.vectors
            margin = model.bias + x @ model.weights + 0.5 * ((sums ** 2).sum(1) - x @ (model.vectors ** 2).sum(1))
            off = (sigmoid(margin) - labels[own]) / len(own)
            pull = x.T @ off
            adam.step([off.sum(keepdims=True), pull + 1e-4 * model.weights,
                       x.T @ (off[:, None] * sums) - pull[:, None] * model.vectors + 1e-4 * model.vectors])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_SAMPLE) -> FactorisationMachine:
    """Fit on at most ``most`` documents that ``labels`` marks (``quality`` 0 or 1) and that aren't held out."""
    usable = labels.filter(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
    marked = (usable.join(some_ids(usable, most), "doc_id").groupBy("doc_id")
              .agg(F.min("quality").cast("double").alias("quality")))
    rows = with_features(joined_to_few(id_and_text(docs, "n_chars"), marked)).select("doc_id", "features", "quality").collect()
    rows.sort(key=lambda r: r["doc_id"])
    return fit([np.frombuffer(r["features"], np.int32) for r in rows], np.array([r["quality"] for r in rows]))


def _rows(batch):
    return zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("text", "n_chars")))


def with_features(docs: DataFrame) -> DataFrame:
    return with_computed_columns(docs, "features binary", lambda: lambda batch: [
        [features(t or "", n).tobytes() for t, n in _rows(batch)]])


def with_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` (with ``text``, ``n_chars``) with ``score double``: 0 to 1, higher for better text.  A null text counts as empty."""
    return with_computed_columns(docs, "score double", lambda: lambda batch: [
        sigmoid(np.array([model.margin(features(t or "", n)) for t, n in _rows(batch)]))])


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = id_and_text(read_table(spark, folder, "documents"), "n_chars")
    scored = with_quality(docs, learn_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
