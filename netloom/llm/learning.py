"""What the classifiers share: who may be learned from, samples, and a numpy optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netloom.sources.store import stored


def is_held_out(doc_id: Column) -> Column:
    """One document in four, by a checksum of its id; its labels are only for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def some_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` distinct ``doc_id``, picked evenly and alike on every run."""
    return (rows.select("doc_id").filter("doc_id is not null").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def joined_to_few(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``chosen``, a table bounded by a sample's size.

    It is stored first, so that its plan isn't part of the join, and sent to
    all tasks, whatever its estimated size: texts never move.
    """
    return docs.join(F.broadcast(stored(chosen, "sample")), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Adam:
    """Gradient steps with a rate of its own for each weight; changes the arrays in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.999 ** self.steps)) + 1e-8)


def dense(rows: list[np.ndarray], width: int) -> np.ndarray:
    """A 0/1 matrix from each row's feature numbers."""
    x = np.zeros((len(rows), width), np.float32)
    for i, own in enumerate(rows):
        x[i, own] = 1
    return x
