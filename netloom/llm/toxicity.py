"""Toxic text, learned from confirmed toxic examples and unlabelled text.

Nobody marks all harmless text, so the classifier sees only positives and a mix.
Its risk is estimated from both.  The mix stands for the harmless class once the
toxic part in it, known from the class prior, is taken away.  That difference
can't be negative in truth; where a fitted model makes it so, it has begun to
learn the sample by heart, and the step goes back instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.learning import Adam, dense, is_held_out, joined_to_few, sigmoid, some_ids
from netloom.llm.tables import id_and_text, read_table, set_aside, with_text_columns

#: The model is fitted on at most so many toxic and so many unlabelled documents.
MAX_TOXIC = 3_000
MAX_UNLABELLED = 6_000
#: Features used: those whose frequency differs most between the two samples, and beyond chance.
MAX_FEATURES = 1_000
LEAST_EVIDENCE = 22.0
#: Lengths of the word beginnings that count as features, for languages that inflect and compound.
BEGINNINGS = (4, 5, 6)
STEPS = 300
PENALTY = 3e-4
#: A score from here on predicts toxic text.
TOXIC = 0.3
WORD = re.compile(r"\w+")


def words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def features(text: str) -> np.ndarray:
    """Hashes of a text's words, and of their beginnings with a hyphen."""
    own = words(text)
    own |= {w[:n] + "-" for n in BEGINNINGS for w in own if len(w) >= n}
    return np.fromiter((crc32(f.encode()) for f in own), np.uint32, len(own))


@dataclass
class ToxicityModel:
    """A weight for each of some features, which are in ascending order."""

    bias: float
    keys: np.ndarray
    weights: np.ndarray

    def margin(self, own: np.ndarray) -> float:
        return self.bias + float(self.weights[places(self.keys, own)].sum())


def places(keys: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Where those of ``own`` that are among ``keys`` stand there."""
    at = np.searchsorted(keys, own)
    at[at == len(keys)] = 0
    return at[keys[at] == own] if len(keys) else at[:0]


def telling(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Features whose frequency differs between the samples beyond chance, by likelihood ratio; the best, in ascending order."""
    n_p, n_u = len(toxic), len(unlabelled)
    keys, in_p = np.unique(np.concatenate(toxic), return_counts=True)
    others, counts = np.unique(np.concatenate(unlabelled), return_counts=True)
    in_u = np.zeros(len(keys), np.int64)
    shared = np.isin(others, keys, assume_unique=True)
    in_u[np.searchsorted(keys, others[shared])] = counts[shared]
    share = (in_p + in_u) / (n_p + n_u)
    evidence = np.zeros(len(keys))
    for seen, expected in ((in_p, n_p * share), (in_u, n_u * share), (n_p - in_p, n_p * (1 - share)), (n_u - in_u, n_u * (1 - share))):
        evidence += 2 * seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9))
    best = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    return np.sort(keys[best[evidence[best] >= LEAST_EVIDENCE]])


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = STEPS) -> ToxicityModel:
    """Linear model with the least non-negative risk, from each document's features.

    ``prior`` is the share of toxic text in the unlabelled mix.  Few features
    tell, so weights are drawn to zero.  Without toxic examples, every
    score is the prior.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    start = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel(start, np.zeros(0, np.uint32), np.zeros(0, np.float32))
    keys = telling(toxic, unlabelled)
    p, u = (dense([places(keys, own) for own in rows], len(keys)) for rows in (toxic, unlabelled))
    bias, weights = np.array([start], np.float32), np.zeros(len(keys), np.float32)
    adam = Adam([bias, weights], 0.05)
    for _ in range(steps):
        of_p, of_u = p @ weights + bias, u @ weights + bias
        # Logistic loss: log(1 + exp(-x)) for toxic, log(1 + exp(x)) for harmless.
        harmless = np.logaddexp(0, of_u).mean() - prior * np.logaddexp(0, of_p).mean()
        for_u, for_p = sigmoid(of_u) / len(u), -prior * sigmoid(of_p) / len(p)
        if harmless < 0:
            for_u, for_p = -for_u, -for_p
        else:
            for_p = for_p - prior * sigmoid(-of_p) / len(p)
        adam.step([np.array([for_u.sum() + for_p.sum()]), for_u @ u + for_p @ p + PENALTY * np.sign(weights)])
    return ToxicityModel(float(bias[0]), keys, weights)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents that ``labels`` marks as ``toxic`` and on a mix of all documents, whatever their labels.

    Held-out documents are left out.  The prior is the share of toxic rows
    among the labels, which stands for that in the mix.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id")))
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    ids = docs.select("doc_id").filter(~is_held_out(F.col("doc_id")))
    chosen = some_ids(usable.filter("toxic = 1"), MAX_TOXIC).withColumn("toxic", F.lit(1)).union(
        some_ids(ids, MAX_UNLABELLED).withColumn("toxic", F.lit(0)))
    rows = with_text_columns(joined_to_few(id_and_text(docs), chosen), "features binary", lambda: lambda texts: [
        [features(t).tobytes() for t in texts]])
    own = rows.select("doc_id", "toxic", "features").collect()
    own.sort(key=lambda r: r["doc_id"])
    toxic, unlabelled = ([np.frombuffer(r["features"], np.uint32) for r in own if r["toxic"] == k] for k in (1, 0))
    return fit(toxic, unlabelled, prior)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score double``: 0 to 1, higher for text more likely toxic.  A null text counts as empty."""
    return with_text_columns(docs, "score double", lambda: lambda texts: [sigmoid(np.array([model.margin(features(t)) for t in texts]))])


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = id_and_text(read_table(spark, folder, "documents"))
    scored = with_toxicity(docs, learn_toxicity(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def keep_harmless_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be toxic, with their columns as they were.

    All rows stay if nothing in a text tells, as then all have the same score.
    """
    model = learn_toxicity(docs, labels)
    if not model.weights.any():
        return docs
    rows, own = set_aside(docs, "text")
    return with_toxicity(rows, model).filter(F.col("score") < TOXIC).select(*own)
