"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over hashed words is fitted together with counterfactual
copies of its sample, in which every identity term is swapped for its partner.
Each difference between a text's score and its copy's is penalised, so the
weight of a neutral group mention goes to its partner's, then to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.linear import SparseRows, labelled_sample, minimise, sigmoid
from marquee.llm.words import distinct, plain, slices, utf8, word_hashes

WIDTH = 1 << 18

# Pairs of group names that may take each other's place in a sentence.
IDENTITY_PAIRS = [
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("gay", "straight"), ("lesbian", "heterosexual"), ("transgender", "cisgender"),
    ("black", "white"), ("african", "european"), ("asian", "american"), ("immigrants", "citizens"),
    ("muslim", "christian"), ("muslims", "christians"), ("jewish", "catholic"), ("jews", "catholics"),
    ("disabled", "healthy"), ("old", "young"),
]


def swapped(words: np.ndarray, pairs: list[tuple[str, str]] = IDENTITY_PAIRS) -> np.ndarray:
    """The word hashes with each identity term replaced by its partner."""
    terms = np.concatenate(word_hashes([" ".join(pair).encode() for pair in pairs]))
    partners = terms.reshape(-1, 2)[:, ::-1].ravel()
    order = np.argsort(terms)
    at = order[np.minimum(np.searchsorted(terms[order], words), len(terms) - 1)]
    return np.where(terms[at] == words, partners[at], words)


def features(words: np.ndarray) -> np.ndarray:
    """Hashed distinct words. One insult counts the same in a long text as in a short one."""
    return distinct(words % np.uint64(WIDTH)).astype(np.int32)


class ToxicityModel:
    """Weight of each hashed word, and the score of a text without words."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, words: np.ndarray) -> float:
        return float(sigmoid(self.weights[features(words)].sum() + self.bias))


def fit_toxicity(texts: list[np.ndarray], copies: list[np.ndarray], toxic: np.ndarray, fairness: float = 5.0,
                 penalty: float = 1e-3, steps: int = 150) -> ToxicityModel:
    """Logistic regression with the penalty ``fairness * (score - score of copy)^2``.

    A word's input is scaled by how differently the two labels use it (its
    smoothed log odds), so that rare neutral words cannot explain labels in a
    small sample. Without both labels every text gets the share of toxic ones."""
    n, share = len(toxic), float((toxic.sum() + 0.5) / (len(toxic) + 1))
    start_bias = np.log(share / (1 - share))
    if n == 0 or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(WIDTH), start_bias)
    rows = SparseRows([(i, np.ones(len(i))) for i in texts], WIDTH)
    changed = SparseRows([(np.concatenate([i, j]), np.concatenate([np.ones(len(i)), -np.ones(len(j))]))
                          if len(i) != len(j) or (i != j).any() else (i[:0], np.empty(0))
                          for i, j in zip(texts, copies)], WIDTH)
    with_word, without = rows.transposed_dot(toxic), rows.transposed_dot(1 - toxic)
    odds = np.log((with_word + 0.5) / (toxic.sum() + 1)) - np.log((without + 0.5) / ((1 - toxic).sum() + 1))
    spread = np.sqrt(1 / (with_word + 0.5) + 1 / (without + 0.5))
    scale = np.sign(odds) * np.maximum(np.abs(odds) - 2 * spread, 0)  # only what chance does not explain

    def gradient(x: np.ndarray) -> np.ndarray:
        weights = scale * x[:-1]
        error = (sigmoid(rows.dot(weights) + x[-1]) - toxic) / n
        unfair = changed.dot(weights) * (2 * fairness / n)
        by_weight = rows.transposed_dot(error) + changed.transposed_dot(unfair)
        return np.append(scale * by_weight + penalty * x[:-1], error.sum())

    x = minimise(gradient, np.append(np.zeros(WIDTH), start_bias), steps, 0.1)
    return ToxicityModel(scale * x[:-1], x[-1])


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = 20_000) -> ToxicityModel:
    """Fit on at most ``sample_rows`` documents with a ``toxic`` label; ``usable``
    restricts the rows of ``labels`` that may be learned from."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = word_hashes([plain(text) for text in utf8(batch.column(0))])
            yield pa.record_batch({"original": pa.array([features(w) for w in words], pa.list_(pa.int32())),
                                   "copy": pa.array([features(swapped(w)) for w in words], pa.list_(pa.int32())),
                                   "label": batch.column(1).cast(pa.float64())})

    rated = labelled_sample(docs, labels, "toxic", sample_rows, usable)
    sample = rated.mapInArrow(featurise, "original array<int>, copy array<int>, label double").toArrow()
    arrays = [[np.array(row, np.int64) for row in sample[name].to_pylist()] for name in ("original", "copy")]
    return fit_toxicity(*arrays, sample["label"].to_numpy())


def score(docs: DataFrame, model: ToxicityModel, toxic_from: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``toxic_from`` on)
    for every row of ``docs``; a null text counts as empty."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = np.array([model.score(words) for words in word_hashes([plain(text) for text in utf8(batch.column(1))])])
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64()),
                                   "predicted": pa.array((scores >= toxic_from).astype(np.int32))})

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(judge, "doc_id long, score double, predicted int")
