"""Text quality from graded ratings: ordinal regression on hashed features.

All grades share one weight vector. Ordered thresholds cut its score into
grades, P(grade > k) = sigmoid(w.x - threshold_k), which gives every document
an expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.linear import SparseRows, labelled_sample, minimise, sigmoid
from marquee.llm.words import slices, utf8, word_hashes

WIDTH = 1 << 16

# Letters become a or A, digits 0; punctuation and white space stay. Runs of one letter kind count once.
_SHAPE = bytes(65 if 65 <= c <= 90 else 97 if c >= 128 or 97 <= c <= 122 else 48 if 48 <= c <= 57 else c for c in range(256))
_RUNS = re.compile(rb"a{2,}|A{2,}|0{2,}")


def features(shapes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word shapes, words and shape pairs, square roots of their counts scaled to
    length 1. A text without words has none."""
    pairs = shapes[1:] * np.uint64(31) + shapes[:-1]
    index, count = np.unique(np.concatenate([shapes, pairs, words]) % np.uint64(WIDTH), return_counts=True)
    value = np.sqrt(count)
    return index.astype(np.int32), value / max(np.linalg.norm(value), 1e-9)


def all_features(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    shapes = word_hashes([_RUNS.sub(lambda m: m[0][:2], text.translate(_SHAPE)) for text in texts])
    return [features(*pair) for pair in zip(shapes, word_hashes([text.lower() for text in texts]))]


@dataclass
class GradeModel:
    """Grades in ascending order, shared weights and the thresholds between grades."""

    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: SparseRows) -> np.ndarray:
        """P(grade > k) for every row and threshold k."""
        return sigmoid(rows.dot(self.weights)[:, None] - self.thresholds[None, :])


def fit_grades(rows: SparseRows, grade: np.ndarray, penalty: float = 2e-6, steps: int = 150) -> GradeModel:
    """Maximum likelihood of the cumulative-link model with a ridge penalty.

    With one grade in the sample there is nothing to tell apart: no threshold,
    and every document gets that grade. Thresholds stay in order because all
    but the first are fitted as logarithms of their gaps."""
    grades, level = np.unique(grade, return_inverse=True)
    cuts = len(grades) - 1
    if cuts < 1:
        return GradeModel([float(g) for g in grades] or [0.0], np.zeros(rows.width), np.empty(0))
    n = len(grade)
    above = np.array([(level > k).mean() for k in range(cuts)])
    first = -np.log(above / (1 - above))
    start = np.concatenate([np.zeros(rows.width), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])

    def thresholds(x: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([x[rows.width:rows.width + 1], np.exp(x[rows.width + 1:])]))

    def gradient(x: np.ndarray) -> np.ndarray:
        w, cut = x[:rows.width], thresholds(x)
        tail = np.column_stack([np.ones(n), sigmoid(rows.dot(w)[:, None] - cut[None, :]), np.zeros(n)])
        at = np.arange(n)
        upper, lower = tail[at, level], tail[at, level + 1]
        chance = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = rows.transposed_dot(low - up) / n + penalty * w
        by_cut = np.array([up[level == k + 1].sum() - low[level == k].sum() for k in range(cuts)]) / n
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        return np.concatenate([by_score, by_gap[:1], by_gap[1:] * np.exp(x[rows.width + 1:])])

    x = minimise(gradient, start, steps, 0.3)
    return GradeModel([float(g) for g in grades], x[:rows.width], thresholds(x))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 12_000) -> GradeModel:
    """Fit the model on at most ``sample_rows`` documents rated in ``labels``."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = all_features(utf8(batch.column(0)))
            yield pa.record_batch({"index": pa.array([i for i, _ in rows], pa.list_(pa.int32())),
                                   "value": pa.array([v.astype(np.float32) for _, v in rows], pa.list_(pa.float32())),
                                   "label": batch.column(1).cast(pa.float64())})

    rated = labelled_sample(docs, labels, label, sample_rows)
    sample = rated.mapInArrow(featurise, "index array<int>, value array<float>, label double").toArrow()
    return fit_grades(SparseRows.from_lists(sample["index"], sample["value"], WIDTH), sample["label"].to_numpy())


def grade_batch(texts: list[bytes], model: GradeModel) -> tuple[np.ndarray, np.ndarray]:
    """Expected grade, and P(grade above the lowest), of each text."""
    tails = model.tails(SparseRows(all_features(texts), WIDTH))
    expected = model.grades[0] + tails @ np.diff(model.grades)
    return expected, tails[:, 0] if tails.shape[1] else np.ones(len(texts))


def score(docs: DataFrame, model: GradeModel, keep_from: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, ``expected_grade``, ``upper_probability``
    (the chance of a grade above the lowest) and ``keep`` (that chance is at
    least ``keep_from``). A null text is graded like an empty one; repeated
    rows each get their own."""
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            expected, upper = grade_batch(utf8(batch.column(1)), model)
            yield pa.record_batch({"doc_id": batch.column(0), "expected_grade": pa.array(expected, pa.float64()),
                                   "upper_probability": pa.array(upper, pa.float64()), "keep": pa.array(upper >= keep_from)})

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(grade, "doc_id long, expected_grade double, upper_probability double, keep boolean")


def keep_good(docs: DataFrame, model: GradeModel, keep_from: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose ``keep`` is true."""
    position = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, upper = grade_batch(utf8(batch.column(position)), model)
            yield batch.filter(pa.array(upper >= keep_from))

    return docs.mapInArrow(keep, docs.schema)
