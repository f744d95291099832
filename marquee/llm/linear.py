"""Linear models over hashed text features, fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SparseRows:
    """Rows of (index, value) pairs, stored one after another."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], width: int):
        self.width = width
        self.sizes = np.array([len(index) for index, _ in rows], np.int64)
        self.row = np.repeat(np.arange(len(rows)), self.sizes)
        self.index = np.concatenate([i for i, _ in rows] or [np.empty(0, np.int64)]).astype(np.int64)
        self.value = np.concatenate([v for _, v in rows] or [np.empty(0)]).astype(np.float64)

    @classmethod
    def from_lists(cls, index: pa.ChunkedArray, value: pa.ChunkedArray, width: int) -> SparseRows:
        """The same from two columns of lists, without a Python object per number."""
        rows = cls([], width)
        rows.sizes = pc.list_value_length(index).to_numpy().astype(np.int64)
        rows.row = np.repeat(np.arange(len(index)), rows.sizes)
        rows.index = pc.list_flatten(index).to_numpy().astype(np.int64)
        rows.value = pc.list_flatten(value).to_numpy().astype(np.float64)
        return rows

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.index], minlength=len(self.sizes))

    def transposed_dot(self, per_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.index, self.value * per_row[self.row], minlength=self.width)


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam on the whole sample, its step length falling linearly to zero."""
    x, mean, square = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        scaled = (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        x = x - rate * (1 - (step - 1) / steps) * scaled
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash
    of their ids: the same ones on every run, from everywhere in the table.
    Rows without an id or a label are left out; of several labels of one
    document the largest counts."""
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        chosen = chosen.where(usable)
    chosen = (chosen.groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most `rows` narrow rows, so the broadcast has a bound of its own.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
