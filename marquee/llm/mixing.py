"""Mixing a corpus to target weights when domains are known only softly.

A softmax classifier, fitted on a bounded labelled sample, gives every document a
posterior over domains. Document rates (how often a document is to be seen) then
solve a least-squares problem: the expected tokens of each domain, summed over
all documents with their rates, are to match the targets, and rates stay
nonnegative. Projected gradient steps from rate 1 solve it, scaled by the domains'
shares of the tokens, so that a rare domain moves as fast as a common one. Each
step sums over all documents in Spark; only one number per domain reaches the
driver, and a document's rate follows from its posterior and these numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.linear import SparseRows, minimise
from marquee.llm.scratch import stored
from marquee.llm.words import distinct, plain, slices, utf8, word_hashes

WIDTH = 1 << 15
TOLERANCE = 0.005  # of a domain's target share


@dataclass
class DomainModel:
    """Domain names and, per domain, a weight for each hashed word and a bias."""

    domains: list[str]
    weights: np.ndarray

    def posterior(self, words: np.ndarray) -> np.ndarray:
        index = distinct(words % np.uint64(WIDTH)).astype(np.int64)
        score = self.weights[:, index].sum(axis=1) / np.sqrt(max(len(index), 1)) + self.weights[:, WIDTH]
        chance = np.exp(score - score.max())
        return chance / chance.sum()


def hashed(texts: pa.Array) -> list[np.ndarray]:
    return word_hashes([plain(text) for text in utf8(texts)])


def equal_part(sizes: list[int], rows: int, least: int = 20) -> int:
    """How many rows to take of each group, or all it has, to get ``rows`` together;
    ``least`` or more, however many groups there are."""
    left = rows
    for done, size in enumerate(sorted(sizes)):
        if size > (part := left // (len(sizes) - done)):
            return max(part, least)
        left -= size
    return max([least, *sizes])


def train(docs: DataFrame, domain: str = "lang", sample_rows: int = 4_000) -> DomainModel:
    """Fit on about ``sample_rows`` rows whose ``domain`` column is not null: all rows
    of rare domains and equally many of the others, chosen by a hash of their ids.
    Every domain of the table is known to the model, with its share of the rows."""
    labelled = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id()).alias("place"), "text",
                           F.col(domain).cast("string").alias("domain")).where("domain is not null")
    sizes = {row.domain: row["count"] for row in labelled.groupBy("domain").count().collect()}
    part = equal_part(list(sizes.values()), sample_rows)
    # Hashes are spread evenly: this share of their range holds close to the wanted number of rows.
    limits = [(name, min((1 << 63) - 1, int(-(1 << 63) + min(1.0, part / size) * ((1 << 64) - 1)))) for name, size in sizes.items()]
    rows = (labelled.join(F.broadcast(docs.sparkSession.createDataFrame(limits, "domain string, upto long")), "domain")
            .where(F.xxhash64("place") <= F.col("upto")).select("text", "domain"))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            index = [distinct(w % np.uint64(WIDTH)).astype(np.int32) for w in hashed(batch.column(0))]
            yield pa.record_batch({"index": pa.array(index, pa.list_(pa.int32())), "domain": batch.column(1)})

    table = rows.mapInArrow(featurise, "index array<int>, domain string").toArrow()
    domains = sorted(sizes) or ["unknown"]
    index = [np.array(i, np.int64) for i in table["index"].to_pylist()]
    truth = np.array([[name == d for d in domains] for name in table["domain"].to_pylist()], float).reshape(-1, len(domains))
    data = SparseRows([(np.append(i, WIDTH), np.append(np.full(len(i), 1 / np.sqrt(max(len(i), 1))), 1.0)) for i in index], WIDTH + 1)

    # All domains weigh the same in the fit, however many rows they have; their shares are put into the biases after it.
    weight = (truth / np.maximum(truth.sum(axis=0), 1)).sum(axis=1, keepdims=True) / len(domains)

    def gradient(x: np.ndarray) -> np.ndarray:
        weights = x.reshape(len(domains), -1)
        scores = np.column_stack([data.dot(w) for w in weights])
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - truth) * weight
        return np.concatenate([data.transposed_dot(error[:, k]) for k in range(len(domains))]) + 1e-6 * x

    start = np.zeros(len(domains) * (WIDTH + 1))
    weights = (minimise(gradient, start, 60, 0.3) if len(truth) and len(domains) > 1 else start).reshape(len(domains), -1)
    weights[:, WIDTH] += np.log([sizes.get(name, 1) for name in domains])
    return DomainModel(domains, weights)


def rates(posteriors: np.ndarray, moves: list[np.ndarray]) -> np.ndarray:
    """Replay the projected gradient steps for documents with these posteriors.
    ``moves`` holds, per step, how far a document of each domain moves."""
    rate = np.ones(len(posteriors))
    for move in moves:
        rate = np.maximum(0, rate - posteriors @ move)
    return rate


def memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``tokens`` (words) and ``posterior`` over the model's domains, per row."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hashed(batch.column(1))
            yield pa.record_batch({"doc_id": batch.column(0), "tokens": pa.array([len(w) for w in words], pa.int64()),
                                   "posterior": pa.array([model.posterior(w) for w in words], pa.list_(pa.float64()))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, "doc_id long, tokens long, posterior array<double>")


def fit_rates(members: DataFrame, targets: np.ndarray, most_steps: int = 100) -> list[np.ndarray]:
    """The moves of projected gradient steps towards ``targets``, the wanted share
    of all tokens per domain. They end when every domain is within ``TOLERANCE`` of
    its target, or no longer comes closer because the posteriors do not allow it.
    Without any token there are no steps."""
    size = len(targets)

    def summed(moves: list[np.ndarray], overlaps: bool) -> np.ndarray:
        """Expected tokens per domain at the rates after ``moves``; with ``overlaps``,
        also how many tokens each pair of domains shares at rate 1."""

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((size + 1 if overlaps else 1, size))
            for batch in batches:
                posterior = batch.column(1).flatten().to_numpy().reshape(-1, size)
                tokens = batch.column(0).to_numpy()
                sums[0] += (tokens * rates(posterior, moves)) @ posterior
                if overlaps:
                    sums[1:] += (posterior * tokens[:, None]).T @ posterior
            yield pa.record_batch({"cell": pa.array(range(sums.size), pa.int32()), "tokens": pa.array(sums.ravel())})

        partial = members.select("tokens", "posterior").mapInArrow(expected, "cell int, tokens double")
        found = {row.cell: row.tokens for row in partial.groupBy("cell").agg(F.sum("tokens").alias("tokens")).collect()}
        return np.array([found.get(k, 0.0) for k in range((size + 1 if overlaps else 1) * size)]).reshape(-1, size)

    start = summed([], True)
    total = start[0].sum()
    if not total:
        return []
    scale = np.linalg.pinv(start[1:] / total, rcond=1e-9, hermitian=True)
    residual, moves, left = start[0] / total - targets, [], np.inf
    while len(moves) < most_steps and (np.abs(residual) > TOLERANCE * np.maximum(targets, 0.001)).any():
        before, left = left, float(residual @ scale @ residual)
        if left > 0.999 * before:
            break
        moves = [*moves, scale @ residual]
        residual = summed(moves, False)[0] / total - targets
    return moves


def equal_shares(model: DomainModel) -> np.ndarray:
    return np.full(len(model.domains), 1 / len(model.domains))


def copies(doc_id: int | None, rate: float) -> int:
    """The rate rounded up or down by a hash of the id, so that sums are kept on average."""
    return int(rate + xxhash.xxh3_64_intdigest(str(doc_id)) / 2 ** 64)


def mixing_rates(docs: DataFrame, model: DomainModel, targets: np.ndarray | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``tokens``, the likeliest ``domain``,
    its ``posterior``, ``rate`` and ``copies`` (how often to take the document)."""
    members = stored(memberships(docs, model), "memberships")
    moves = fit_rates(members, equal_shares(model) if targets is None else targets)

    def rate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posterior = batch.column(2).flatten().to_numpy().reshape(-1, len(model.domains))
            rate, best = rates(posterior, moves), posterior.argmax(axis=1)
            yield pa.record_batch({
                "doc_id": batch.column(0), "tokens": batch.column(1), "domain": pa.array([model.domains[k] for k in best], pa.string()),
                "posterior": pa.array(posterior.max(axis=1) if len(posterior) else []).cast(pa.float64()), "rate": pa.array(rate),
                "copies": pa.array([copies(i, r) for i, r in zip(batch.column(0).to_pylist(), rate)], pa.int32())})

    return members.mapInArrow(rate_rows, "doc_id long, tokens long, domain string, posterior double, rate double, copies int")


def mix(docs: DataFrame, model: DomainModel, targets: np.ndarray | None = None) -> DataFrame:
    """``docs`` with ``mix_rate`` and ``mix_copies``, without the rows to be taken 0 times.
    Columns that have these names already are replaced. A null text is an empty one."""
    docs = docs.drop("mix_rate", "mix_copies")
    members = stored(memberships(docs, model).select("tokens", "posterior"), "memberships")
    moves = fit_rates(members, equal_shares(model) if targets is None else targets)
    text_at, id_at = docs.columns.index("text"), docs.columns.index("doc_id")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            posterior = np.array([model.posterior(w) for w in hashed(batch.column(text_at))])
            rate = rates(posterior.reshape(-1, len(model.domains)), moves)
            times = np.array([copies(i, r) for i, r in zip(batch.column(id_at).to_pylist(), rate)], np.int32)
            chosen = batch.append_column("mix_rate", pa.array(rate)).append_column("mix_copies", pa.array(times))
            yield chosen.filter(pa.array(times > 0))

    schema = T.StructType([*docs.schema.fields, T.StructField("mix_rate", T.DoubleType()), T.StructField("mix_copies", T.IntegerType())])
    return docs.mapInArrow(choose, schema)
