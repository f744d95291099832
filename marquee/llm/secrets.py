"""Secrets in texts: fixed patterns, plus random-looking strings.

Two Markov models of characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples: keys drawn at random from the usual
alphabets, and identifiers composed of the texts' own words. Long strings of the
texts themselves are not learned from, since nothing says which of them are keys.
A string is reported when its log-likelihood ratio favours the random model more
than held-out identifiers do.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.scratch import stored
from marquee.llm.words import slices

ASSIGNMENT = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "random"]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

KEY_ALPHABETS = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
                 string.ascii_uppercase + string.digits, string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits,
                 "0123456789abcdef", "0123456789ABCDEF"]
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{2,12}(?![A-Za-z0-9+/_=-])")
# Words of names in programs and paths, which plain texts may lack.
NAME_WORDS = """add all api app array base block buffer build byte cache call check class client close code config content context control convert copy count
create data date default delete document error event factory field file filter find first format from function get group handler hash header http image import
index info input install item json key last length level library limit line link list load local lock log main manager map match max message method min model
module name network next node null number object offset open option order output package page parse path point pool port process python query queue read
record request reset response result root run save schema search select server service session set size sort source stack start state status stop stream
string submit sync system table target task test text thread time title type update upload url user utf validate value version view web window write xml""".split()

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of assigned secrets of 6 characters or more, access
    keys of 20 or more, and hexadecimal runs of 24 or more, by start, then kind."""
    lowered = text.lower() if text.isascii() else text.encode().lower().decode()
    found: list[Span] = []
    if any(word in lowered for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def random_key(draw: random.Random) -> str:
    return "".join(draw.choices(draw.choice(KEY_ALPHABETS), k=draw.randint(16, 64)))


def identifiers(text: str) -> list[str]:
    """Ordinary identifiers of 16 characters or more: neighbouring words from one
    place in the text, or common words of names, joined in the usual styles, some
    with a number; also dates and rulers. The same text always gives the same ones."""
    draw = random.Random(xxhash.xxh3_64_intdigest(text.encode()))
    start = draw.randrange(max(1, len(text) - 400))
    words, found = WORD.findall(text[start:start + 400]), []
    while len(words) >= 4:
        size = draw.randint(2, 4)
        parts, words = [word.lower() for word in words[:size]], words[size:]
        if draw.random() < 0.4:
            parts = draw.choices(NAME_WORDS, k=draw.randint(2, 6))
        if draw.random() < 0.3:
            parts.insert(draw.randint(1, len(parts)), str(draw.randrange(10 ** draw.randint(1, 6))))
        style, between = draw.randrange(5), draw.choice("_-/")
        if style == 0:
            found.append(between.join(parts).upper())
        elif style == 1:
            found.append("/" * (between == "/") + between.join(part.capitalize() if draw.random() < 0.4 else part for part in parts))
        elif style == 2:
            found.append("".join(parts))
        else:
            found.append("".join([parts[0] if style == 3 else parts[0].capitalize(), *(part.capitalize() for part in parts[1:])]))
        if draw.random() < 0.1:
            found.append(draw.choice(string.ascii_letters + string.digits + "+/_=-") * draw.randint(16, 64))
            found.append("-".join(f"{draw.randrange(100):02}" for _ in range(6)))
    return [value for value in found if len(value) >= 16]


def labelled_samples(docs: DataFrame, keys: int = 20_000) -> DataFrame:
    """``value`` and ``random``: ``keys`` random keys, and identifiers from every
    text and from common words, for texts that have no plain words."""

    def ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [value for text in batch.column(0).to_pylist() for value in identifiers(text or "")]
            yield pa.record_batch({"value": pa.array(values, pa.string()), "random": pa.array([False] * len(values), pa.bool_())})

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = [random.Random(seed) for seed in batch.column(0).to_pylist()]
            rows = [(random_key(draw), True) for draw in draws]
            rows += [(value, False) for draw in draws for value in identifiers(" ".join(draw.choices(NAME_WORDS, k=8)))]
            yield pa.record_batch({"value": pa.array([row[0] for row in rows], pa.string()), "random": pa.array([row[1] for row in rows], pa.bool_())})

    schema = "value string, random boolean"
    return docs.select("text").mapInArrow(ordinary, schema).unionByName(docs.sparkSession.range(0, keys, 1, 2).mapInArrow(drawn, schema))


class CharacterModels:
    """Log-likelihood ratio of every character pair: random against ordinary.

    Unseen pairs are smoothed: equal chances for random strings, and for
    identifiers too until samples say otherwise. Strings whose mean ratio is at
    least ``least_ratio`` count as random."""

    least_ratio = 0.5  # without held-out samples

    def __init__(self, pairs: dict[tuple[bool, int], int], smoothing: float = 1.0):
        counts = np.full((2, 128, 128), smoothing)
        for (random, pair), count in pairs.items():
            counts[int(random), pair >> 7, pair & 127] += count
        logs = np.log(counts / counts.sum(axis=2, keepdims=True))
        self.ratio = logs[1] - logs[0]

    def score(self, value: str) -> float:
        """Mean log-likelihood ratio per character pair of an ASCII string."""
        codes = np.frombuffer(value.encode(), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def held_out(value: str) -> bool:
    return xxhash.xxh3_64_intdigest(value.encode()) % 4 == 0


def train(samples: DataFrame) -> CharacterModels:
    """Count the character pairs of three quarters of the ``samples`` (``value``,
    ``random``), first inside each task; the totals have at most 2 x 128 x 128 rows.
    The other quarter sets the least ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << 14, np.int64)
        for batch in batches:
            values = {False: [], True: []}
            for value, random in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if value and not held_out(value):
                    values[bool(random)].append(value)
            for random, some in values.items():
                codes = np.frombuffer("\0".join(some).encode("ascii", "ignore"), np.uint8).astype(np.int64)
                inside = (codes[:-1] > 0) & (codes[1:] > 0)
                counts[int(random) << 14:][:1 << 14] += np.bincount(((codes[:-1] << 7) + codes[1:])[inside], minlength=1 << 14)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"pair": pa.array(seen), "n": pa.array(counts[seen])})

    samples = stored(samples.select("value", "random"), "samples")
    pairs = samples.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    models = CharacterModels({(bool(row.pair >> 14), row.pair & 0x3FFF): row.n for row in pairs.collect()})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(bool(random), round(100 * models.score(value))) for value, random in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    if value and value.isascii() and held_out(value)]
            yield pa.record_batch({"random": pa.array([row[0] for row in rows], pa.bool_()), "percent": pa.array([row[1] for row in rows], pa.int64())})

    scores = samples.mapInArrow(judge, "random boolean, percent long").groupBy("random", "percent").count().collect()
    models.least_ratio = least_ratio([(row.percent / 100, row["count"]) for row in scores if not row.random],
                                     [(row.percent / 100, row["count"]) for row in scores if row.random])
    return models


def least_ratio(ordinary: list[tuple[float, int]], keys: list[tuple[float, int]]) -> float:
    """The ratio that one held-out identifier in 1,000 exceeds or, where that leaves
    room below all but one key in 200, the middle between the two. Both lists hold
    (ratio, number of strings)."""
    if not ordinary or not keys:
        return CharacterModels.least_ratio

    def quantile(scores: list[tuple[float, int]], share: float) -> float:
        ratios, counts = np.array(sorted(scores)).T
        return float(ratios[np.searchsorted(np.cumsum(counts), share * counts.sum())])

    high, low = quantile(ordinary, 0.999), quantile(keys, 0.005)
    return max(high, (high + low) / 2)


def all_spans(text: str, base: list[Span], models: CharacterModels) -> list[Span]:
    """The pattern spans and, outside them, the long strings that look random.
    Numbers are no keys."""
    added, ahead, reach = [], 0, 0
    for match in CANDIDATE.finditer(text):
        while ahead < len(base) and base[ahead][0] < match.end():
            reach = max(reach, base[ahead][1])
            ahead += 1
        if reach <= match.start() and not match[0].isdigit() and models.score(match[0]) >= models.least_ratio:
            added.append((*match.span(), "random"))
    return in_order(base + added)


def find_secrets(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """One row per document: ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (of the pattern spans as ``kind:start:end``, comma-joined) and ``spans`` (all
    spans, joined alike). Positions are code points; a null text is empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            base = [pattern_spans(text) for text in texts]
            columns = {"doc_id": batch.column(0)}
            for kind in KINDS[:3]:
                columns[f"n_{kind}"] = pa.array([sum(s[2] == kind for s in spans) for spans in base], pa.int64())
            columns["base_sha256"] = pa.array([hashlib.sha256(joined(spans).encode()).hexdigest() for spans in base], pa.string())
            columns["spans"] = pa.array([joined(all_spans(t, b, models)) for t, b in zip(texts, base)], pa.string())
            yield pa.record_batch(columns)

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(docs: DataFrame, models: CharacterModels, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; overlapping spans become
    one. All rows and columns stay; ``n_chars``, where there is one, follows."""
    text_at, fields = docs.columns.index("text"), docs.schema

    def clean(text: str | None) -> str | None:
        spans = all_spans(text or "", pattern_spans(text or ""), models)
        if not spans:
            return text
        parts, done = [], 0
        for start, end, _ in spans:
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [clean(text) for text in batch.column(text_at).to_pylist()]
            yield batch.set_column(text_at, "text", pa.array(texts, batch.column(text_at).type))

    cleaned = docs.mapInArrow(replace, fields)
    return cleaned.withColumn("n_chars", F.length("text").cast(fields["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
