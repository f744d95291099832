"""Personal data in texts: fixed patterns, and what stands where they usually stand.

Mail and network addresses, card and phone numbers are found by their form. They
are the seeds that induce lexical patterns: the two words before an identifier. A
pattern is trusted as far as what follows it, anywhere in the corpus, is known to
be personal data; a string with digits is known as far as the patterns before it
are trusted. Some rounds over this graph of patterns and strings let seeds vouch for
patterns, these for unseen identifiers, and those for further patterns. Strings
behind a trusted pattern are reported as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.scratch import stored
from marquee.llm.words import hash_bitmap, in_bitmap, portions, run_hashes, utf8, word_hashes

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A word with a digit, and the groups of digits that go on with it.
WITH_DIGIT = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+(?:\x20\(?[0-9][0-9().-]*+(?![^\x20\x09-\x0D]))*+")
AROUND = ".,;:!?()[]{}<>\"'"

Span = tuple[int, int]


def mails(text: str) -> list[Span]:
    """Mail addresses, found from their @ so that long words cost no more than short ones."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        domain = MAIL_DOMAIN.match(text, at)
        start = at
        while domain and start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            found.append((start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    return found


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_card(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(value: str) -> bool:
    return 9 <= sum(c in "0123456789" for c in value) <= 15


def seeds(text: str) -> list[list[Span]]:
    """Spans of each kind in ``KINDS``, in order."""
    if not any(c in text for c in "0123456789@"):
        return [[], [], [], []]
    return [mails(text),
            [m.span() for m in ADDRESS.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups())],
            [m.span() for m in CARD.finditer(text) if is_card(m[0])],
            [m.span() for m in PHONE.finditer(text) if is_phone(m[0])]]


def candidates(text: str, known: list[Span]) -> list[Span]:
    """Strings of five characters and three digits or more that touch no known span."""
    found, ahead = [], 0
    known = sorted(known)
    reach = np.maximum.accumulate([end for _, end in known]).tolist() if known else []
    for match in WITH_DIGIT.finditer(text):
        value = match[0]
        start = match.start() + len(value) - len(value.lstrip(AROUND))
        value = value.strip(AROUND)
        if len(value) < 5 or sum(c in "0123456789" for c in value) < 3:
            continue
        while ahead < len(known) and known[ahead][0] < start + len(value):
            ahead += 1
        if not ahead or reach[ahead - 1] <= start:
            found.append((start, start + len(value)))
    return found


def words_before(text: str, start: int) -> bytes:
    """The last two words before a position, A-Z lower-cased; '' if there are fewer."""
    size = 100
    while True:
        before = text[max(0, start - size):start].encode().lower().split()
        if len(before) > 2 or size >= start:
            return b" ".join(before[-2:]) if len(before) > 1 else b""
        size *= 8


def joined(kind: str, spans: list[Span]) -> list[str]:
    return [f"{kind}:{start}:{end}" for start, end in spans]


def described(docs: DataFrame) -> DataFrame:
    """Per row a ``row`` number, ``doc_id``, counts and digest of the seeds, their ``base``
    spans, and ``marks``: every seed and candidate with its string and pattern, as hashes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2):
            found = {name: [] for name in (*KINDS, "base")}
            owner, starts, ends, values, seeded, before = [], [], [], [], [], []
            for k, text in enumerate(batch.column(2).to_pylist()):
                text = text or ""
                spans = seeds(text)
                for kind, some in zip(KINDS, spans):
                    found[kind].append(len(some))
                found["base"].append(",".join(entry for kind, some in zip(KINDS, spans) for entry in joined(kind, some)))
                known = [span for some in spans for span in some]
                for position, (start, end) in enumerate(known + candidates(text, known)):
                    pattern = words_before(text, start)
                    if pattern:
                        owner.append(k)
                        starts.append(start)
                        ends.append(end)
                        values.append(xxhash.xxh3_64_intdigest(text[start:end].lower().encode()))
                        seeded.append(position < len(known))
                        before.append(pattern)
            patterns = np.array([run_hashes(words, 2)[0] for words in word_hashes(before)], np.uint64)
            marks = pa.StructArray.from_arrays(
                [pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(np.array(values, np.uint64).view(np.int64)),
                 pa.array(patterns.view(np.int64)), pa.array(seeded, pa.bool_())], ["start", "end", "value", "pattern", "seed"])
            edges = pa.array(np.searchsorted(np.array(owner, np.int64), np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch({
                "row": batch.column(0), "doc_id": batch.column(1), **{f"n_{kind}": pa.array(found[kind], pa.int64()) for kind in KINDS},
                "base_sha256": pa.array([hashlib.sha256(spans.encode()).hexdigest() for spans in found["base"]], pa.string()),
                "base": pa.array(found["base"], pa.string()), "marks": pa.ListArray.from_arrays(edges, marks)})

    chosen = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return stored(chosen.mapInArrow(scan, f"row long, doc_id long, {counts}, base_sha256 string, base string, "
                                          "marks array<struct<start: long, end: long, value: long, pattern: long, seed: boolean>>"), "described")


def occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern`` and ``total``: how often its two words stand in the texts, whatever follows."""
    wanted = docs.sparkSession.sparkContext.broadcast(hash_bitmap(patterns, "pattern"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(wanted.value, np.uint64)
        for batch in portions(batches, 0):
            pairs = [run_hashes(words, 2) for words in word_hashes([text.lower() for text in utf8(batch.column(0))])]
            found = np.concatenate([np.empty(0, np.uint64), *pairs])
            pattern, total = np.unique(found[in_bitmap(bitmap, found)], return_counts=True)
            yield pa.record_batch({"pattern": pa.array(pattern.view(np.int64)), "total": pa.array(total.astype(np.int64))})

    return docs.select("text").mapInArrow(count, "pattern long, total long").groupBy("pattern").agg(F.sum("total").alias("total"))


def trusted_patterns(docs: DataFrame, marks: DataFrame, rounds: int, least_strings: int) -> DataFrame:
    """``pattern`` and ``trust`` (0 to 1) of every pattern that stands before ``least_strings`` different strings or more."""
    links = marks.groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("seed").alias("seed"))
    varied = stored(links.groupBy("pattern").agg(F.count("*").alias("strings"), F.sum("n").alias("followed")).where(F.col("strings") >= least_strings), "patterns")
    total = F.greatest("followed", F.coalesce("total", F.lit(0))).alias("total")  # an identifier may be glued to its pattern
    totals = varied.join(occurrences(docs, varied), "pattern", "left").select("pattern", total)
    graph = stored(links.join(totals, "pattern"), "graph")
    known = graph.groupBy("value").agg(F.max("seed").cast("double").alias("known"))
    for _ in range(rounds):
        trust = stored(graph.join(known, "value").groupBy("pattern").agg((F.sum(F.col("n") * F.col("known")) / F.first("total")).alias("trust")), "trust")
        known = (graph.join(trust, "pattern").groupBy("value")
                 .agg(F.when(F.max("seed"), 1.0).otherwise(F.sum(F.col("n") * F.col("trust")) / F.sum("n")).alias("known")))
    return trust


def personal_data(docs: DataFrame, rounds: int = 3, least_trust: float = 0.5, least_strings: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the number of mail addresses, IP addresses,
    card and phone numbers (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256``
    (a digest of their spans) and ``spans``: ``kind:start:end``, comma-joined, by kind, then
    start, those found by context last. Positions are code points; a null text is empty.

    A pattern counts if it stands before ``least_strings`` different strings or more and
    at least ``least_trust`` of what follows it is personal data. Repeated rows each count."""
    found = described(docs)
    marks = found.select("row", F.inline("marks"))
    trusted = trusted_patterns(docs, marks, rounds, least_strings).where(F.col("trust") >= least_trust)
    added = (marks.where("not seed").join(trusted, "pattern").groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("new")))
    written = F.transform("new", lambda span: F.concat_ws(":", F.lit("context"), span["start"], span["end"]))
    base = F.when(F.col("base") != "", F.col("base"))
    return found.drop("marks").join(added, "row", "left").select(
        "doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", F.concat_ws(",", base, F.array_join(written, ",")).alias("spans"))
