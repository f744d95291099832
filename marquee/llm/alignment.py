"""Alignment of the tokens of two tokenizers over one corpus.

Both tokenizers cut the same bytes. Where two of their tokens end at the same
byte, the text can be cut for both. These shared cuts are found by divide and
conquer: near the middle of an interval a common end is located by bisection,
then both halves are searched. An interval without one is a leaf: its tokens
form one group, and each token of one side is linked with each of the other.

Counting in how many documents two token ids are linked tells which id of the
second vocabulary stands for an id of the first, for example to carry embeddings
over to a new vocabulary.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.scratch import stored
from marquee.llm.tokens import UNSURE
from marquee.llm.words import portions

SHORT = 64  # intervals of so many ends are searched whole
KNOWN_PAIRS = 1 << 20  # so many of the most frequent id pairs are looked up in memory, the others are joined
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD_WITH_SPACE = re.compile(r" +[^ ]*")
LONG_SPACE = regex.compile(r"(?<!\s)\s{1000}")


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones
    stand for themselves, the others for 256 and up in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(rest)}


class BytePairs:
    """A byte-level BPE tokenizer file (``.json``). ``pieces`` has each id's bytes."""

    def __init__(self, path: str):
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.encode_special_tokens = True  # their strings in a text are plain text
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        alphabet = byte_alphabet()
        special = {token.content for token in self.library.get_added_tokens_decoder().values()}
        ranks = {bytes(alphabet[c] for c in token): number for token, number in model["vocab"].items() if token not in special}
        self.pieces = [b""] * self.library.get_vocab_size()
        for piece, number in ranks.items():
            self.pieces[number] = piece
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a space and the text, as the tokenizer file gives them. Characters
        whose class depends on the Unicode version, and long runs of white space, which
        the faster library can't take, go to the file's own."""
        if UNSURE.search(text) or LONG_SPACE.search(text):
            return np.array(self.library.encode(" " + text, add_special_tokens=False).ids)
        return np.array(self.fast.encode_ordinary(" " + text))


class SentencePieces:
    """A sentencepiece model, which puts a space before a text.

    No piece goes on after a word's end, so texts are encoded word by word, and the
    ids of ``limit`` words are kept for the next time. ``pieces`` has each id's bytes."""

    limit = 1 << 18

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.library.id_to_piece(k) for k in range(self.library.get_piece_size())]
        self.pieces = [bytes([int(name[3:5], 16)]) if self.library.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{path} has pieces of several words")
        self.space = self.library.piece_to_id("▁")
        self.words: dict[str, list[int] | None] = {}

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a space and the text; None if the model changes any of its bytes."""
        words = WORD_WITH_SPACE.findall(" " + text)
        if len(self.words) > self.limit:
            self.words.clear()
        self.words[" "] = [self.space]  # a last space, which the library does not add to an empty text
        new = list(set(words).difference(self.words))
        for word, ids in zip(new, self.library.encode([word[1:] for word in new], num_threads=1)):
            self.words[word] = ids if b"".join(map(self.pieces.__getitem__, ids)) == word.encode() else None
        found = list(map(self.words.__getitem__, words))
        return None if None in found else np.array(list(chain.from_iterable(found)))


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> BytePairs | SentencePieces:
    return BytePairs(path) if path.endswith(".json") else SentencePieces(path)


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Which of the ascending ``ends_a`` are among the ascending ``ends_b``.

    All intervals of a level are searched at once. In each, ends are bisected from
    its middle outwards until one is common; what was looked at is not looked at again.
    Short intervals are not divided further: all their ends are looked up in one step."""
    common = np.zeros(len(ends_a), bool)
    low, high = np.array([0]), np.array([len(ends_a)])
    while len(low):
        size = high - low
        short = size <= SHORT
        n = size[short]
        look = np.repeat(low[short] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        at = np.minimum(np.searchsorted(ends_b, ends_a[look]), len(ends_b) - 1)
        common[look] = ends_b[at] == ends_a[look]
        low, high = low[~short], high[~short]
        if not len(low):
            break
        middle = (low + high) // 2
        before, after = middle.copy(), middle.copy()  # [before, after) has been looked at
        left, right = [], []
        open_ones = np.arange(len(low))
        upwards = True
        while len(open_ones):
            room = after[open_ones] < high[open_ones] if upwards else before[open_ones] > low[open_ones]
            here = open_ones[room]
            look = after[here] if upwards else before[here] - 1
            (after if upwards else before)[here] += 1 if upwards else -1
            at = np.minimum(np.searchsorted(ends_b, ends_a[look]), len(ends_b) - 1)
            hit = ends_b[at] == ends_a[look]
            common[look[hit]] = True
            split = here[hit]
            left.append(np.stack([low[split], before[split]]))
            right.append(np.stack([after[split], high[split]]))
            done = np.zeros(len(low), bool)
            done[split] = True
            open_ones = open_ones[~done[open_ones] & ((after[open_ones] < high[open_ones]) | (before[open_ones] > low[open_ones]))]
            upwards = not upwards
        low, high = np.concatenate([*left, *right], axis=1)
        low, high = low[low < high], high[low < high]
    return common


def written(limit: int) -> dict[str, np.ndarray]:
    """Decimal ids below ``limit`` followed by each separator, padded with zero bytes."""
    return {mark: np.array([f"{number}{mark}".encode() for number in range(limit)]) for mark in ",|;"}


def groups(a: np.ndarray, b: np.ndarray, part_a: np.ndarray, part_b: np.ndarray, marks: dict[str, np.ndarray]) -> np.ndarray:
    """The ids with separators in the order of ``a1,a2|b1;a3|b2,b3``, one entry per id."""
    last_a, last_b = np.append(part_a[1:] != part_a[:-1], True), np.append(part_b[1:] != part_b[:-1], True)
    text = np.concatenate([np.where(last_a, marks["|"][a], marks[","][a]), np.where(last_b, marks[";"][b], marks[","][b])])
    return text[np.argsort(np.concatenate([2 * part_a, 2 * part_b + 1]), kind="stable")]


def pairs_within(a: np.ndarray, b: np.ndarray, part_a: np.ndarray, part_b: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, index into ``a`` and index into ``b`` of every link."""
    n_b = np.bincount(part_b, minlength=n_parts)
    first_b = np.cumsum(n_b) - n_b
    times = n_b[part_a]
    of_a = np.repeat(np.arange(len(a)), times)
    of_b = np.arange(len(of_a)) - np.repeat(np.cumsum(times) - times, times) + first_b[part_a[of_a]]
    return part_a[of_a], of_a, of_b


def aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per row a ``row`` number, ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256``, and its distinct linked id pairs: ``pairs`` (id of the first
    tokenizer times the size of the second vocabulary, plus the other id) and ``times``."""
    size_a, size_b = len(tokenizer(path_a).pieces), len(tokenizer(path_b).pieces)
    pair_type = np.int32 if size_a * size_b < 1 << 31 else np.int64

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = tokenizer(path_a), tokenizer(path_b)
        marks = written(max(size_a, size_b))
        length_a, length_b = (np.array([len(piece) for piece in t.pieces]) for t in (first, second))
        nothing = np.empty(0, np.int64)
        for batch in portions(batches, 2):
            ids_a, ids_b = [], []
            for text in batch.column(2).to_pylist():
                a, b = (first.encode(text), second.encode(text)) if text else (None, None)
                whole = a is not None and b is not None and length_a[a].sum() == len(text.encode()) + 1
                ids_a.append(a if whole else nothing)
                ids_b.append(b if whole else nothing)
            n_a, n_b = np.array([len(a) for a in ids_a]), np.array([len(b) for b in ids_b])
            a, b = np.concatenate([nothing, *ids_a]), np.concatenate([nothing, *ids_b])
            n_groups = np.zeros(len(n_a), np.int64)
            n_links, digests = n_groups.copy(), [""] * len(n_a)
            owner, pair, times = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
            if len(a):
                ends_a, ends_b = np.cumsum(length_a[a]), np.cumsum(length_b[b])
                cuts = shared_cuts(ends_a, ends_b)
                part_a = np.cumsum(cuts) - cuts
                part_b = np.searchsorted(ends_a[cuts], ends_b)
                doc_a = np.repeat(np.arange(len(n_a)), n_a)
                n_groups = np.bincount(doc_a[cuts], minlength=len(n_a))
                text = groups(a, b, part_a, part_b, marks)
                ends = np.cumsum(n_a + n_b)
                digests = [hashlib.sha256(text[end - n:end].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if n else ""
                           for n, end in zip((n_a + n_b).tolist(), ends.tolist())]
                _, of_a, of_b = pairs_within(a, b, part_a, part_b, int(cuts.sum()))
                n_links = np.bincount(doc_a[of_a], minlength=len(n_a))
                found, times = np.unique(doc_a[of_a] * (size_a * size_b) + a[of_a] * size_b + b[of_b], return_counts=True)
                owner, pair = np.divmod(found, size_a * size_b)
            edges = pa.array(np.searchsorted(owner, np.arange(len(n_a) + 1)), pa.int32())
            yield pa.record_batch({
                "row": batch.column(0), "doc_id": batch.column(1), "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
                "n_links": pa.array(n_links), "groups_sha256": pa.array(digests, pa.string()),
                "pairs": pa.ListArray.from_arrays(edges, pa.array(pair.astype(pair_type))),
                "times": pa.ListArray.from_arrays(edges, pa.array(times.astype(np.int32)))})

    chosen = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    number = "int" if pair_type is np.int32 else "long"
    return stored(chosen.mapInArrow(align, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                           f"pairs array<{number}>, times array<int>"), "aligned")


def pair_counts(linked: DataFrame, size_b: int) -> DataFrame:
    """``pair``, its two ids ``a`` and ``b``, and ``docs``: how many rows hold the pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def summed() -> pa.RecordBatch:
            pair, docs = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch({"pair": pa.array(pair.astype(np.int64)), "docs": pa.array(docs.astype(np.int64))})

        for batch in batches:
            waiting.append(batch.column(0).flatten().to_numpy())
            held += len(waiting[-1])
            if held > 1 << 23:
                yield summed()
                waiting, held = [], 0
        if held:
            yield summed()

    counted = linked.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    return stored(counted.selectExpr("pair", f"pair div {size_b} as a", f"pair % {size_b} as b", "docs"), "pairs")


def frequent(counts: DataFrame, most: int) -> pa.Table:
    """The pairs found in the most documents, ``most`` of them or fewer."""
    level = F.floor(8 * F.log2("docs")).alias("level")
    least, total = None, 0
    for row in sorted(counts.groupBy(level).agg(F.count("*").alias("n"), F.min("docs").alias("docs")).collect(), reverse=True):
        total += row.n
        if total > most:
            break
        least = row.docs
    return counts.where(F.col("docs") >= F.lit(least)).select("pair", "docs").toArrow().sort_by("pair")


def align(docs: DataFrame, path_a: str, path_b: str, known_pairs: int = KNOWN_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE tokenizer (``.json``) with a sentencepiece model.

    The first result has one row per row of ``docs``: ``doc_id``, tokens of both
    (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links whose pair no other
    pair of the same first id exceeds in documents), ``count_sum`` (documents of the
    pair, over all links) and ``groups_sha256``. The second has ``a``, ``b`` and ``docs``
    of every linked pair.

    Texts that are null, empty, or that a tokenizer does not give back byte for byte
    have no tokens: zeros and an empty digest. Repeated rows each count as a document."""
    size_b = len(tokenizer(path_b).pieces)
    linked = aligned(docs, path_a, path_b)
    counts = pair_counts(linked, size_b)
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    by_id = most.toArrow()  # at most one row per id of the first vocabulary
    highest = np.zeros(len(tokenizer(path_a).pieces), np.int64)
    highest[by_id["a"].to_numpy()] = by_id["most"].to_numpy()
    table = frequent(counts, known_pairs)
    known = docs.sparkSession.sparkContext.broadcast((table["pair"].to_numpy(), table["docs"].to_numpy(), highest))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs_known, docs_known, highest = known.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                pair, times = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (1, 2))
                of = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
                at = np.searchsorted(pairs_known, pair)
                found = np.zeros(len(pair), bool)
                inside = at < len(pairs_known)
                found[inside] = pairs_known[at[inside]] == pair[inside]
                n, count = times[found], docs_known[at[found]]
                best = n * (count == highest[pair[found] // size_b])
                sums = [np.bincount(of[found], weights, batch.num_rows).astype(np.int64) for weights in (best, n * count)]
                rest = np.flatnonzero(~found)
                row = batch.column(0)
                yield pa.record_batch({
                    "row": pa.concat_arrays([row, row.take(pa.array(of[rest]))]),
                    "n_best": pa.array(np.append(sums[0], np.zeros(len(rest), np.int64))), "count_sum": pa.array(np.append(sums[1], np.zeros(len(rest), np.int64))),
                    "pair": pa.concat_arrays([pa.nulls(batch.num_rows, pa.int64()), pa.array(pair[rest])]),
                    "times": pa.concat_arrays([pa.nulls(batch.num_rows, pa.int64()), pa.array(times[rest])])})

    sums = stored(linked.select("row", "pairs", "times").mapInArrow(look_up, "row long, n_best long, count_sum long, pair long, times long"), "sums")
    rare = (sums.where("pair is not null").select("row", "pair", "times").join(counts.join(most, "a"), "pair")
            .select("row", F.when(F.col("docs") == F.col("most"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum")))
    total = (sums.where("pair is null").select("row", "n_best", "count_sum").union(rare)
             .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    result = linked.join(total, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return result, counts.select("a", "b", "docs")
