"""Removal of passages that repeat anywhere in a corpus, to the word.

1. A text that stands whole under a smaller id needs no comparison of its own.
2. From every window of ``WINDOW`` words the phrase of ``PHRASE`` words with the
   smallest hash is noted. Equal windows note the same phrase, so counting these
   few phrases over the corpus confirms which passages can recur at all. The
   windows around them are compared by hash, which tells where each stands first.
3. The most frequent windows are compiled into an Aho-Corasick automaton of bounded
   size. All texts stream through it, which locates every occurrence without a
   row for each. The other repeated windows are sent to the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.scratch import stored
from marquee.llm.words import distinct, hash_bitmap, in_bitmap, portions, run_hashes, utf8, word_hashes

WINDOW = 20
PHRASE = 8
IN_AUTOMATON = 1 << 12  # the automaton holds so many of the most frequent windows


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def noted_phrases(phrases: np.ndarray) -> np.ndarray:
    """Positions of the phrases that have the smallest hash in some window."""
    inner = WINDOW - PHRASE + 1
    if len(phrases) < inner:
        return np.empty(0, np.int64)
    smallest = sliding(phrases, inner, np.minimum)
    # A phrase is noted if the largest of these minima around it is its own hash.
    around = np.concatenate([np.zeros(inner - 1, np.uint64), smallest, np.zeros(inner - 1, np.uint64)])
    return np.flatnonzero(sliding(around, inner, np.maximum) == phrases)


def windows_around(positions: np.ndarray, n_words: int) -> np.ndarray:
    """Starts of the windows that hold a phrase at one of these positions."""
    count = n_words - WINDOW + 1
    if count <= 0 or not len(positions):
        return np.empty(0, np.int64)
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, np.clip(positions - (WINDOW - PHRASE), 0, count), 1)
    np.add.at(edges, np.clip(positions + 1, 0, count), -1)
    return np.flatnonzero(np.cumsum(edges)[:-1] > 0)


def recurring_phrases(docs: DataFrame) -> bytes:
    """A bitmap of the noted phrases that stand in more than one place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0):
            found = []
            for words in word_hashes(utf8(batch.column(0))):
                phrases = run_hashes(words, PHRASE)
                found.append(phrases[noted_phrases(phrases)])
            phrase, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch({"phrase": pa.array(phrase.view(np.int64)), "times": pa.array(times.astype(np.int64))})

    noted = docs.select("text").mapInArrow(count, "phrase long, times long").groupBy("phrase").agg(F.sum("times").alias("times"))
    return hash_bitmap(noted.where("times > 1"), "phrase")


def later_copies(texts: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``copy``: whether the same text also stands under a smaller id."""
    rows = texts.select("key", "doc_id", F.xxhash64("text").alias("hash"))
    first = rows.groupBy("hash").agg(F.min("doc_id").alias("first"))
    return stored(rows.join(first, "hash").select("key", "doc_id", (F.col("doc_id") > F.col("first")).alias("copy")), "copies")


def only_in(rows: DataFrame, bitmap: Broadcast, column: int) -> DataFrame:
    """The rows whose hash in a column passes the bitmap."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.frombuffer(bitmap.value, np.uint64)
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(cells, batch.column(column).to_numpy().view(np.uint64))))

    return rows.mapInArrow(choose, rows.schema)


def candidate_windows(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """``doc_id`` and ``window`` for the windows around recurring phrases, without those of
    later copies."""
    context = texts.sparkSession.sparkContext
    copied = context.broadcast(hash_bitmap(copies.where("copy"), "key"))
    # Others can share a bit with a copy. A second bitmap has those, so that none is left out.
    others = context.broadcast(hash_bitmap(only_in(copies.where("not copy"), copied, 0), "key"))
    recurring = context.broadcast(recurring_phrases(texts))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skipped, kept, bitmap = (np.frombuffer(shared.value, np.uint64) for shared in (copied, others, recurring))
        for whole in batches:
            keys = whole.column(0).to_numpy().view(np.uint64)
            for batch in portions([whole.filter(pa.array(~in_bitmap(skipped, keys) | in_bitmap(kept, keys)))], 2):
                found = []
                for words in word_hashes(utf8(batch.column(2))):
                    phrases = run_hashes(words, PHRASE)
                    noted = noted_phrases(phrases)
                    found.append(distinct(run_hashes(words, WINDOW)[windows_around(noted[in_bitmap(bitmap, phrases[noted])], len(words))]))
                owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.record_batch({"doc_id": batch.column(1).take(pa.array(owner)), "window": pa.array(np.concatenate(found).view(np.int64))})

    return stored(texts.mapInArrow(compare, "doc_id long, window long"), "windows")


def most_frequent(repeated: DataFrame, most: int) -> DataFrame:
    """The windows found in the most documents, ``most`` of them or fewer."""
    level = F.floor(8 * F.log2("docs")).alias("level")
    least, total = 0, 0
    for row in sorted(repeated.groupBy(level).agg(F.count("*").alias("n"), F.min("docs").alias("docs")).collect(), reverse=True):
        total += row.n
        if total > most:
            break
        least = row.docs
    return repeated.where((F.col("docs") >= least) & F.lit(least > 0))


def passage_texts(texts: DataFrame, windows: DataFrame) -> list[tuple[str, int]]:
    """The words of each of these few windows, and the smallest id they stand under."""
    wanted = {row.window: row.first for row in windows.select("window", "first").collect()}
    hashes = np.array(sorted(wanted), np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0):
            raw = utf8(batch.column(0))
            for text, words in zip(raw, word_hashes(raw)):
                runs = run_hashes(words, WINDOW).view(np.int64)
                window, at = np.unique(runs, return_index=True)
                chosen = at[np.isin(window, hashes)]
                parts = text.split() if len(chosen) else []
                yield pa.record_batch({"window": pa.array(runs[chosen]), "words": pa.array([b" ".join(parts[k:k + WINDOW]).decode() for k in chosen.tolist()], pa.string())})

    first = F.broadcast(windows.select(F.col("first").alias("doc_id")).distinct())  # at most IN_AUTOMATON rows
    found = texts.join(first, "doc_id", "left_semi").select("text").mapInArrow(read, "window long, words string").dropDuplicates(["window"])
    return [(row.words, wanted[row.window]) for row in found.collect()]


def automaton_of(passages: list[tuple[str, int]]) -> ahocorasick.Automaton | None:
    automaton = ahocorasick.Automaton()
    for words, first in passages:
        automaton.add_word(f" {words} ", first)
    automaton.make_automaton()
    return automaton if passages else None


def located(words: list[bytes], doc_id: int, automaton: ahocorasick.Automaton | None) -> np.ndarray:
    """Where windows start in a text that the automaton knows from a smaller id."""
    stream = (b" %b " % b" ".join(words)).decode() if automaton else ""
    ends = np.fromiter((end for end, first in automaton.iter(stream) if first < doc_id) if automaton else (), np.int64)
    if not len(ends):
        return ends
    spaces = np.flatnonzero(np.frombuffer(stream.encode("utf-32-le"), np.uint32) == 32)  # the k-th space ends word k - 1
    return np.searchsorted(spaces, ends) - WINDOW


def kept_words(words: list[bytes], hashes: np.ndarray, elsewhere: np.ndarray, places: np.ndarray) -> list[bytes]:
    """The words outside every window that stands earlier: one of ``elsewhere``, one that
    starts at ``places``, or one found before in this text."""
    windows = run_hashes(hashes, WINDOW)
    if not len(windows):
        return words
    repeated = np.ones(len(windows), bool)
    repeated[np.unique(windows, return_index=True)[1]] = False
    repeated[places] = True
    if len(elsewhere):
        repeated |= np.isin(windows, elsewhere)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(windows)] += repeated
    edges[WINDOW:] -= repeated
    covered = np.cumsum(edges)[:-1] > 0
    return [word for word, gone in zip(words, covered.tolist()) if not gone] if covered.any() else words


def without_repeats(docs: DataFrame, in_automaton: int = IN_AUTOMATON) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``,
    its words (parted by ASCII white space) joined by one space.

    A word goes if it lies in a window of 20 words whose sequence also starts
    earlier: in a document with a smaller id, or before in the same text. Rows that
    share an id, or have none, remove nothing from each other; for them a missing id
    counts as smaller than all. Null texts are empty."""
    smallest = -(1 << 63)
    context = docs.sparkSession.sparkContext
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(smallest))
    texts = docs.select(F.xxhash64(doc_id, "text").alias("key"), doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    copies = later_copies(texts)
    windows = candidate_windows(texts, copies)
    repeated = stored(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("docs"))
                      .where("first < last").select("window", "first", "docs"), "repeated")
    frequent = most_frequent(repeated, in_automaton)
    passages = context.broadcast(passage_texts(texts, frequent))
    rest = repeated.join(F.broadcast(frequent.select("window")), "window", "left_anti")
    elsewhere = (windows.join(rest, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("window").alias("windows")))
    copied = copies.where("copy").groupBy("doc_id").agg(F.collect_set("key").alias("copies"))
    marks = stored(elsewhere.join(copied, "doc_id", "full"), "marks")
    marked = context.broadcast(hash_bitmap(marks.select(F.xxhash64("doc_id").alias("hash")), "hash"))

    def without_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.frombuffer(marked.value, np.uint64)
        return (batch.filter(pa.array(~in_bitmap(cells, batch.column(5).to_numpy().view(np.uint64)))) for batch in batches)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(passages.value)
        for batch in portions(batches, 2):
            raw, keys, ids = utf8(batch.column(2)), batch.column(0).to_pylist(), batch.column(1).to_pylist()
            n_words, kept = [], []
            for k, (text, hashes) in enumerate(zip(raw, word_hashes(raw))):
                words = text.split()
                n_words.append(len(words))
                if keys[k] in (batch.column(4)[k].as_py() or ()) and len(words) >= WINDOW:
                    kept.append([])
                    continue
                found = np.array(batch.column(3)[k].as_py() or [], np.int64).view(np.uint64)
                kept.append(kept_words(words, hashes, found, located(words, ids[k], automaton)))
            yield pa.record_batch({"doc_id": batch.column(1), "n_words": pa.array(n_words, pa.int64()),
                                   "n_removed": pa.array([n - len(k) for n, k in zip(n_words, kept)], pa.int64()),
                                   "text": pa.array([b" ".join(k).decode() for k in kept], pa.string())})

    # Only texts that repeat others are moved to their marks.
    schema = "doc_id long, n_words long, n_removed long, text string"
    hashed = texts.withColumn("hash", F.xxhash64("doc_id"))
    none = F.lit(None).cast("array<long>")
    alone = hashed.select("key", "doc_id", "text", none.alias("windows"), none.alias("copies"), "hash").mapInArrow(lambda batches: cut(without_marks(batches)), schema)
    together = only_in(hashed, marked, 3).join(marks, "doc_id", "left").select("key", "doc_id", "text", "windows", "copies")
    result = alone.union(together.mapInArrow(cut, schema))
    return result.withColumn("doc_id", F.when(F.col("doc_id") != smallest, F.col("doc_id")))
