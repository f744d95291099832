"""Exact phrases and near matches in a corpus, through a positional inverted index.

The index is partitioned by documents. Each stored segment holds the postings of
a few megabytes of text: for every term the ascending positions at which it
stands. A phrase is found by intersecting the lists of its terms, each shifted by
the term's offset in the phrase, from the rarest term on. A near match is a short
stretch of a document that holds most of the terms, in any order. Documents never leave
their segment, so no term, however common, gathers in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.scratch import stored
from marquee.llm.words import plain, utf8, word_hashes

SEGMENT_BYTES = 4 << 20
FILTER_BITS = 24
BLOCK_WORDS = 1 << 20
FOUND = "segment string, slot int, item string, exact boolean, start long, end long"


def build_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row per segment: its documents (``doc_id``, ``text_hash``, ``n_words``,
    ``first`` position) and its postings (``terms`` ascending, ``ends`` of their
    lists, ``positions``). Only terms that pass ``vocabulary``, a bitmap over term
    hashes of fixed size, are indexed. An unused position parts two documents."""

    def segment(rows: list[tuple]) -> pa.RecordBatch:
        words = word_hashes([plain(text) for _, _, text in rows])
        counts = np.array([len(w) for w in words])
        first = np.concatenate([[0], np.cumsum(counts + 1)[:-1]])
        terms, places = np.concatenate(words), np.concatenate([start + np.arange(n) for start, n in zip(first, counts)])
        wanted = vocabulary[(terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
        terms, places = terms[wanted], places[wanted]
        order = np.argsort(terms, kind="stable")
        terms, places = terms[order], places[order]
        last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) if len(terms) else np.empty(0, np.int64)

        def one(values, kind: pa.DataType) -> pa.Array:
            return pa.array([values], pa.list_(kind))

        return pa.record_batch({
            "segment": pa.array([uuid.uuid4().hex]), "doc_id": one([row[0] for row in rows], pa.int64()),
            "text_hash": one([row[1] for row in rows], pa.int64()), "n_words": one(counts, pa.int64()), "first": one(first, pa.int64()),
            "terms": one(terms[last].view(np.int64), pa.int64()), "ends": one(last + 1, pa.int64()), "positions": one(places.astype(np.int32), pa.int32())})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                rows.append(row)
                size += len(row[2])
                if size >= SEGMENT_BYTES:
                    yield segment(rows)
                    rows, size = [], 0
        if rows:
            yield segment(rows)

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return stored(chosen.mapInArrow(index, "segment string, doc_id array<long>, text_hash array<long>, n_words array<long>, first array<long>, "
                                           "terms array<long>, ends array<long>, positions array<int>"), "postings")


def find_phrase(lists: list[np.ndarray]) -> np.ndarray:
    """Positions where the terms with these position lists stand one after another."""
    rarest_first = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    starts = lists[rarest_first[0]] - rarest_first[0]
    for offset in rarest_first[1:]:
        if not len(starts):
            break
        found = np.searchsorted(lists[offset], starts + offset)
        found[found == len(lists[offset])] = 0
        starts = starts[lists[offset][found] == starts + offset]
    return starts


def find_near(lists: list[np.ndarray], least: int, reach: int, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (end exclusive) of at most ``reach`` words, within one document, that
    hold at least ``least`` of the terms with these position lists. Documents start
    at the positions ``first``."""
    lists = sorted(lists, key=len)
    # Such a stretch holds one of the rarest terms, as too few others are left.
    anchors = np.unique(np.concatenate(lists[:len(lists) - least + 1]))
    lists = [places for places in lists if len(places)]

    def counted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return sum((np.searchsorted(places, low) < np.searchsorted(places, high) for places in lists), np.zeros(len(low), np.int64))

    anchors = anchors[counted(anchors - reach + 1, anchors + reach) >= least]
    starts = np.unique(anchors[:, None] - np.arange(reach))
    starts = starts[starts >= 0]
    ends = np.minimum(starts + reach, np.append(first, np.iinfo(np.int64).max)[np.searchsorted(first, starts, "right")])
    enough = counted(starts, ends) >= least
    found = []
    for start, end in zip(starts[enough].tolist(), ends[enough].tolist()):
        inside = np.concatenate([places[np.searchsorted(places, start):np.searchsorted(places, end)] for places in lists])
        found.append((int(inside.min()), int(inside.max()) + 1))
    return found


def search(index: DataFrame, items: list[tuple[str, np.ndarray]], window: int, extra: int | None = None) -> DataFrame:
    """Where windows of the ``items`` (name, term hashes) occur: ``segment``, ``slot``
    (the document's place in it), ``item``, ``exact``, and the words from ``start`` to
    ``end`` (exclusive), overlapping windows as one. With ``extra``, also near matches:
    stretches up to ``extra`` words longer than a window that hold all but a fifth
    of its terms, where no exact match of the item overlaps."""
    vocabulary = np.unique(np.concatenate([terms for _, terms in items]))
    nowhere = np.empty(0, np.int64)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment, first, terms, ends, positions = (batch.column(k)[row] for k in range(5))
                terms, ends = (x.values.to_numpy() for x in (terms, ends))
                first, positions = first.values.to_numpy(), positions.values.to_numpy().astype(np.int64)
                at = dict(zip(terms.view(np.uint64).tolist(), range(len(terms))))
                lists = {term: positions[ends[k - 1] if k else 0:ends[k]] for term in vocabulary.tolist() if (k := at.get(term)) is not None}
                found: list[tuple[int, str, bool, int, int]] = []
                for name, item in items:
                    own = item.tolist()
                    known = [lists.get(term) for term in own]
                    length, missing = min(window, len(known)), -1
                    exact: list[tuple[int, int]] = []
                    near: list[tuple[int, int]] = []
                    for end, postings in enumerate(known):
                        if postings is None:
                            missing = end
                        elif end - missing >= length:
                            exact += [(start, start + length) for start in find_phrase(known[end - length + 1:end + 1]).tolist()]
                        if extra is not None and end + 1 >= length:
                            some = set(own[end - length + 1:end + 1])
                            near += find_near([lists.get(term, nowhere) for term in some], len(some) - len(some) // 5, length + extra, first)
                    whole = merged(exact)
                    apart = [(a, b) for a, b in merged(near) if not any(a < end and start < b for start, end in whole)]
                    for is_exact, ranges in ((True, whole), (False, apart)):
                        for start, end in ranges:
                            slot = int(np.searchsorted(first, start, "right")) - 1
                            found.append((slot, name, is_exact, start - int(first[slot]), end - int(first[slot])))
                slots, names, exacts, starts, stops = zip(*found) if found else ((),) * 5
                yield pa.record_batch({
                    "segment": pa.array([segment.as_py()] * len(found), pa.string()), "slot": pa.array(slots, pa.int32()), "item": pa.array(names, pa.string()),
                    "exact": pa.array(exacts, pa.bool_()), "start": pa.array(starts, pa.int64()), "end": pa.array(stops, pa.int64())})

    return index.select("segment", "first", "terms", "ends", "positions").mapInArrow(hits, FOUND)


def merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching ranges as one."""
    result: list[list[int]] = []
    for start, end in sorted(ranges):
        if result and start <= result[-1][1]:
            result[-1][1] = max(result[-1][1], end)
        else:
            result.append([start, end])
    return result


def query_blocks(items: DataFrame) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items with words, read in blocks of about ``BLOCK_WORDS`` words: the
    driver and each task hold one block at a time, however many items there are.
    An item without an id is named ``null``."""
    block, size = [], 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), F.coalesce("text", F.lit(""))).toLocalIterator():
        if len(words := word_hashes([plain(row[1].encode())])[0]):
            block.append((row[0], words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def covered(ranges: Column) -> Column:
    """Number of words in the union of ranges."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(ranges), start, lambda done, r: F.struct(
        (done.words + F.greatest(r[1] - F.greatest(r[0], done.end), F.lit(0))).alias("words"), F.greatest(r[1], done.end).alias("end"))).words


def indexed_and_found(docs: DataFrame, items: DataFrame, window: int, extra: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The index of ``docs``, and all that ``search`` finds of the ``items`` in it."""
    vocabulary = np.zeros(1 << FILTER_BITS, bool)
    for block in query_blocks(items):
        for _, terms in block:
            vocabulary[(terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    index = build_index(docs, vocabulary)
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in query_blocks(items):
        found = found.unionByName(search(index, block, window, extra))
    return index, found


def documents_of(index: DataFrame) -> DataFrame:
    return index.select("segment", F.posexplode(F.arrays_zip("doc_id", "text_hash", "n_words")).alias("slot", "doc"))


def matches(docs: DataFrame, items: DataFrame, window: int = 13, extra: int = 3) -> DataFrame:
    """Every exact and near match of the ``items``, as ``search`` defines them:
    ``doc_id``, ``text_hash``, ``item_id`` (as a string), ``exact``, ``start``, ``end``."""
    index, found = indexed_and_found(docs, items, window, extra)
    return found.join(documents_of(index), ["segment", "slot"]).select(
        "doc.doc_id", "doc.text_hash", F.col("item").alias("item_id"), "exact", "start", "end")


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """What each document shares with benchmark ``items`` (``item_id``, ``text``).

    An item occurs where ``window`` of its consecutive words (all, if it has
    fewer) stand in the document one after another. Per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence), ``n_items``,
    ``items_sha256`` (of the ids sorted as strings, comma-joined),
    ``contaminated`` (at least one word in ``one_in`` is hit) and
    ``text_hash``. Null and empty texts and items have no words."""
    index, found = indexed_and_found(docs, items, window)
    per_doc = found.where("exact").groupBy("segment", "slot").agg(covered(F.collect_list(F.array("start", "end"))).alias("n_hit"),
                                                                  F.array_sort(F.collect_set("item")).alias("items"))
    n_hit, names = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return documents_of(index).join(per_doc, ["segment", "slot"], "left").select(
        "doc.doc_id", "doc.n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("doc.n_words"))).alias("contaminated"), "doc.text_hash")


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, all columns unchanged."""
    found = benchmark_overlap(docs, items).where("contaminated").select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")
