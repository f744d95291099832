"""Near duplicates: documents whose word n-gram sets reach a Jaccard similarity.

The join is exact and never compares all documents with each other:

1. Equal sets become one class, named by its hash.
2. All n-grams have one order: the frequent ones last, else by hash. Two sets
   that are similar enough share several n-grams near the front of this order
   (``front_length``), so only fronts are shuffled, and a document whose front
   holds too few n-grams of others is done.
3. The classes with a front n-gram in common form a group, named by the smallest
   of them. Within it, ``linked`` answers T-occurrence queries over an inverted
   index: a heap merges the short lists, and candidates are looked up in the long
   ones by binary search (DivideSkip).
4. Groups too large for a task are split into blocks that share one member. What
   is not joined to that member is then compared with every block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.scratch import stored
from marquee.llm.words import distinct, hash_bitmap, in_bitmap, portions, run_hashes, utf8, word_hashes

FREQUENT = 1024  # an n-gram is frequent if about one document in so many has it
PROBE_FROM = 16  # a posting list longer than this is probed rather than merged
BLOCK_NGRAMS = 1 << 21  # n-grams that a task holds of one group


def ngram_sets(texts: list[bytes], length: int = 5) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``length`` words, A-Z
    lower-cased; of the whole text if it has fewer words, nothing if it has none."""
    return [distinct(run_hashes(words, min(length, len(words)))) if len(words) else words for words in word_hashes([t.lower() for t in texts])]


def least_overlap(size: int, percent: int) -> int:
    """N-grams that a set of this size shares with any set similar to it."""
    return -(-percent * size // 100)


def front_length(size: int, percent: int) -> int:
    """Two similar sets share 1 + size // 20 n-grams of these fronts or more, by the smaller size."""
    return min(size, size - least_overlap(size, percent) + 1 + size // 20)


def frequent_ngrams(docs: DataFrame) -> np.ndarray:
    """N-grams found in at least one document of 2 * ``FREQUENT``, counted where
    they are frequent locally. Their number is at most 2 * ``FREQUENT`` times an
    average document's n-grams, whatever the size of the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []

        def frequent_here() -> pa.RecordBatch:
            ngram, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= max(3, len(sets) // FREQUENT)
            return pa.record_batch({"ngram": pa.array(ngram[often].view(np.int64)), "times": pa.array(times[often].astype(np.int64))})

        for batch in portions(batches, 0):
            sets += ngram_sets(utf8(batch.column(0)))
            if len(sets) >= 4 * FREQUENT:
                yield frequent_here()
                sets.clear()
        if sets:
            yield frequent_here()

    least = max(3, docs.count() // (2 * FREQUENT))
    found = docs.select("text").mapInArrow(count, "ngram long, times long").groupBy("ngram").agg(F.sum("times").alias("times"))
    return np.sort(found.where(F.col("times") >= least).select("ngram").toArrow()["ngram"].to_numpy().view(np.uint64))


def document_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Per row ``doc_id``, ``text_hash``, ``size`` of its n-gram set, ``set`` (a
    64-bit hash of it) and its ``front``."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs).tobytes())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.frombuffer(frequent.value, np.uint64)
        for batch in portions(batches, 2):
            sets = ngram_sets(utf8(batch.column(2)))
            fronts = []
            for ngrams in sets:
                late = probe(often, ngrams)
                fronts.append(np.concatenate([ngrams[~late], ngrams[late]])[:front_length(len(ngrams), percent)].view(np.int64))
            yield pa.record_batch({"doc_id": batch.column(0), "text_hash": batch.column(1), "size": pa.array([len(s) for s in sets], pa.int64()),
                                   "set": pa.array([set_name(s) for s in sets], pa.int64()), "front": pa.array(fronts, pa.list_(pa.int64()))})

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return stored(chosen.mapInArrow(describe, "doc_id long, text_hash long, size long, set long, front array<long>"), "sets")


def set_name(ngrams: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(ngrams.tobytes())).view(np.int64))


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``group``, ``set``, ``size``: classes that share front n-grams, without
    those that share too few to be similar to any other."""
    classes = sets.where("size > 0").select("set", "size", "front").dropDuplicates(["set"])
    fronts = classes.select("set", F.explode("front").alias("ngram"))
    shared = fronts.groupBy("ngram").agg(F.min("set").alias("group"), F.max("set").alias("last")).where("group < last")
    # What a set shares with the smallest set similar to it, at least.
    least = 1 + F.floor(F.ceil(F.col("size") * percent / 100) / 20)
    met = fronts.join(shared.select("ngram", "group"), "ngram").groupBy("set", "group").agg(F.count("*").alias("shared"))
    rarest_first = Window.partitionBy("set").orderBy("shared", "group")
    met = met.select("*", F.sum("shared").over(Window.partitionBy("set")).alias("all"),
                     F.sum("shared").over(rarest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"))
    # A set may leave the groups it met by chance: as long as it and a similar set give up
    # less than they share, both stay in one group.
    members = (met.join(classes.select("set", "size"), "set").where((F.col("all") >= least) & (F.col("so_far") * 2 >= least))
               .select("set", "size", "group"))
    return stored(members, "members")


def probe(postings: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Which candidates an ascending posting list holds, by binary search."""
    if not len(postings):
        return np.zeros(len(candidates), bool)
    at = np.minimum(np.searchsorted(postings, candidates), len(postings) - 1)
    return postings[at] == candidates


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the smallest index of a set it is connected to by similar ones.

    Sets outside the largest connected part are searched for in turn. Those inside
    need not be: a link among them would join nothing."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams, kind="stable")
    ngrams, owner = ngrams[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], ngrams[1:] != ngrams[:-1]]))
    length = np.diff(np.append(first, len(ngrams)))
    ngrams, first, length = ngrams[first][length > 1], first[length > 1], length[length > 1]
    part = np.arange(len(sets))

    def search(query: int) -> np.ndarray:
        own = sets[query][probe(ngrams, sets[query])]
        at = np.searchsorted(ngrams, own)
        needed = least_overlap(int(sizes[query]), percent)
        if len(at) < needed:
            return np.empty(0, np.int64)
        lists = [owner[first[k]:first[k] + length[k]] for k in at[np.argsort(length[at], kind="stable")].tolist()]
        # A candidate that misses all long lists still needs one n-gram from the merged ones.
        long = min(needed - 1, int((length[at] > PROBE_FROM).sum()))
        short, rest = lists[:len(lists) - long], lists[len(lists) - long:]
        counted = [(doc, sum(1 for _ in same)) for doc, same in groupby(heapq.merge(*[s.tolist() for s in short]))]
        found = np.array([pair for pair in counted if pair[1] >= needed - long and pair[0] != query], np.int64).reshape(-1, 2)
        docs, overlap = found[:, 0], found[:, 1]
        for postings in rest:
            overlap = overlap + probe(postings, docs)
        return docs[100 * overlap >= percent * (sizes[docs] + sizes[query] - overlap)]

    waiting = np.ones(len(sets), bool)
    query = 0
    while True:
        waiting[query] = False
        near = np.append(search(query), query)
        part[np.isin(part, part[near])] = part[near].min()
        outside = np.flatnonzero(waiting & (part != np.bincount(part).argmax()))
        if not len(outside):
            return part.tolist()
        query = int(outside[0])


def links_in_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of the same ``group``, at most one per set and
    group. ``rows`` has ``group`` (any number of columns before), ``set``, ``ngrams``."""
    keys = [name for name in rows.columns if name not in ("set", "ngrams")]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def members() -> Iterator[tuple]:
            for batch in batches:
                columns = [batch.column(k).to_pylist() for k in range(len(keys) + 1)]
                ngrams, ends = batch.column(len(keys) + 1), batch.column(len(keys) + 1).offsets.to_numpy()
                values = ngrams.values.to_numpy().view(np.uint64)
                for row in range(batch.num_rows):
                    yield tuple(c[row] for c in columns[:-1]), columns[-1][row], values[ends[row]:ends[row + 1]].copy()

        pairs: list[tuple[int, int]] = []
        for _, group in groupby(members(), key=lambda member: member[0]):
            sets = {name: ngrams for _, name, ngrams in group}
            if len(sets) > 1:
                names = sorted(sets)
                pairs += [(names[low], name) for name, low in zip(names, linked([sets[n] for n in names], percent)) if names[low] != name]
            if len(pairs) > 10_000:
                yield pa.record_batch({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})
                pairs = []
        yield pa.record_batch({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def ngrams_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``set`` and ``ngrams`` of the classes in ``members``, read from the texts again."""
    wanted = docs.sparkSession.sparkContext.broadcast(hash_bitmap(members, "set"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(wanted.value, np.uint64)
        for batch in portions(batches, 0):
            sets = {set_name(s): s for s in ngram_sets(utf8(batch.column(0))) if len(s)}
            names = np.array(list(sets), np.int64)
            names = names[in_bitmap(bitmap, names.view(np.uint64))].tolist()
            yield pa.record_batch({"set": pa.array(names, pa.int64()), "ngrams": pa.array([sets[n].view(np.int64) for n in names], pa.list_(pa.int64()))})

    found = docs.select("text").mapInArrow(collect, "set long, ngrams array<long>")
    return stored(found.join(members.select("set").distinct(), "set", "left_semi").dropDuplicates(["set"]), "ngrams")


def similar_links(docs: DataFrame, members: DataFrame, percent: int, block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """Links that connect exactly the classes connected by similar pairs."""
    groups = (members.groupBy("group").agg(F.count("*").alias("members"), F.sum("size").alias("total"), F.min("set").alias("shared"))
              .where("members > 1").withColumn("blocks", F.ceil(F.col("total") / block_ngrams).cast("int")))
    placed = stored(members.join(groups, "group"), "placed")
    ngrams = ngrams_of(docs, placed)
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    # The shared member goes to every block of its group.
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = placed.select("group", F.explode(F.when(F.col("set") == F.col("shared"), everywhere).otherwise(F.array(block))).alias("block"), "set")
    links = stored(links_in_groups(rows.join(ngrams, "set").select("group", "block", "set", "ngrams"), percent), "links")
    split = placed.where("blocks > 1")
    if split.isEmpty():
        return links
    parts = components(links)
    part = F.coalesce("component", "set")
    labelled = split.join(parts, split["set"] == parts["node"], "left").select("group", "set", "size", "shared", "blocks", part.alias("part"))
    centre = labelled.where(F.col("set") == F.col("shared")).select("group", F.col("part").alias("centre"))
    apart = stored(labelled.join(centre, "group").where("part <> centre"), "apart")
    pieces = apart.groupBy("group").agg(F.ceil(F.sum("size") / block_ngrams).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("set", F.lit(1)), F.col("pieces")).cast("int")
    queries = apart.join(pieces, "group").select("group", own.alias("piece"), F.explode(everywhere).alias("block"), "set")
    index = split.join(pieces, "group").select("group", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), block.alias("block"), "set")
    rest = queries.union(index).distinct().join(ngrams, "set").select("group", "piece", "block", "set", "ngrams")
    return links.union(links_in_groups(rest, percent))


def near_duplicates(docs: DataFrame, percent: int = 80, block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct five-word
    runs), ``component_id`` and ``text_hash``.

    Two documents are linked when their sets' Jaccard similarity is at least
    ``percent`` / 100; ``component_id`` is the smallest id reachable by links, the
    own one included. Texts that are null or have no words are linked with nothing.
    Rows without an id take part, but their missing id is nobody's smallest."""
    sets = document_sets(docs, percent)
    parts = components(similar_links(docs, candidate_groups(sets, percent), percent, block_ngrams))
    rows = (sets.select("doc_id", "text_hash", "size", "set").join(parts, F.col("set") == F.col("node"), "left")
            .select("doc_id", "text_hash", "size", F.when(F.col("size") > 0, F.coalesce("component", "set")).alias("part")))
    smallest = rows.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "part", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"), "text_hash", "part")


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs``, all columns unchanged, with one row of each group of near
    duplicates: that of the smallest id. Texts without words all stay."""
    found = near_duplicates(docs, percent)
    first = found.where("part is not null").groupBy("part").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    # The rows travel as one column, so that no name of theirs can clash.
    whole = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"))
    keyed = whole.select("doc", F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("hash"))
    with_words = F.coalesce(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    chosen = keyed.where(with_words).join(first, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_semi").dropDuplicates(["id", "hash"])
    return chosen.select("doc.*").union(whole.where(~with_words).select("doc.*"))
