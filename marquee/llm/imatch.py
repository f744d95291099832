"""Document fingerprints by I-Match, in DataFrame functions alone.

Only terms within a band of inverse document frequency count: neither the words
of every text nor the typing errors of one. A group of copies counts about once, so
that its terms are not taken for words of every text. The terms in the band are dealt by hash into
random lexicon subsets. Of each subset a document's distinct terms are sorted
and hashed; the fingerprint is the list of these hashes. A small edit changes a
few of them, so the share of equal ones tells how alike two texts are.

Any edit of a long text would reach every subset, as each holds many of its terms. Long texts therefore
have further subsets of thinned lexicons, with one term in 8 up to one in 128, which hold one or two
terms each. Two texts are compared by the thinnest lexicon that both have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.scratch import stored

SUBSETS = 32  # a power of two, 8 at least
THINNED_SUBSETS = 16
THINNED = {8: 128, 16: 256, 32: 512, 64: 1024, 128: 2048}  # one term in so many, for texts of so many terms up to four times as many
IDF_BAND = (1.5, 4.5)
SLOTS = 4096  # a power of two


def terms(text: Column) -> Column:
    """The distinct lower-case terms of a text: runs of letters and digits."""
    words = F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_distinct(words)


def copy_mark(text: Column) -> Column:
    """The least hash among a text's runs of five words: the same for copies, mostly
    the same for near copies, and different for other texts."""
    words = F.split(F.lower(text), r"\s+")
    # The one-element array names the words, so that the text is split once and not for every run.
    return F.transform(F.array(words), lambda own: F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(own) - 4, F.lit(1))), lambda start: F.xxhash64(F.slice(own, start, 5)))))[0]


def lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """``term`` hashes whose idf, ln(texts / texts with the term), lies in the band.
    Texts with one ``copy_mark`` count once; they are counted by sketches with an
    error of about 5 %, which moves an idf by 0.05. Every term is in at least
    texts / e^upper texts, so there are at most e^upper times as many as an
    average text has terms, however large the table is."""
    marked = docs.select(terms("text").alias("words"), copy_mark(F.col("text")).alias("mark"))
    counted = marked.select(F.explode("words").alias("word"), "mark").where("word <> ''").groupBy("word").agg(F.approx_count_distinct("mark", 0.05).alias("count"))
    texts = docs.select(F.approx_count_distinct(copy_mark(F.col("text")), 0.01)).first()[0]
    idf = F.log(F.lit(texts) / F.col("count"))
    return counted.where(idf.between(*idf_band)).select(F.xxhash64("word").alias("term")).distinct()


def lookup(lexicon: DataFrame) -> Column:
    """The lexicon as one constant, which the size bound of ``lexicon`` allows:
    its terms in ``SLOTS`` lists by their upper bits."""
    slots = lexicon.sparkSession.range(SLOTS).select(F.col("id").alias("slot"), F.lit(None).cast("long").alias("term"))
    lists = slots.unionByName(lexicon.select(slot("term").alias("slot"), "term")).groupBy("slot").agg(F.collect_list("term").alias("terms"))
    table = lists.agg(F.to_json(F.sort_array(F.collect_list(F.struct("slot", "terms")))["terms"])).first()[0]
    return F.from_json(F.lit(table), "array<array<long>>")


def slot(term: Column | str) -> Column:
    return F.shiftrightunsigned(term, 64 - SLOTS.bit_length() + 1)


def lexicon_terms(text: Column, known: Column) -> Column:
    """The sorted hashes of a text's distinct terms that the lexicon holds; of all
    its terms if the lexicon holds fewer than one in eight."""
    hashes = F.transform(F.filter(terms(text), lambda word: word != ""), lambda word: F.xxhash64(word))
    # The one-element array names the hashes, so that they are computed once.
    chosen = F.transform(F.array(hashes), lambda own: F.struct(own.alias("own"), F.filter(
        own, lambda term: F.array_contains(F.get(known, slot(term).cast("int")), term)).alias("held")))
    return F.transform(chosen, lambda of: F.sort_array(F.when(F.size(of["held"]) * 8 >= F.size(of["own"]), of["held"]).otherwise(of["own"])))[0]


def subset_hashes(ordered: Column, otherwise: Column) -> Column:
    """One 32-bit hash per lexicon subset over the sorted terms in it (null where the
    document has none). A text without any term gets ``otherwise``."""
    # Dealt in two steps, by three bits and by two more, so that each term is looked at 12 times and not 32.
    eighths = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.filter(ordered, lambda term: term.bitwiseAND(F.lit(7)) == i))
    subsets = F.flatten(F.transform(eighths, lambda some: F.transform(
        F.array(*[F.lit(i) for i in range(0, SUBSETS, 8)]), lambda i: F.filter(some, lambda term: term.bitwiseAND(F.lit(SUBSETS - 8)) == i))))
    for one_in, least in THINNED.items():
        # Bits that the subsets above and the lookup do not use choose the terms, and further bits deal them.
        few = F.filter(ordered, lambda term: F.size(ordered).between(least, 4 * least - 1 if one_in < max(THINNED) else 2**31 - 1) & (F.shiftrightunsigned(term, 8).bitwiseAND(F.lit(one_in - 1)) == 0))
        subsets = F.concat(subsets, F.transform(F.array(few), lambda thin: F.transform(F.sequence(F.lit(0), F.lit(THINNED_SUBSETS - 1)), lambda i: F.filter(
            thin, lambda term: F.shiftrightunsigned(term, 16).bitwiseAND(F.lit(THINNED_SUBSETS - 1)) == i)))[0])
    hashes = F.transform(subsets, lambda some: F.when(F.size(some) > 0, F.shiftright(F.xxhash64(some), 32).cast("int")))
    return F.when(F.size(ordered) > 0, hashes).otherwise(F.array(F.shiftright(otherwise, 32).cast("int")))


def written(hashes: Column) -> Column:
    """The hashes as text: eight hex digits each, nothing for a subset without terms."""
    return F.array_join(F.transform(hashes, lambda part: F.coalesce(F.lower(F.right(F.concat(F.lit("0000000"), F.hex(part)), F.lit(8))), F.lit(""))), "-")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either document has terms of, within
    the thinnest lexicon that both documents have subsets of."""
    result = equal_share(F.slice(a, 1, SUBSETS), F.slice(b, 1, SUBSETS))
    for level in range(len(THINNED)):
        some, other = (F.slice(hashes, 1 + SUBSETS + level * THINNED_SUBSETS, THINNED_SUBSETS) for hashes in (a, b))
        both = F.exists(some, lambda part: part.isNotNull()) & F.exists(other, lambda part: part.isNotNull())
        result = F.when(both, equal_share(some, other)).otherwise(result)
    return result


def equal_share(a: Column, b: Column) -> Column:
    pairs = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(),
                                                F.coalesce((x == y).cast("int"), F.lit(0))))
    used = F.filter(pairs, lambda equal: equal.isNotNull())
    return F.aggregate(used, F.lit(0), lambda total, equal: total + equal) / F.size(used)


def with_next(docs: DataFrame, column: str, result: str) -> DataFrame:
    """Add the ``column`` of the next row (after the last: of the first) as
    ``result``. Rows are ordered by ``doc_id`` and ``text_hash``; ``bucket`` rises
    with that order, and only the first row of each bucket is seen outside it."""
    order = ["doc_id", "text_hash"]
    heads = docs.groupBy("bucket").agg(F.min(F.struct(*order)).alias("head"))
    same = [F.col(f"head.{name}").eqNullSafe(F.col(f"docs.{name}")) for name in order]
    firsts = (docs.alias("docs").join(F.broadcast(heads.withColumnRenamed("bucket", "of")), (F.col("of") == F.col("docs.bucket")) & same[0] & same[1])
              .groupBy("of").agg(F.any_value(F.struct(column)).alias("first")))
    along = Window.partitionBy(F.lit(0)).orderBy("of")  # one row per bucket
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = firsts.select(F.col("of").alias("bucket"), F.coalesce(F.lead("first").over(along), F.first("first").over(whole)).alias("following"))
    within = Window.partitionBy("bucket").orderBy(*order)
    return (docs.withColumn(result, F.lead(F.struct(column)).over(within)).join(following, "bucket")
            .withColumn(result, F.coalesce(result, "following")[column]).drop("following"))


def fingerprints(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """Fingerprint every text, and an edited form of it whose second half is
    replaced by the start of the next document's, to show how far an edit moves it.

    One row per row of ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the fingerprint
    to the edited text's (``near_edited``) and to the next document's
    (``near_next``). A null text counts as empty. Rows without an id come first;
    rows that share one are ordered by a hash of their text."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.select(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)] or [0.5], 10_000)).first()[0]
    bucket = F.size(F.filter(F.lit(sorted(set(cuts or [-1]))), lambda low: F.col("doc_id") > low))
    ordered = with_next(texts.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), bucket.alias("bucket")), "text", "next_text")
    length = F.length("text")
    kept = (length - F.floor(length / 2)).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), kept), F.substring(F.col("next_text"), F.lit(1), (length - kept).cast("int")))
    known = lookup(lexicon(texts, idf_band))
    variants = ordered.select("bucket", "doc_id", "text_hash", "text", edited.alias("edited"), length.cast("long").alias("n_chars"))
    found = variants.select("bucket", "doc_id", "text_hash", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.xxhash64("edited").alias("edited_hash"),
                            lexicon_terms(F.col("text"), known).alias("own"), lexicon_terms(F.col("edited"), known).alias("other"))
    hashed = stored(found.select("bucket", "doc_id", "text_hash", "n_chars", "edited_sha256",
                                 subset_hashes(F.col("own"), F.col("text_hash")).alias("parts"),
                                 subset_hashes(F.col("other"), F.col("edited_hash")).alias("edited_parts")), "fingerprints")
    return with_next(hashed, "parts", "next_parts").select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("parts")).alias("fingerprint"),
        written(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        likeness(F.col("parts"), F.col("next_parts")).alias("near_next"))
