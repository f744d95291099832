"""Jobs over stored collections: document scans, saved result tables, views,
search export and catalog/collection reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json import field, integer_value
from marquee.operators import catalog as cat
from marquee.operators import genres as gen
from marquee.operators import ratings as rat
from marquee.operators import tags as tag_ops
from marquee.operators.views import select_from_view as select_view
from marquee.plans.concurrent import run_together
from marquee.plans.data_folder import DataFolder
from marquee.schemas import MOVIE_TEXT_FIELDS
from marquee.sinks.layout import search_documents
from marquee.sources import documents as docs

# Declared record of the stored rating counts: two 32-bit integer fields.
COUNT_RECORD = {"mid": 32, "count": 32}


def _typed_movies(ds: DataFolder) -> DataFrame:
    """Typed Movie documents, stored in one pass with the unusable documents
    as the table's ``rejected`` partition."""
    typed = docs.typed_documents(ds.table("movie_docs"))
    rows, _ = ds.store.overwrite_split(
        typed, "movie_documents", F.col(docs.ID_FIELD).isNotNull(),
        accepted_columns=["_id", docs.ID_FIELD, *MOVIE_TEXT_FIELDS], rejected_columns=["doc"])
    return rows


def scan_typed_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Movie documents checked against the Movie record, with their
    ``_id``; documents without a usable mid are set aside."""
    return _typed_movies(DataFolder(spark, data_dir))


def scan_inferred_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored counts read with a schema inferred from every document."""
    return docs.scan_inferred_collection(DataFolder(spark, data_dir).table("stored_counts"))


def scan_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored counts read through the declared record ``mid int, count int``."""
    return docs.scan_declared_schema(DataFolder(spark, data_dir).table("stored_counts"), COUNT_RECORD)


def read_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counts through the declared record, kept when count > 3."""
    return rat.frequently_rated_movies(scan_declared_schema(spark, data_dir))


def store_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid ratings per movie and replace stored table RateMoreMovies."""
    ds = DataFolder(spark, data_dir)
    return ds.store.overwrite(rat.rating_counts(ds.ratings()), "RateMoreMovies")


def save_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save rating counts as RateMoreMovies, replace it with the average
    scores, and return the table read back."""
    ds = DataFolder(spark, data_dir)
    ratings = ds.ratings()
    ds.store.overwrite(rat.rating_counts(ratings), "RateMoreMovies")
    return ds.store.overwrite(rat.average_scores(ratings), "RateMoreMovies")


def select_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts registered as view RateMoreMovies and queried by name in
    another letter case (view names are case-insensitive)."""
    counts = rat.rating_counts(DataFolder(spark, data_dir).ratings())
    return select_view(counts, "RateMoreMovies", "SELECT mid, count FROM ratemoremovies")


def export_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON search document per movie (mid, name, tags), replacing the
    whole previous export. A repeated mid takes its latest catalog line."""
    ds = DataFolder(spark, data_dir)
    latest = ds.catalog().join(tag_ops.tags_per_movie(ds.tags()), "mid", "left")
    return ds.store.overwrite(search_documents(latest), "search_documents")


def hot_movie_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored RateMoreMovies, MovieAverageScore,
    RateMoreRecentlyMovies and GenresTopMovies tables, and return the ranked
    lowest averages above 4.5. The averages are stored once and every later
    table reads them back instead of recomputing them."""
    ds = DataFolder(spark, data_dir)
    store = ds.store
    ratings = store.overwrite(ds.ratings(), "statistics_ratings")

    def averages_then_genres() -> DataFrame:
        averages = store.overwrite(rat.average_scores(ratings), "MovieAverageScore")
        store.overwrite(gen.nest_ranked(gen.genre_top_movies(ds.catalog(), averages)), "GenresTopMovies")
        return averages

    averages, _, _ = run_together(
        averages_then_genres,
        lambda: store.overwrite(rat.rating_counts(ratings), "RateMoreMovies"),
        lambda: store.overwrite(rat.monthly_rating_counts(ratings), "RateMoreRecentlyMovies"),
    )
    return rat.high_scorers_sorted(rat.high_scoring_movies(averages))


def _incoming_and_stored(ds: DataFolder) -> tuple[DataFrame, DataFrame]:
    incoming = ds.catalog()
    stored = cat.latest_documents(_typed_movies(ds))
    return incoming, stored


def merge_catalog_into_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the files' current catalog into the stored Movie collection and
    write the merged collection as a new table version."""
    ds = DataFolder(spark, data_dir)
    incoming, stored = _incoming_and_stored(ds)
    return ds.store.write_version(cat.merge_catalog(incoming, stored), "movie_collection")


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, removed and changed movies between files and stored collection."""
    ds = DataFolder(spark, data_dir)
    incoming, stored = _incoming_and_stored(ds)
    return cat.catalog_diff(incoming, stored)


def stale_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rating counts against counts computed afresh from the files."""
    ds = DataFolder(spark, data_dir)
    stored = docs.scan_declared_schema(ds.table("stored_counts"), {"mid": 64, "count": 64})
    stored_best = stored.where(F.col("mid").isNotNull()).groupBy("mid").agg(
        F.max("count").alias("stored_count")
    )
    fresh = rat.rating_counts(ds.ratings()).withColumnRenamed("count", "fresh_count")
    both = stored_best.join(fresh, "mid", "full_outer")
    return both.select(
        "mid", "stored_count", "fresh_count", (F.col("fresh_count") - F.col("stored_count")).alias("diff")
    )


def duplicate_document_mids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mids held by more than one document in the stored collections."""
    ds = DataFolder(spark, data_dir)
    movie_docs = docs.scan_typed_collection(ds.table("movie_docs")).select(
        F.lit("movie_docs").alias("collection"), "mid", "_id"
    )
    counts = ds.table("stored_counts")
    parsed = counts.select(F.try_parse_json("doc").alias("_v"))
    count_docs = parsed.select(
        F.lit("stored_counts").alias("collection"),
        integer_value(field(F.col("_v"), "mid")).alias("mid"),
        F.try_variant_get(F.col("_v"), "$._id", "string").alias("_id"),
    ).where(F.col("mid").isNotNull())
    both = movie_docs.unionByName(count_docs)
    return (
        both.groupBy("collection", "mid")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.array_sort(F.collect_list("_id")).alias("ids"))
        .where(F.col("n_docs") > 1)
    )
