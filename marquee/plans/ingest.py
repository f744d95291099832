"""Ingest jobs: parse the raw line tables, quarantine bad lines, and maintain
the stored movies, ratings and tags tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lineage import reuse
from marquee.operators import catalog as cat
from marquee.operators import tags as tag_ops
from marquee.plans.concurrent import run_together
from marquee.plans.data_folder import DataFolder
from marquee.sinks.layout import cluster_by_key as write_clustered
from marquee.sinks.layout import files_per_key, search_documents, write_grid
from marquee.sinks.store import Store
from marquee.sources import lines as line_parsers

QUARANTINE = "quarantine"


def _parse(store: Store, lines: DataFrame, fmt: line_parsers.LineFormat, table: str) -> DataFrame:
    """Parse a line table in one pass and keep the outcome beside the stored
    tables: the typed rows with their ``src`` and ``line_no``, which are
    returned, and the rejects, which ``quarantined(store, table)`` reads."""
    accepted, _ = store.overwrite_split(
        line_parsers.parse_lines(lines, fmt), f"parsed/{table}", F.col("reason").isNull(),
        accepted_columns=[name for name, _ in fmt.fields],
        rejected_columns=["value", "reason"],
        shared_columns=["src", "line_no"],
    )
    return accepted


def _parse_and_store(store: Store, lines: DataFrame, fmt: line_parsers.LineFormat, table: str) -> DataFrame:
    """Replace stored table ``table`` with the typed rows of the valid lines, and nothing else."""
    return store.overwrite(_parse(store, lines, fmt, table).drop("src", "line_no"), table)


def quarantined(store: Store, table: str) -> DataFrame:
    """The lines rejected by the last load of ``table``: ``src, line_no, value, reason``."""
    return store.read(f"parsed/{table}").where(F.col("status") == "rejected").select(*line_parsers.REJECT_COLUMNS)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie rows of the valid catalog lines, stored as table movies;
    rejects are quarantined."""
    ds = DataFolder(spark, data_dir)
    return _parse_and_store(ds.store, ds.table("movie_lines"), line_parsers.MOVIE_FORMAT, "movies")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of the valid rating lines, stored as table ratings;
    rejects are quarantined."""
    ds = DataFolder(spark, data_dir)
    return _parse_and_store(ds.store, ds.table("rating_lines"), line_parsers.RATING_FORMAT, "ratings")


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tag applications of the valid tag lines, stored as table tags;
    rejects are quarantined."""
    ds = DataFolder(spark, data_dir)
    return _parse_and_store(ds.store, ds.table("tag_lines"), line_parsers.TAG_FORMAT, "tags")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected catalog, rating and tag line with its reason, written to
    the quarantine table and read back."""
    ds = DataFolder(spark, data_dir)
    report = line_parsers.rejected_lines(ds.table("movie_lines"), ds.table("rating_lines"), ds.table("tag_lines"))
    return ds.store.overwrite(report, f"{QUARANTINE}/all")


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One movie per mid from its latest valid line, stored as table current_catalog."""
    ds = DataFolder(spark, data_dir)
    return ds.store.overwrite(ds.catalog(), "current_catalog")


def reload_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stored movies, ratings and tags with the loaders' rows, one
    after another, then summarize each table as read back."""
    ds = DataFolder(spark, data_dir)
    stored = {
        "movies": _parse_and_store(ds.store, ds.table("movie_lines"), line_parsers.MOVIE_FORMAT, "movies"),
        "ratings": _parse_and_store(ds.store, ds.table("rating_lines"), line_parsers.RATING_FORMAT,
                                    "ratings"),
        "tags": _parse_and_store(ds.store, ds.table("tag_lines"), line_parsers.TAG_FORMAT, "tags"),
    }
    summaries = [
        df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum("mid").alias("mid_sum")).select(
            F.lit(name).alias("table_name"), "n_rows", "mid_sum"
        )
        for name, df in stored.items()
    ]
    return summaries[0].unionByName(summaries[1]).unionByName(summaries[2])


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lookup-clustered copies of ratings and tags (by mid and by uid)
    and movies (by mid); return the ratings copy clustered by mid."""
    ds = DataFolder(spark, data_dir)
    return _write_clustered_copies(ds.store, ds.movies(), ds.ratings(), ds.tags())


def _write_clustered_copies(store: Store, movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    copies = [
        (ratings, "clustered/ratings_by_mid", "mid"),
        (ratings, "clustered/ratings_by_uid", "uid"),
        (tags, "clustered/tags_by_mid", "mid"),
        (tags, "clustered/tags_by_uid", "uid"),
        (movies, "clustered/movies_by_mid", "mid"),
    ]
    written = run_together(*[
        (lambda df=df, name=name, key=key: write_clustered(store, df, name, key)) for df, name, key in copies
    ])
    return written[0]


def ratings_by_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one copy of the ratings that serves lookups by user and by movie alike, as table
    ``ratings_by_two_keys``, and report how many files such a lookup reads."""
    ds = DataFolder(spark, data_dir)
    return files_per_key(write_grid(ds.store, reuse(ds.ratings()), "ratings_by_two_keys", "uid", "mid"), ["uid", "mid"])


def load_movie_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole catalog load, rerunnable: quarantine bad lines, replace stored
    movies, ratings, tags, movies_with_tags and the search documents, write
    lookup-clustered copies, and return per stored output its rows written
    and the lines its parser set aside.

    Each line table is parsed in one pass; every later step reads stored
    tables, so the raw text is not parsed again.
    """
    ds = DataFolder(spark, data_dir)
    store = ds.store

    def load_catalog() -> tuple[DataFrame, DataFrame]:
        positioned = _parse(store, ds.table("movie_lines"), line_parsers.MOVIE_FORMAT, "movies")
        return positioned, store.overwrite(positioned.drop("src", "line_no"), "movies")

    (movies, stored_movies), ratings, tags = run_together(
        load_catalog,
        lambda: _parse_and_store(store, ds.table("rating_lines"), line_parsers.RATING_FORMAT, "ratings"),
        lambda: _parse_and_store(store, ds.table("tag_lines"), line_parsers.TAG_FORMAT, "tags"),
    )
    tag_strings = store.overwrite(tag_ops.tags_per_movie(tags), "tags_per_movie")
    latest = cat.current_catalog(movies).join(tag_strings, "mid", "left")
    with_tags, documents, _ = run_together(
        lambda: store.overwrite(tag_ops.movies_with_tags(stored_movies, tag_strings), "movies_with_tags"),
        lambda: store.overwrite(search_documents(latest), "search_documents"),
        lambda: _write_clustered_copies(store, stored_movies, ratings, tags),
    )

    def summary(name: str, df: DataFrame, rejected_from: str | None) -> DataFrame:
        flags = df.select(F.lit(True).alias("_written"))
        if rejected_from is not None:
            rejects = quarantined(store, rejected_from)
            flags = flags.unionByName(rejects.select(F.lit(False).alias("_written")))
        return flags.agg(
            F.count(F.when(F.col("_written"), F.lit(1))).alias("rows_written"),
            F.count(F.when(~F.col("_written"), F.lit(1))).alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"), "rows_written", "rows_rejected")

    parts = [
        summary("movies", stored_movies, "movies"),
        summary("ratings", ratings, "ratings"),
        summary("tags", tags, "tags"),
        summary("movies_with_tags", with_tags, None),
        summary("search_documents", documents, None),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# -- incremental load -------------------------------------------------------

def append_new_rating_files(store: Store, rating_lines: DataFrame, name: str = "ratings_incremental") -> DataFrame:
    """Append the valid rows of every not-yet-loaded file (distinct ``src``) of
    ``rating_lines`` to a stored table, exactly once, and return the table.

    Protocol, safe against a stop at any point:

    1. files to load = offered srcs minus srcs in committed ledger batches;
    2. their valid rows go to ``data/batch=<id>`` and rejects to
       ``rejected/batch=<id>``, under a fresh batch id;
    3. the batch commits when ``ledger/batch=<id>`` (src -> batch) is written.

    Readers see only data of committed batches, so rows written by a run that
    stopped before step 3 are ignored and their files are loaded again later.
    """
    spark = store.spark
    committed = _committed_batches(store, name)
    offered = rating_lines.select("src").distinct()
    if committed:
        loaded = spark.read.parquet(*[store.path(f"{name}/ledger/batch={b}") for b in committed]).select("src")
        new_files = offered.join(loaded, "src", "left_anti")
    else:
        new_files = offered
    batch = uuid.uuid4().hex
    to_load = rating_lines.join(new_files, "src", "left_semi")
    parsed = line_parsers.parse_lines(to_load, line_parsers.RATING_FORMAT)
    data_path = store.path(f"{name}/data/batch={batch}")
    line_parsers.valid_rows(parsed, line_parsers.RATING_FORMAT, keep_position=True).write.mode(
        "overwrite").parquet(data_path)
    line_parsers.rejected_rows(parsed).write.mode("overwrite").parquet(store.path(f"{name}/rejected/batch={batch}"))
    new_files.write.mode("overwrite").parquet(store.path(f"{name}/ledger/batch={batch}"))
    return read_committed(store, name)


def _committed_batches(store: Store, name: str) -> list[str]:
    fs, root = store._fs(store.path(f"{name}/ledger"))
    if not fs.exists(root):
        return []
    batches = []
    for status in fs.listStatus(root):
        entry = status.getPath().getName()
        if entry.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            batches.append(entry[len("batch="):])
    return sorted(batches)


def read_committed(store: Store, name: str = "ratings_incremental") -> DataFrame:
    """Rows of committed batches: ``src, line_no, uid, mid, score, timestamp``."""
    committed = _committed_batches(store, name)
    schema = "src string, line_no bigint, uid bigint, mid bigint, score double, timestamp bigint"
    if not committed:
        return store.spark.createDataFrame([], schema)
    paths = [store.path(f"{name}/data/batch={b}") for b in committed]
    return store.spark.read.schema(schema).parquet(*paths)


def append_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer every rating file to the incremental load and return the stored
    table: each valid line once, with its src and line_no."""
    ds = DataFolder(spark, data_dir)
    return append_new_rating_files(ds.store, ds.table("rating_lines"))
