"""Erasure of users from the stored ratings and tags and from what is derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import ratings as rat
from marquee.sinks.layout import cluster_by_key
from marquee.sinks.store import Store

# Stored tables with a user's rows, and how their files are partitioned.
USER_TABLES = {"ratings": None, "tags": None, "parsed/ratings": ["status"], "parsed/tags": ["status"]}
# Their copies laid out for lookups: the table copied, and the key.
CLUSTERED_COPIES = {f"clustered/{table}_by_{key}": (table, key) for table in ("ratings", "tags") for key in ("mid", "uid")}


class TableNotWhole(RuntimeError):
    """A load of the table stopped part-way, so there is nothing whole to erase from."""


def _being_replaced(store: Store, name: str) -> bool:
    """Whether an erasure stopped while it replaced the table; its folder may be gone then."""
    progress = f"erasure/progress/{name}"
    return not store.is_whole(name) and store.is_whole(progress) and store.read(progress).first()["replacing"]


def _replace_without(store: Store, name: str, users: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Replace a table by its rows of other users, by way of a staged copy of these rows. When
    an earlier run stopped while it replaced the table, the staged rows are taken up again."""
    staged = f"erasure/{name}"

    def note(replacing: bool) -> None:
        store.overwrite(store.spark.createDataFrame([(replacing,)], "replacing boolean"), f"erasure/progress/{name}")

    def without(df: DataFrame) -> DataFrame:
        return df.join(users, "uid", "left_anti").select(*df.columns)

    if store.is_whole(name):
        store.overwrite(without(store.read(name)), staged)
        note(True)
    elif not _being_replaced(store, name):
        raise TableNotWhole(f"load {name} again before erasing users from it")
    left = store.overwrite(without(store.read(staged)), name, partition_by)
    note(False)
    store.overwrite(left.limit(0), staged)
    return left


def erase_users(store: Store, requested: DataFrame) -> None:
    """Erase all rows of the ``uid`` values in ``requested`` from the stored ratings, tags and their
    copies, and bring RateMoreMovies and MovieAverageScore up to date.

    Every table is replaced as a whole, so no file keeps an erased row. A run that stopped
    part-way is finished by running it again; erasing the same users twice changes nothing.
    ``requested`` must not read the tables it is erased from."""
    users = requested.select("uid").distinct()
    left = {}
    for name, partition_by in USER_TABLES.items():
        if store.exists(name) or _being_replaced(store, name):
            left[name] = _replace_without(store, name, users, partition_by)
    for name, (table, key) in CLUSTERED_COPIES.items():
        if store.exists(name):
            cluster_by_key(store, left[table], name, key)
    store.overwrite(rat.rating_counts(left["ratings"]), "RateMoreMovies")
    store.overwrite(rat.average_scores(left["ratings"]), "MovieAverageScore")


def rows_per_movie(store: Store) -> DataFrame:
    """``mid, n_ratings, n_tags, count, avgScore``: what the stored tables hold of every movie in any of them."""
    def counted(table: str, column: str) -> DataFrame:
        return store.read(table).groupBy("mid").agg(F.count(F.lit(1)).alias(column))

    joined = counted("ratings", "n_ratings").join(counted("tags", "n_tags"), "mid", "full_outer") \
        .join(store.read("RateMoreMovies"), "mid", "full_outer").join(store.read("MovieAverageScore"), "mid", "full_outer")
    return joined.na.fill(0, ["n_ratings", "n_tags"]).select("mid", "n_ratings", "n_tags", "count", "avgScore")
