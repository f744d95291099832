"""Publication of an anonymised dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import ratings as rat
from marquee.operators import release
from marquee.plans.data_folder import DataFolder
from marquee.sinks.release import read_release, write_release

ORDER = {"ratings": ["userId", "movieId"], "tags": ["userId", "movieId", "tag", "timestamp"], "movies": ["movieId"]}


def release_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ratings, tags and movies as CSV files under ``dataset``, with random user
    numbers, and return the released ratings as read back. Which number stands for whom is
    kept apart, in the table private/released_users."""
    ds = DataFolder(spark, data_dir)
    catalog = ds.store.overwrite(ds.catalog(), "private/released_catalog")
    ratings = ds.store.overwrite(release.released_ratings(rat.latest_user_ratings(ds.ratings()), catalog), "private/released_ratings")
    lots = ds.store.overwrite(release.draw_lots(ratings), "private/released_lots")
    numbers = ds.store.overwrite(release.user_numbers(lots), "private/released_users")
    folder = write_release(ds.store, "dataset", release.release_tables(ratings, ds.tags(), catalog, numbers), ORDER)
    return read_release(ds.store, folder, "ratings", "userId long, movieId long, rating double, timestamp long")
