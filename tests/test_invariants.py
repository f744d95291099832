"""Round trips and invariants that hold whatever the data: rows to cells and
back, render then parse, counts that sum up, and results that do not depend
on the number of shuffle partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import cells as cell_ops
from marquee.operators import ratings as rat
from marquee.plans import statistics
from marquee.plans.data_folder import DataFolder
from marquee.schemas import MOVIE_CELL_FAMILIES, MOVIE_COLUMNS, MOVIE_TEXT_FIELDS
from marquee.sources import lines as lp
from tests.conftest import assert_same_rows, data_dir


def test_rows_to_cells_and_back_restore_the_catalog(spark):
    catalog = DataFolder(spark, data_dir("sf0.01")).catalog()
    cells = cell_ops.rows_to_cells(catalog, "mid", MOVIE_CELL_FAMILIES)
    layout = [(family, column) for family, columns in MOVIE_CELL_FAMILIES.items() for column in columns
              if column != "_id"]
    back = cell_ops.cells_to_rows(cells, layout).select(
        F.col("rowkey").cast("bigint").alias("mid"), *MOVIE_TEXT_FIELDS)
    assert_same_rows(back.collect(), catalog.select(*MOVIE_COLUMNS).collect())


def test_rendered_movies_parse_back_to_the_same_rows(spark):
    movies = DataFolder(spark, data_dir("sf0.01")).movies(keep_position=True)
    rendered = movies.select("src", "line_no", F.concat_ws("^", F.col("mid").cast("string"),
                                                          *MOVIE_TEXT_FIELDS).alias("value"))
    assert_same_rows(lp.load_movies(rendered).collect(), movies.select(*MOVIE_COLUMNS).collect())


def test_counts_sum_to_the_valid_lines(spark):
    ratings = DataFolder(spark, data_dir("sf0.01")).ratings()
    total = rat.rating_counts(ratings).agg(F.sum("count")).first()[0]
    assert total == ratings.count()
    monthly = rat.monthly_rating_counts(ratings).agg(F.sum("count")).first()[0]
    assert monthly == total


def test_deletes_are_idempotent(spark):
    ds = DataFolder(spark, data_dir("sf0.01"))
    current = cell_ops.current_cells(ds.table("author_cells"))
    once = cell_ops.delete_cells(current, ds.table("cell_mutations"))
    twice = cell_ops.delete_cells(once, ds.table("cell_mutations"))
    assert_same_rows(twice.collect(), once.collect())
    keys_only = cell_ops.delete_cells(current, ds.table("cell_mutations").where("op = 'delete'")
                                      .select("rowkey", "family", "qualifier"))
    assert_same_rows(keys_only.collect(), once.collect())


def test_results_do_not_depend_on_shuffle_partitions(spark):
    path = data_dir("sf0.01")
    jobs = [statistics.genre_top_movies, statistics.monthly_top_movies, statistics.latest_user_ratings]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([job(spark, path).collect() for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for one, many in zip(*results):
        assert_same_rows(one, many)
