"""Jobs that write stored tables: layouts, reruns, resumption and guards."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from marquee.operators import ratings as rat
from marquee.plans import cells, collections, ingest
from marquee.plans.data_folder import DataFolder
from marquee.sinks.store import Store, TargetIsInput
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture()
def fresh_store(spark):
    previous = spark.conf.get("marquee.store.root")
    spark.conf.set("marquee.store.root", tempfile.mkdtemp(prefix="job-store-"))
    yield
    spark.conf.set("marquee.store.root", previous)


def _file_ranges(folder: str, column: str):
    ranges = []
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        values = pq.read_table(path, columns=[column]).column(column).to_pylist()
        if values:
            assert values == sorted(values), f"{path} is not sorted by {column}"
            ranges.append((values[0], values[-1]))
    return sorted(ranges)


def test_clustered_copies_do_not_overlap(spark, fresh_store):
    path = data_dir("sf0.01")
    ratings = ingest.cluster_by_key(spark, path)
    assert_same_rows(ratings.collect(), DataFolder(spark, path).ratings().collect())
    store = DataFolder(spark, path).store
    for name, key in [("ratings_by_mid", "mid"), ("ratings_by_uid", "uid"), ("tags_by_mid", "mid"),
                      ("tags_by_uid", "uid"), ("movies_by_mid", "mid")]:
        ranges = _file_ranges(store.path(f"clustered/{name}").replace("file:", ""), key)
        for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
            assert hi < lo, f"{name}: overlapping key ranges"


def test_load_movie_data_rerun_gives_same_state(spark, fresh_store):
    path = data_dir("sf0.001")
    first = sorted(tuple(r) for r in ingest.load_movie_data(spark, path).collect())
    second = sorted(tuple(r) for r in ingest.load_movie_data(spark, path).collect())
    assert first == second
    counts = {r[0]: (r[1], r[2]) for r in first}
    ds = DataFolder(spark, path)
    for name, table in [("movies", "movie_lines"), ("ratings", "rating_lines"), ("tags", "tag_lines")]:
        written, rejected = counts[name]
        assert written + rejected == ds.table(table).count()
    assert counts["movies_with_tags"][0] == counts["movies"][0]


def test_append_resumes_after_an_interrupted_batch(spark, fresh_store):
    path = data_dir("sf0.001")
    store = Store.for_data_folder(spark, path)
    lines = DataFolder(spark, path).table("rating_lines")
    first_files = lines.select("src").distinct().orderBy("src").limit(5)
    ingest.append_new_rating_files(store, lines.join(first_files, "src", "left_semi"))
    # A run that wrote its data but stopped before committing its ledger.
    ledger = store.path("ratings_incremental/ledger").replace("file:", "")
    batch = sorted(os.listdir(ledger))[-1]
    shutil.rmtree(os.path.join(ledger, batch))
    ingest.append_new_rating_files(store, lines)
    final = ingest.append_new_rating_files(store, lines)
    expected = DataFolder(spark, path).ratings(keep_position=True)
    assert_same_rows(final.collect(), expected.collect())


def test_save_result_table_guards_its_own_input(spark, fresh_store):
    path = data_dir("sf0.001")
    saved = collections.save_result_table(spark, path)
    expected = rat.average_scores(DataFolder(spark, path).ratings())
    assert_same_rows(saved.collect(), expected.collect())
    store = DataFolder(spark, path).store
    with pytest.raises(TargetIsInput):
        store.overwrite(saved.where("avgScore > 1"), "RateMoreMovies")
    assert_same_rows(store.read("RateMoreMovies").collect(), expected.collect())


def test_movies_to_cells_keeps_other_rows_and_reruns(spark, fresh_store):
    path = data_dir("sf0.001")
    store = DataFolder(spark, path).store
    store.write_version(spark.createDataFrame([("zz-other", "info", "name", "kept")],
                                              "rowkey string, family string, qualifier string, value string"),
                        "MovieDB/cells", partition_by=["family"])
    written = cells.movies_to_cells(spark, path).collect()
    again = cells.movies_to_cells(spark, path).collect()
    assert_same_rows(written, again)
    table = store.read_current("MovieDB/cells")
    assert table.where("rowkey = 'zz-other'").count() == 1
    assert {r.family for r in table.select("family").distinct().collect()} <= {"info", "people", "extra"}


def test_catalog_merge_is_idempotent(spark, fresh_store):
    path = data_dir("sf0.001")
    from marquee.operators import catalog as cat

    ds = DataFolder(spark, path)
    merged = collections.merge_catalog_into_collection(spark, path)
    incoming = ds.catalog()
    remerged = cat.merge_catalog(incoming, merged.drop("origin"))
    assert_same_rows(remerged.drop("origin").collect(), merged.drop("origin").collect())


def test_loaded_tables_hold_the_typed_rows_and_nothing_else(spark, fresh_store):
    path = data_dir("sf0.001")
    ds = DataFolder(spark, path)
    expected = {"movies": ds.movies(), "ratings": ds.ratings(), "tags": ds.tags()}
    for job in (ingest.reload_base_tables, ingest.load_movie_data):
        job(spark, path).collect()
        for name, rows in expected.items():
            table = ds.store.read(name)
            assert table.dtypes == rows.dtypes
            assert_same_rows(table.collect(), rows.collect())


def test_loaders_keep_rejected_lines_apart(spark, fresh_store):
    from marquee.plans import ingest_sql
    from tests.conftest import duckdb_rows

    path = data_dir("sf0.01")
    store = DataFolder(spark, path).store
    for job, table in ((ingest.load_movies, "movies"), (ingest.load_ratings, "ratings"), (ingest.load_tags, "tags")):
        job(spark, path).count()
        expected = duckdb_rows(path, f"SELECT src, line_no, value, reason FROM ({ingest_sql.REJECTED_LINES_SQL}) "
                                     f"WHERE source = '{table}'")
        assert_same_rows(ingest.quarantined(store, table).collect(), expected)
