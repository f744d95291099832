"""Hand-built edge cases for the parsers and operators.

All lines, documents and cells below are made up for the tests, the malformed
ones on purpose.
"""

from __future__ import annotations

import json
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import cells as cell_ops
from marquee.operators import ratings as rat
from marquee.operators.pairs import all_pairs
from marquee.operators.text import word_count
from marquee.sinks.store import Store, TargetIsInput
from marquee.sources import files as lp_files
from marquee.sources import lines as lp

LINE_SCHEMA = "src string, line_no bigint, value string"


def lines(spark, *values, src="f"):
    return spark.createDataFrame([(src, i + 1, v) for i, v in enumerate(values)], LINE_SCHEMA)


def parsed(spark, fmt, *values):
    return {r.line_no: r for r in lp.parse_lines(lines(spark, *values), fmt).collect()}


# -- parsers -------------------------------------------------------------------

def test_movie_line_fields(spark):
    rows = parsed(spark, lp.MOVIE_FORMAT,
                  '1^ Amélie ^"odd, text^^i^s^l^g^a^d^extra',
                  "1^n^d^t^i^s^l^g^a^",
                  "1^n^d",
                  "",
                  "\t 7\r^n^d^t^i^s^l^g^a^d\r",
                  "tt0012345^n^d^t^i^s^l^g^a^d",
                  "mid^name^descri^timelong^issue^shoot^language^genres^actors^directors",
                  "99999999999999999999^n^d^t^i^s^l^g^a^d")
    first = rows[1]
    assert first.reason is None and first.mid == 1 and first.name == "Amélie"
    assert first.descri == '"odd, text' and first.timelong == "" and first.directors == "d"
    assert rows[2].reason is None and rows[2].directors == ""
    assert rows[3].reason == "too_few_fields" and rows[4].reason == "too_few_fields"
    assert rows[5].reason is None and rows[5].mid == 7 and rows[5].directors == "d"
    assert rows[6].reason == rows[7].reason == rows[8].reason == "bad_integer"


def test_rating_line_rules(spark):
    rows = parsed(spark, lp.RATING_FORMAT,
                  "userId,movieId,rating,timestamp", "1.0,2,3.0,4", "1,2,3.0,2147483648",
                  "1,2,,4", "1,2,3.5.5,4", "1,2,nan,4", "1,2,NaN,4", "u1,2,3,4", "1;2;3;4",
                  " 1 , 2 , 4.5 , 5 ,extra", "1,2,+5.,4", "1,2,1e3,4", "1,2,-NaN,4", "1,2,3")
    assert rows[1].reason == "bad_integer" and rows[2].reason == "bad_integer"
    assert rows[3].reason is None and rows[3].timestamp == 2147483648
    assert rows[4].reason == "bad_score" and rows[5].reason == "bad_score"
    assert rows[6].reason is None and math.isnan(rows[6].score)
    assert rows[7].reason is None and math.isnan(rows[7].score)
    assert rows[8].reason == "bad_integer" and rows[9].reason == "too_few_fields"
    assert rows[10].reason is None and (rows[10].uid, rows[10].mid, rows[10].score, rows[10].timestamp) == (1, 2, 4.5, 5)
    assert rows[11].reason is None and rows[11].score == 5.0
    assert rows[12].reason == "bad_score" and rows[13].reason == "bad_score"
    assert rows[14].reason == "too_few_fields"


def test_tag_line_rules(spark):
    rows = parsed(spark, lp.TAG_FORMAT, '1,2,"dark, gritty",5', "1,2,top,10,5", "1,2, Spaced \t,3", "1,2,,3")
    assert rows[1].reason == "bad_integer"
    assert rows[2].reason is None and rows[2].tag == "top" and rows[2].timestamp == 10
    assert rows[3].tag == "Spaced" and rows[4].tag == ""


def test_every_line_is_loaded_or_rejected(spark):
    movie = lines(spark, "1^n^d^t^i^s^l^g^a^d", "", "x")
    rating = lines(spark, "1,2,3,4", "1,2", "a,b,c,d")
    tag = lines(spark, "1,2,t,4", "header")
    report = lp.rejected_lines(movie, rating, tag).collect()
    assert sorted((r.source, r.line_no, r.reason) for r in report) == [
        ("movies", 2, "too_few_fields"), ("movies", 3, "too_few_fields"),
        ("ratings", 2, "too_few_fields"), ("ratings", 3, "bad_integer"), ("tags", 2, "too_few_fields"),
    ]
    assert lp.load_movies(movie).count() + 2 == movie.count()


# -- statistics ----------------------------------------------------------------

def ratings_df(spark, rows):
    return spark.createDataFrame(rows, "uid long, mid long, score double, timestamp long")


def test_counts_thresholds_and_sorted_high_scorers(spark):
    r = ratings_df(spark, [(1, 1, 4.0, 1), (2, 1, 5.0, 1), (3, 1, 4.0, 2),
                           (1, 2, 4.5, 1), (2, 2, 5.0, 1), (2, 2, 5.0, 1), (3, 2, 4.5, 5),
                           (1, 3, 5.0, 1), (1, 4, 5.0, 1), (1, 5, float("nan"), 1)])
    counts = rat.frequently_rated_movies(rat.rating_counts(r)).collect()
    assert [(row.mid, row["count"]) for row in counts] == [(2, 4)]
    top = rat.high_scorers_sorted(rat.high_scoring_movies(rat.average_scores(r)), n=2).collect()
    assert [(row["rank"], row.mid) for row in top] == [(1, 2), (2, 3)]
    everything = rat.high_scorers_sorted(rat.high_scoring_movies(rat.average_scores(r))).collect()
    assert [row.mid for row in everything] == [2, 3, 4, 5]


def test_month_boundaries_and_late_lines(spark):
    r = ratings_df(spark, [(1, 1, 3.0, 1262303999), (1, 1, 3.0, 1262304000), (1, 2, 3.0, 2**31 + 5)])
    months = sorted((row.yearmonth, row["count"]) for row in rat.monthly_rating_counts(r).collect())
    assert months == [(200912, 1), (201001, 1), (203801, 1)]
    positioned = spark.createDataFrame(
        [("ratings/201003/node-00.csv", 1, 1, 1, 3.0, 1262303999),
         ("ratings/201003/node-00.csv", 2, 1, 1, 3.0, 1267401600),
         ("ratings/201003/node-00.csv", 3, 1, 1, 3.0, 2**31 + 5)],
        "src string, line_no long, uid long, mid long, score double, timestamp long")
    late = rat.late_rating_lines(positioned).collect()
    assert [(row.line_no, row.file_month, row.event_month, row.months_late) for row in late] == [
        (1, 201003, 200912, 3)]


def test_latest_rating_prefers_nan_on_equal_time(spark):
    r = ratings_df(spark, [(1, 1, 3.0, 10), (1, 1, float("nan"), 10), (1, 1, 5.0, 9)])
    row = rat.latest_user_ratings(r).first()
    assert math.isnan(row.score) and row.timestamp == 10 and row.n_lines == 3


def test_suspicious_reasons_in_order(spark):
    positioned = spark.createDataFrame(
        [("f", 1, 1, 1, float("nan"), 2**31), ("f", 2, 1, 1, 3.7, 2**31), ("f", 3, 1, 1, 4.0, 2**31),
         ("f", 4, 1, 1, 4.0, 5)],
        "src string, line_no long, uid long, mid long, score double, timestamp long")
    got = sorted((row.line_no, row.reason) for row in rat.suspicious_ratings(positioned).collect())
    assert got == [(1, "nan_score"), (2, "off_grid_score"), (3, "far_future")]


# -- tags, genres and catalog ---------------------------------------------------


def test_current_catalog_and_conflicts(spark):
    movies = lp.load_movies(spark.createDataFrame(
        [("b", 1, "1^Old^d^t^i^s^l^g^a^x"), ("a", 9, "1^Older^d^t^i^s^l^g^a^x"),
         ("b", 2, "1^Old ^d^t^i^s^l^g^a^x"), ("b", 3, "2^Two^d^t^i^s^l^g^a^y"),
         ("b", 4, "2^ Two^d^t^i^s^l^g^a^y")], LINE_SCHEMA), keep_position=True)
    current = {row.mid: row.name for row in cat.current_catalog(movies).collect()}
    assert current == {1: "Old", 2: "Two"}
    conflicts = [(row.mid, row.n_lines, row.n_versions, row.last_src, row.last_line_no)
                 for row in cat.conflicting_movie_lines(movies).collect()]
    assert conflicts == [(1, 3, 2, "b", 2)]


def test_catalog_diff_tells_null_from_empty(spark):
    schema = "mid long, " + ", ".join(f"{c} string" for c in
                                       ["name", "descri", "timelong", "issue", "shoot", "language", "genres",
                                        "actors", "directors"])
    incoming = spark.createDataFrame([(1, "a", "", "t", "i", "s", "l", "g", "x", "d"),
                                      (2, "b", "d", "t", "i", "s", "l", "g", "x", "d"),
                                      (4, "z", "d", "t", "i", "s", "l", "g", "x", "d")], schema)
    stored = spark.createDataFrame([(1, "a", None, "t", "i", "s", "l", "g", "x", "D"),
                                    (2, "b", "d", "t", "i", "s", "l", "g", "x", "d"),
                                    (3, "c", "d", "t", "i", "s", "l", "g", "x", "d")], schema)
    diff = {row.mid: (row.change, row.changed_fields) for row in cat.catalog_diff(incoming, stored).collect()}
    assert diff == {1: ("changed", ["descri", "directors"]), 3: ("removed", []), 4: ("added", [])}
    merged = {row.mid: row.origin for row in cat.merge_catalog(incoming, stored).collect()}
    assert merged == {1: "file", 2: "file", 3: "store", 4: "file"}


# -- text and pairs -------------------------------------------------------------

def test_word_count_follows_java_split(spark):
    texts = spark.createDataFrame([(1, "a  b\n a\r\na b  \r\n\n  "), (2, None)], "doc_id long, text string")
    got = {row.word: row["count"] for row in word_count(texts).collect()}
    assert got == {"a": 3, "b": 2, "": 3}


def test_all_pairs(spark):
    left = spark.createDataFrame([(7.0,), (7.0,), (None,)], "x double")
    right = spark.createDataFrame([(-4.5,), (0.0,)], "y double")
    got = sorted((tuple(row) for row in all_pairs(left, right).collect()), key=repr)
    assert got == sorted([(7.0, -4.5)] * 2 + [(7.0, 0.0)] * 2 + [(None, -4.5), (None, 0.0)], key=repr)
    assert all_pairs(left, right.limit(0)).count() == 0


def test_versions_go_beyond_a_million(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for version in (999_999, 1_000_000):
        spark.range(version % 7 + 1).write.parquet(store.version_path("T", version))
    assert store.versions("T") == [999_999, 1_000_000]
    store.write_version(store.read_current("T"), "T")
    assert store.versions("T")[-1] == 1_000_001


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_own_input_is_refused_however_the_root_is_written(spark, tmp_path, prefix):
    root = tmp_path / "a root"
    Store(spark, str(root)).overwrite(spark.range(3), "T")
    own = spark.read.parquet(f"{root}/T")
    with pytest.raises(TargetIsInput):
        Store(spark, f"{prefix}{root}").overwrite(own.where("id > 0"), "T")
    assert spark.read.parquet(f"{root}/T").count() == 3


# -- documents ------------------------------------------------------------------


# -- cells ----------------------------------------------------------------------

CELLS = "rowkey string, family string, qualifier string, value string"


def test_rows_to_cells_skips_nulls_keeps_empty(spark):
    movies = spark.createDataFrame([(7, "n", None, "")], "mid long, name string, descri string, issue string")
    layout = {"info": ["_id", "mid", "name", "issue"], "extra": ["descri"]}
    got = sorted(tuple(row) for row in cell_ops.rows_to_cells(movies, "mid", layout).collect())
    assert got == [("7", "info", "issue", ""), ("7", "info", "mid", "7"), ("7", "info", "name", "n")]


def test_cells_to_rows_and_family_scan(spark):
    cells = spark.createDataFrame([("1", "author", "name", "A"), ("1", "paper", "name", "P"),
                                   ("2", "author", "age", "30"), ("3", "paper", "title", "T")], CELLS)
    wide = cell_ops.cells_to_rows(cells, [("author", "name"), ("paper", "name"), ("author", "age")])
    assert set(wide.columns) == {"rowkey", "author_name", "paper_name", "age"}
    assert {row.rowkey: row.author_name for row in wide.collect()} == {"1": "A", "2": None, "3": None}
    scan = {row.rowkey: row.value for row in cell_ops.scan_family_column(cells, "author", "name").collect()}
    assert scan == {"1": "A", "2": None}


def test_mutations_keep_keys_apart_and_are_idempotent(spark):
    cells = spark.createDataFrame([("005", "author", "name", "old"), ("5", "author", "name", "five"),
                                   ("9", "paper", "title", "last")], CELLS)
    muts = spark.createDataFrame(
        [("5", "author", "name", "v1", 2, "put"), ("5", "author", "name", "v2", 1, "put"),
         ("7", "author", "name", "new", 1, "put"), ("9", "paper", "title", None, 1, "delete"),
         ("8", "paper", "title", None, 1, "delete"), ("005", "author", "name", "x", 3, "put"),
         ("005", "author", "name", None, 3, "delete"), ("7", "author", "age", "b", 4, "put"),
         ("7", "author", "age", "a", 4, "put")],
        "rowkey string, family string, qualifier string, value string, seq long, op string")
    up = cell_ops.upsert_cells(cells, muts)
    assert {(r.rowkey, r.qualifier): r.value for r in up.collect()} == {
        ("005", "name"): "x", ("5", "name"): "v1", ("9", "title"): "last", ("7", "name"): "new", ("7", "age"): "b"}
    assert sorted(map(tuple, cell_ops.upsert_cells(up, muts).collect())) == sorted(map(tuple, up.collect()))
    deleted = {(r.rowkey, r.qualifier) for r in cell_ops.delete_cells(cells, muts).collect()}
    assert deleted == {("5", "name")}
    applied = {(r.rowkey, r.qualifier): (r.value, r.updated_seq) for r in cell_ops.apply_cell_mutations(cells, muts).collect()}
    assert applied == {("5", "name"): ("v1", 2), ("7", "name"): ("new", 1), ("7", "age"): ("b", 4)}


def test_newest_versions_count_distinct_times(spark):
    versioned = spark.createDataFrame([("1", "a", "n", "old", 1), ("1", "a", "n", "new", 2), ("1", "a", "n", "new", 2),
                                       ("1", "a", "m", "", 5)], CELLS + ", ts long")
    got = {r.qualifier: (r.value, r.ts, r.n_versions) for r in cell_ops.newest_versions(versioned).collect()}
    assert got == {"n": ("new", 2, 2), "m": ("", 5, 1)}
    census = [tuple(r) for r in cell_ops.cell_qualifier_counts(versioned).collect()]
    assert sorted(census) == [("a", "m", 1, 1, 1), ("a", "n", 1, 2, 0)]


# -- store ----------------------------------------------------------------------

def test_store_refuses_to_overwrite_its_own_input(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    saved = store.overwrite(spark.createDataFrame([(1, 2)], "mid long, count long"), "T")
    with pytest.raises(TargetIsInput):
        store.overwrite(saved.withColumn("count", F.col("count") + 1), "T")
    assert [tuple(r) for r in store.read("T").collect()] == [(1, 2)]
    first = store.write_version(saved, "V")
    second = store.write_version(first, "V")
    assert store.versions("V") == [1, 2] and second.count() == 1


def test_line_files_are_numbered_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2,3.0,4\n\n5,6,7.0,8\n")
    (tmp_path / "b.csv").write_text("x\ny\n")
    got = sorted((r.src.rsplit("/", 1)[-1], r.line_no, r.value)
                 for r in lp_files.read_line_files(spark, str(tmp_path)).collect())
    assert got == [("a.csv", 1, "1,2,3.0,4"), ("a.csv", 2, ""), ("a.csv", 3, "5,6,7.0,8"),
                   ("b.csv", 1, "x"), ("b.csv", 2, "y")]
    loaded = lp.load_ratings(lp_files.read_line_files(spark, str(tmp_path / "a.csv"))).collect()
    assert [(r.uid, r.mid) for r in sorted(loaded)] == [(1, 2), (5, 6)]


def test_view_names_match_in_any_case(spark):
    from marquee.operators.views import select_from_view

    df = spark.createDataFrame([(1, 4)], "mid long, count long")
    assert select_from_view(df, "MovieVO", "SELECT * FROM movieVO").collect()[0]["count"] == 4


def test_split_write_of_an_empty_table_reads_back_empty(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    empty = spark.createDataFrame([], "src string, line_no long, value string, reason string, mid long")
    accepted, rejected = store.overwrite_split(empty, "T", F.col("reason").isNull(), ["mid"],
                                               ["src", "line_no", "value", "reason"])
    assert accepted.count() == 0 and rejected.count() == 0
    assert accepted.columns == ["mid"]


def test_partitioned_and_versioned_writes_of_empty_tables_read_back(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    empty = spark.createDataFrame([], "rowkey string, family string, qualifier string, value string")
    assert store.overwrite(empty, "cells", partition_by=["family"]).count() == 0
    assert store.write_version(empty, "versions", partition_by=["family"]).count() == 0
