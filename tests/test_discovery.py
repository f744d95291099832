"""Search, content similarity, trends, the published dataset, model selection and cell
history on small hand-made tables."""

from __future__ import annotations

import csv
import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.operators import cells, release
from marquee.schemas import MOVIE_COLUMNS
from marquee.sinks.release import read_release, write_release
from marquee.sinks.store import Store
from tests.conftest import data_dir


def at(month: int, day: int = 5) -> int:
    return int(datetime.datetime(month // 100, month % 100, day, tzinfo=datetime.timezone.utc).timestamp())


@pytest.fixture
def catalog(spark):
    rows = [{"mid": 1, "name": "Émile (1999)", "genres": "Drama|War", "actors": "A. B|C", "directors": "D"},
            {"mid": 2, "name": "Émile II (2001)", "genres": "Drama", "actors": "C", "directors": ""},
            {"mid": 3, "name": "Star stars 七人", "genres": "(no genres listed)", "actors": "", "directors": ""}]
    schema = ", ".join(f"{name} {'long' if name == 'mid' else 'string'}" for name in MOVIE_COLUMNS)
    return spark.createDataFrame([tuple(row.get(name, "") for name in MOVIE_COLUMNS) for row in rows], schema)


def rated(spark, rows):
    return spark.createDataFrame([(uid, mid, 3.0, at(month)) for uid, mid, month in rows], "uid long, mid long, score double, timestamp long")


ODD_TEXTS = ["a,b", 'say "x"', "line\nbreak", "cr\rhere", "both\r\nx", " lead", "trail ", "", "\\", '\\"', '"', "é中", "x\n"]


def test_released_files_read_back_exactly(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    tags = spark.createDataFrame([(k % 3, k, text) for k, text in enumerate(ODD_TEXTS)], "userId long, movieId long, tag string")
    for _ in range(2):
        folder = write_release(store, "dataset", {"tags": tags}, {"tags": ["userId", "movieId"]})
    assert store.versions("dataset") == [1, 2]
    assert {row.movieId: row.tag for row in read_release(store, folder, "tags", "userId long, movieId long, tag string").collect()} == dict(enumerate(ODD_TEXTS))
    by_hand = []
    for file in sorted(Path(folder, "tags").glob("*.csv")):
        with open(file, encoding="utf-8", newline="") as lines:
            rows = list(csv.reader(lines))
        assert rows[0] == ["userId", "movieId", "tag"]
        by_hand += [(int(user), int(movie), tag) for user, movie, tag in rows[1:]]
    assert by_hand == sorted((k % 3, k, text) for k, text in enumerate(ODD_TEXTS))


def test_user_numbers_are_one_to_one_and_random(spark, tmp_path):
    users = spark.range(5000).select((F.col("id") * 7).alias("uid"))
    numbers = []
    for run in range(2):
        release.draw_lots(users).write.parquet(f"{tmp_path}/{run}")
        numbers.append({row.uid: row.userId for row in release.user_numbers(spark.read.parquet(f"{tmp_path}/{run}")).collect()})
    assert all(sorted(found.values()) == list(range(1, 5001)) for found in numbers)
    assert numbers[0] != numbers[1]


def test_only_active_users_and_usable_scores_are_released(spark, catalog):
    rows = [(1, 1, 3.0, 5), (1, 2, 3.5, 5), (1, 3, 3.3, 5), (2, 1, 3.0, 5), (2, 9, 3.0, 5)]
    current = spark.createDataFrame(rows, "uid long, mid long, score double, timestamp long")
    assert sorted(map(tuple, release.released_ratings(current, catalog, least=2).collect())) == rows[:2]


def test_cell_history_equals_replaying_the_log(spark):
    stored = [("r", "f", "q", "a", 1), ("r", "f", "q", "b", 5), ("r", "f", "p", "", 2)]
    log = [("r", "f", "q", None, 7, "put"), ("r", "f", "q", "c", 9, "put"), ("r", "f", "q", "d", 9, "put"), ("r", "f", "p", None, 9, "delete"),
           ("r", "f", "p", "x", 9, "put"), ("r", "f", "p", "y", 12, "put"), ("r", "f", "p", "y", 12, "put"), ("s", "f", "q", None, 8, "delete")]
    history = cells.cell_history(spark.createDataFrame(stored, "rowkey string, family string, qualifier string, value string, ts long"),
                                 spark.createDataFrame(log, "rowkey string, family string, qualifier string, value string, seq long, op string")).persist()
    actions = [(time, 0, value or "", value, (row, family, name)) for row, family, name, value, time in stored]
    actions += [(time, 1 + (op == "delete"), value or "", value, (row, family, name)) for row, family, name, value, time, op in log]
    for moment in range(14):
        table = {}
        for time, force, _, value, key in sorted(actions, key=lambda action: action[:3]):
            if time <= moment:
                table.pop(key, None) if force == 2 else table.update({key: value})
        assert {tuple(row)[:3]: row.value for row in cells.cells_as_of(history, moment).collect()} == table, moment
