"""Shared fixtures: one local Spark session, the test data folders, and
helpers to compare a DataFrame with rows or with a DuckDB statement."""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("marquee.store.root", os.path.join(scratch, "store"))
    yield session
    session.stop()


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def normalized(rows) -> list:
    out = [tuple(_norm_value(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def duckdb_rows(folder: str, sql: str, tables: list[str] | None = None) -> list:
    import duckdb

    con = duckdb.connect()
    names = tables or [p[: -len(".parquet")] for p in os.listdir(folder) if p.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected) -> None:
    a, e = normalized(actual), normalized(expected)
    if a != e:
        sa, se = set(a), set(e)
        only_a = [r for r in a if r not in se][:5]
        only_e = [r for r in e if r not in sa][:5]
        raise AssertionError(
            f"row mismatch: {len(a)} actual vs {len(e)} expected\n"
            f"only in actual: {only_a}\nonly in expected: {only_e}"
        )
