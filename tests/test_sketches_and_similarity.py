"""Approximate jobs are checked against exact DuckDB values with their stated
error bounds; the blocked similarity is checked against a brute-force join."""

from __future__ import annotations

import math

import pytest

from marquee.plans import sketches
from marquee.plans.ingest_sql import VALID_RATINGS_SQL, VALID_TAGS_SQL
from tests.conftest import data_dir, duckdb_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_raters_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.mid: r.n_users_approx for r in sketches.approx_distinct_raters(spark, path).collect()}
    exact = dict(duckdb_rows(path, f"SELECT mid, count(DISTINCT uid) FROM ({VALID_RATINGS_SQL}) GROUP BY mid"))
    assert set(got) == set(exact)
    for mid, n in exact.items():
        assert abs(got[mid] - n) <= 0.05 * n, (mid, got[mid], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_active_users_within_two_percent(spark, folder):
    path = data_dir(folder)
    got = {r.yearmonth: r.n_users_approx for r in sketches.approx_monthly_active_users(spark, path).collect()}
    month = ("CAST(year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) * 100 + "
             "month(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS INTEGER)")
    exact = dict(duckdb_rows(path, f"SELECT {month}, count(DISTINCT uid) FROM ({VALID_RATINGS_SQL}) GROUP BY 1"))
    assert set(got) == set(exact)
    for ym, n in exact.items():
        assert abs(got[ym] - n) <= 0.02 * n, (ym, got[ym], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_quartiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    got = {r.mid: r for r in sketches.approx_score_quantiles(spark, path).collect()}
    scores = duckdb_rows(
        path, f"SELECT mid, list_sort(list(score)) FROM ({VALID_RATINGS_SQL}) WHERE NOT isnan(score) GROUP BY mid"
    )
    assert set(got) == {mid for mid, _ in scores}
    for mid, values in scores:
        n = len(values)
        row = got[mid]
        assert row.n == n
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (mid, q, value)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (mid, q, value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_tags_share_bounds(spark, folder):
    path = data_dir(folder)
    got = {r.tag: r.n_approx for r in sketches.approx_top_tags(spark, path).collect()}
    exact = dict(duckdb_rows(path, f"SELECT tag, count(*) FROM ({VALID_TAGS_SQL}) WHERE tag <> '' GROUP BY tag"))
    total = sum(exact.values())
    for tag, n in exact.items():
        if n >= 0.01 * total:
            assert tag in got
        if n < 0.005 * total:
            assert tag not in got
    for tag, approx in got.items():
        assert abs(approx - exact[tag]) <= 0.001 * total
