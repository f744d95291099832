"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from marquee.operators import ratings as rat
from marquee.plans import cells, statistics, tags, text, validation
from marquee.plans.data_folder import DataFolder
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [
    statistics.rating_counts, statistics.average_scores, statistics.monthly_top_movies,
    statistics.latest_user_ratings, statistics.genre_top_movies, statistics.user_genre_preferences,
    tags.tags_per_movie, tags.top_tags_per_movie, cells.cells_to_rows, cells.apply_cell_mutations,
    text.word_count, validation.late_rating_lines,
])
def test_jvm_only_jobs_have_no_python_nodes(spark, job):
    plan = physical(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_counts_aggregate_before_the_shuffle(spark):
    plan = physical(statistics.rating_counts(spark, data_dir("sf0.001")))
    assert "partial_count" in plan
    assert plan.index("Exchange hashpartitioning(mid") < plan.index("partial_count")


def test_per_group_top_lists_limit_before_the_shuffle(spark):
    df = statistics.genre_top_movies(spark, data_dir("sf0.001"))
    df.collect()
    plan = physical(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_thirty_is_a_single_top_k(spark):
    plan = physical(statistics.high_scorers_sorted(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_filter_on_a_stored_table_reaches_the_scan(spark, tmp_path):
    counts = rat.rating_counts(DataFolder(spark, data_dir("sf0.001")).ratings())
    counts.write.parquet(str(tmp_path / "counts"))
    stored = spark.read.parquet(str(tmp_path / "counts"))
    plan = physical(rat.frequently_rated_movies(stored))
    assert "PushedFilters: [IsNotNull(count), GreaterThan(count,3)]" in plan


def test_family_scan_pushes_the_family_filter(spark):
    plan = physical(cells.scan_family_column(spark, data_dir("sf0.001")))
    assert "EqualTo(family,author)" in plan


def test_scans_read_only_the_columns_used(spark):
    plan = physical(text.word_count(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<text:string>" in plan
    plan = physical(statistics.rating_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<src:string,line_no:bigint,value:string>" in plan


def test_no_join_carries_a_hint(spark):
    for job in (statistics.user_genre_preferences, tags.movies_with_tags, statistics.genre_rating_summary):
        assert "hint" not in optimized(job(spark, data_dir("sf0.001"))).lower()
