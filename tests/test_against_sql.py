"""Every job with a DuckDB statement of its result is compared with it, on the
mid-size data folder (sf0.01) and on the folder of odd rows (nulls, repeats)."""

from __future__ import annotations

import pytest

from marquee.plans import cells, collections, collections_sql, ingest, ingest_sql
from marquee.plans import  statistics, statistics_sql, tags, text
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

COLLECTION_CASES = {
    "scan_typed_collection": (collections.scan_typed_collection, collections_sql.TYPED_MOVIE_DOCUMENTS_SQL),
    "scan_declared_schema": (collections.scan_declared_schema, collections_sql.DECLARED_COUNT_RECORDS_SQL),
    "scan_inferred_collection": (collections.scan_inferred_collection, collections_sql.INFERRED_COUNT_DOCUMENTS_SQL),
    "read_stored_counts": (collections.read_stored_counts, collections_sql.FREQUENT_STORED_COUNTS_SQL),
    "stale_count_check": (collections.stale_count_check, collections_sql.STALE_COUNT_CHECK_SQL),
    "duplicate_document_mids": (collections.duplicate_document_mids, collections_sql.DUPLICATE_DOCUMENT_MIDS_SQL),
    "merge_catalog_into_collection": (collections.merge_catalog_into_collection, collections_sql.MERGED_CATALOG_SQL),
    "catalog_diff": (collections.catalog_diff, collections_sql.CATALOG_DIFF_SQL),
    "export_search_documents": (collections.export_search_documents, collections_sql.MOVIE_SEARCH_DOCUMENTS_SQL),
    "movies_to_cells": (cells.movies_to_cells, collections_sql.MOVIE_DOCUMENT_CELLS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(COLLECTION_CASES))
def test_collection_job_matches_sql(spark, name, folder):
    job, sql = COLLECTION_CASES[name]
    path = data_dir(folder)
    actual = job(spark, path).collect()
    expected = duckdb_rows(path, sql)
    assert_same_rows(actual, expected)

STORED_CASES = {
    "store_rating_counts": (collections.store_rating_counts, statistics_sql.RATING_COUNTS_SQL),
    "select_from_view": (collections.select_from_view, statistics_sql.RATING_COUNTS_SQL),
    "save_result_table": (collections.save_result_table, statistics_sql.AVERAGE_SCORES_SQL),
    "genre_top_movies_nested": (statistics.genre_top_movies_nested, statistics_sql.GENRE_TOP_MOVIES_NESTED_SQL),
    "hot_movie_statistics": (collections.hot_movie_statistics, statistics_sql.LOWEST_HIGH_SCORERS_SQL),
    "cluster_by_key": (ingest.cluster_by_key, ingest_sql.VALID_RATINGS_SQL),
    "append_rating_files": (ingest.append_rating_files, ingest_sql.POSITIONED_RATINGS_SQL),
    "load_movie_data": (ingest.load_movie_data, ingest_sql.LOAD_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(STORED_CASES))
def test_stored_job_matches_sql(spark, name):
    job, sql = STORED_CASES[name]
    path = data_dir("sf0.01")
    assert_same_rows(job(spark, path).collect(), duckdb_rows(path, sql))
