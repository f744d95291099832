"""Typed views of one data folder, shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.catalog import current_catalog
from marquee.sinks.store import Store
from marquee.sources import lines as line_parsers
from marquee.sources.tables import read_table


# Columns the jobs read from each table; a scan reads nothing else.
TABLE_COLUMNS = {
    "movie_lines": ["src", "line_no", "value"],
    "rating_lines": ["src", "line_no", "value"],
    "tag_lines": ["src", "line_no", "value"],
    "movie_docs": ["doc"],
    "stored_counts": ["doc"],
    "author_cells": ["rowkey", "family", "qualifier", "value", "ts"],
    "cell_mutations": ["rowkey", "family", "qualifier", "value", "seq", "op"],
    "documents": ["text"],
    "region": ["r_regionkey"],
    "supplier": ["s_acctbal"],
}

# A line is identified by its file and position; equal keys are copies.
LINE_KEY = ["src", "line_no"]

SPREAD_TABLES = {"movie_lines", "rating_lines", "tag_lines", "movie_docs", "stored_counts", "documents"}


class DataFolder:
    """The raw tables of a data folder and the typed rows parsed from them.

    Nothing here runs a job: every property is a lazy DataFrame, so each job
    plans its own scan and Catalyst prunes the columns it does not use.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """The ``columns`` of a table (default: the columns the jobs use).

        Tables whose rows need costly per-row work (parsing text lines or JSON,
        tokenizing) are spread over all task slots when they arrive in fewer
        splits; the others go straight to their first keyed shuffle."""
        wanted = columns or TABLE_COLUMNS.get(name)
        keys = LINE_KEY if wanted and set(LINE_KEY) <= set(wanted) else None
        return read_table(self.spark, self.data_dir, name, wanted, spread=name in SPREAD_TABLES, spread_keys=keys)

    @cached_property
    def store(self) -> Store:
        return Store.for_data_folder(self.spark, self.data_dir)

    def movies(self, keep_position: bool = False) -> DataFrame:
        return line_parsers.load_movies(self.table("movie_lines"), keep_position)

    def ratings(self, keep_position: bool = False) -> DataFrame:
        return line_parsers.load_ratings(self.table("rating_lines"), keep_position)

    def tags(self, keep_position: bool = False) -> DataFrame:
        return line_parsers.load_tags(self.table("tag_lines"), keep_position)

    def catalog(self) -> DataFrame:
        """Current catalog: one row per mid from its latest valid line."""
        return current_catalog(self.movies(keep_position=True))
