"""Text and list jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.pairs import all_pairs as product
from marquee.operators.text import word_count as count_words
from marquee.plans.data_folder import DataFolder


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of space-separated tokens over the lines of every document."""
    return count_words(DataFolder(spark, data_dir).table("documents"), "text")


def all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a region key and a supplier balance, as doubles."""
    ds = DataFolder(spark, data_dir)
    return product(ds.table("region").select("r_regionkey"), ds.table("supplier").select("s_acctbal"))
