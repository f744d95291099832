"""Tag jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import tags as tag_ops
from marquee.plans.data_folder import DataFolder


def tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, its distinct tags joined by '|'."""
    return tag_ops.tags_per_movie(DataFolder(spark, data_dir).tags())


def movies_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid catalog line's movie with its tag string."""
    ds = DataFolder(spark, data_dir)
    return tag_ops.movies_with_tags(ds.movies(), tag_ops.tags_per_movie(ds.tags()))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, movies and users per distinct tag."""
    return tag_ops.tag_counts(DataFolder(spark, data_dir).tags())


def top_tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, its five most applied tags."""
    return tag_ops.top_tags_per_movie(DataFolder(spark, data_dir).tags())
