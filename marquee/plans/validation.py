"""Validation reports over the parsed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as cat
from marquee.operators import ratings as rat
from marquee.plans.data_folder import DataFolder


def conflicting_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog mids whose valid lines disagree in content."""
    return cat.conflicting_movie_lines(DataFolder(spark, data_dir).movies(keep_position=True))


def repeated_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ratings delivered more than once."""
    return rat.repeated_rating_lines(DataFolder(spark, data_dir).ratings())


def late_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines dated in an earlier month than their file."""
    return rat.late_rating_lines(DataFolder(spark, data_dir).ratings(keep_position=True))


def suspicious_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with NaN, off-grid scores or far-future timestamps."""
    return rat.suspicious_ratings(DataFolder(spark, data_dir).ratings(keep_position=True))


def ratings_for_unknown_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings whose mid no catalog line defines."""
    ds = DataFolder(spark, data_dir)
    return cat.unknown_movie_ratings(ds.ratings(), ds.movies())


def tags_for_unknown_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tag applications whose mid no catalog line defines."""
    ds = DataFolder(spark, data_dir)
    return cat.unknown_movie_tags(ds.tags(), ds.movies())
