"""Approximate statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import sketches
from marquee.plans.data_folder import DataFolder


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per movie (well within a 5% relative bound)."""
    return sketches.approx_distinct_raters(DataFolder(spark, data_dir).ratings())


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per UTC month (well within a 2% relative bound)."""
    return sketches.approx_monthly_active_users(DataFolder(spark, data_dir).ratings())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie score quartiles within a rank error of 1% of its ratings."""
    return sketches.approx_score_quantiles(DataFolder(spark, data_dir).ratings())


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags applied on at least 1% of the non-empty tag lines."""
    return sketches.frequent_tags(DataFolder(spark, data_dir).tags())
