"""Cartesian product of two value lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def all_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair ``(a, b)`` of a left row and a right row, duplicates kept.

    ``left`` and ``right`` each have one column. Spark replicates a side that
    is small and otherwise multiplies partition by partition.
    """
    a = left.select(F.col(left.columns[0]).cast("double").alias("a"))
    b = right.select(F.col(right.columns[0]).cast("double").alias("b"))
    return a.crossJoin(b)
