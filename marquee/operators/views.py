"""Querying a DataFrame by name with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def select_from_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``view`` and run ``sql`` over it.
    View names resolve in any letter case, so ``MovieVO`` answers to
    ``movieVO``. The query is planned together with ``df``: filters and
    projections in ``sql`` still reach ``df``'s scan."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
