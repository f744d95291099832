"""What a task or a disk holds must not grow with the input."""

from __future__ import annotations

import re
import tempfile
from marquee.operators import ratings as rat


def _tasks(df) -> list[int]:
    """Partition counts that the plan of ``df`` fixes."""
    return [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())]


def _stored_ratings(spark):
    path = tempfile.mkdtemp(prefix="ratings-")
    spark.range(3000).selectExpr("id % 50 AS uid", "id % 61 AS mid", "3.0D AS score", "id * 40000 AS timestamp").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_daily_volume_counts_lines_users_and_movies(spark):
    rows = [(1, 1, 3.0, 10), (1, 1, 3.0, 10), (1, 2, 3.0, 20), (2, 2, 3.0, 86_399), (2, 2, 3.0, 86_400)]
    found = rat.daily_rating_volume(spark.createDataFrame(rows, "uid long, mid long, score double, timestamp long")).collect()
    assert sorted((str(row.day), *row[1:]) for row in found) == [("1970-01-01", 4, 2, 2), ("1970-01-02", 1, 1, 1)]
