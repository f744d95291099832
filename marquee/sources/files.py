"""Raw delimited text files as line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """``src, line_no, value`` for every line of the text files under ``path``,
    the shape the parsers in ``sources.lines`` take.

    ``line_no`` is the 1-based position within the file: Spark reads a
    file's splits in order and ``monotonically_increasing_id`` grows with
    the split index and the row, so numbering by it within each file follows
    the file's own order. Numbering sorts each file's lines in one task,
    which bounds the cost by the largest file, not by the whole input.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("src"), F.monotonically_increasing_id().alias("_pos"), "value")
    order = Window.partitionBy("src").orderBy("_pos")
    return lines.select("src", F.row_number().over(order).cast("bigint").alias("line_no"), "value")
