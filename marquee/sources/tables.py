"""Tables of a data folder: one Parquet dataset per table, ``<dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread_small_input(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has task
    slots (one unsplittable file, say) over all slots, so parsing and
    tokenizing run in parallel.

    Rows are hash-partitioned on ``keys`` (default: all their columns):
    deterministic, so a retried task after a lost executor sees the same
    rows, without the sort a round-robin repartition needs for that
    guarantee. Short key columns keep the hashing cheap.

    A large table already scans as many splits and is returned unchanged:
    no extra shuffle of raw input at scale. Only the split count is read;
    no job runs. The hash covers every column of ``df``, so select the
    columns a job needs before spreading; filters still reach the scan.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, *(keys or df.columns))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               spread: bool = True, spread_keys: list[str] | None = None) -> DataFrame:
    """Read ``columns`` (default: all) of one table of a data folder; the
    Parquet scan reads only those columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return spread_small_input(df, spread_keys) if spread else df
