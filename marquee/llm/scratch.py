"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. A session without one gets a
    temporary folder if it runs on a single machine; a cluster must name one."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-text-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` texts at a time to Python in this session's jobs: documents
    are much longer than the rows that Spark's default of 10,000 is made for."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(setting))
    if not 0 < current <= rows:
        spark.conf.set(setting, rows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it
    back: later steps neither repeat the work nor depend on the executors that
    did it."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/text-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
