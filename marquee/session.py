"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins and partition
# counts from runtime sizes, splits skewed join partitions, and coalesces
# small shuffle partitions; input splits and shuffle partitions aim at a few
# hundred megabytes so a task's data fits executor memory with room to spill.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(app_name: str = "marquee", shuffle_partitions: int | None = None,
            checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """A session builder with ``SCALE_SETTINGS``. ``shuffle_partitions`` is
    the initial shuffle width (AQE coalesces it down at runtime); size it to
    about the largest shuffle's bytes / 256 MB. ``checkpoint_dir`` must be
    shared storage that every executor reaches."""
    b = SparkSession.builder.appName(app_name)
    for key, value in SCALE_SETTINGS.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return b
