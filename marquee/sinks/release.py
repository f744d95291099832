"""Comma-separated dataset files that other tools read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.sinks.store import Store

# Fields are quoted where they need it, with inner quotes doubled; nothing is trimmed, and an empty text is no null.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "\0"}


def write_release(store: Store, name: str, tables: dict[str, DataFrame], order: dict[str, list[str]]) -> str:
    """Write all tables as CSV files under the next version of ``name``, each globally sorted by
    its ``order``, and return the version's folder. The version counts only once all its tables
    are whole, so readers never see numbers of one release beside those of another."""
    versions = store.versions(name)
    folder = store.version_path(name, (versions[-1] + 1) if versions else 1)
    for table, df in tables.items():
        keys = order[table]
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder}/{table}")
    store.commit_version(folder)
    return folder


def read_release(store: Store, folder: str, table: str, schema: str) -> DataFrame:
    """A table of a release; quoted fields may hold line breaks."""
    return store.spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(f"{folder}/{table}")
