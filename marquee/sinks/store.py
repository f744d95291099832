"""A store: a folder of named tables on a shared file system.

Stands in for the document and wide-column databases of a serving stack with
file-backed tables that every executor can reach. Writes are whole-table
replacements or new table versions; nothing is updated in place.

The root comes from the session: ``marquee.store.root`` when set (the stable
location a deployment names, whose tables and stream checkpoints outlive the
session), else a folder per Spark application under ``marquee-store`` in
``spark.checkpoint.dir``, the shared folder the cluster names for lineage
cuts, so concurrent applications never write over each other. A store never
chooses a machine-local folder.
"""

from __future__ import annotations

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_ROOT_CONF = "marquee.store.root"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_VERSION_DIR = re.compile(r"^v(\d{6,})$")


class StoreNotConfigured(RuntimeError):
    """Neither a store root nor a checkpoint folder is set on the session."""


class TargetIsInput(RuntimeError):
    """A write would replace a table that the written DataFrame reads from."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, from the session settings."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise StoreNotConfigured(
            f"set {STORE_ROOT_CONF} or {CHECKPOINT_DIR_CONF} to a folder shared by all executors"
        )
    return f"{checkpoint.rstrip('/')}/marquee-store/{spark.sparkContext.applicationId}"


def _comparable(uri: str) -> str:
    """A fully qualified location with its escapes decoded and ``file:///x`` as ``file:/x``."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(uri))


class Store:
    """Named tables under one root folder, written with Spark's file writers."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})

    @classmethod
    def for_data_folder(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> "Store":
        """The store of one data folder: a sub-folder of the shared root named
        after the dataset folder, so stores of different inputs never mix."""
        digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        base = re.sub(r"[^A-Za-z0-9._-]", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
        return cls(spark, f"{shared_root(spark)}/{base}-{digest}", fmt)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- whole-table replacement -------------------------------------------
    def _refuse_own_input(self, df: DataFrame, target: str) -> None:
        fs, path = self._fs(target)
        prefix = _comparable(fs.makeQualified(path).toUri().toString()).rstrip("/") + "/"
        for source in df.inputFiles():
            if _comparable(source).startswith(prefix):
                raise TargetIsInput(f"refusing to overwrite {target}: the DataFrame reads {source}")

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                  fmt: str | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the table read back.

        Refuses, before deleting anything, when ``df`` reads from the target:
        Spark would delete the input files and then fail half-way.
        """
        target = self.path(name)
        self._refuse_own_input(df, target)
        writer = df.write.mode("overwrite").format(fmt or self.fmt).options(**self.options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        if partition_by:
            # An empty result writes no partition folders; the known schema still reads back.
            return self.spark.read.schema(df.schema).format(fmt or self.fmt).options(**self.options).load(target)
        return self.read(name, fmt=fmt)

    def overwrite_split(self, df: DataFrame, name: str, accepted: Column, accepted_columns: list[str],
                        rejected_columns: list[str], shared_columns: list[str] = ()) -> tuple[DataFrame, DataFrame]:
        """Replace table ``name`` with ``df`` in one pass, partitioned by
        ``status``: accepted rows keep ``accepted_columns``, rejected rows keep
        ``rejected_columns``, both keep ``shared_columns``; every other cell is
        NULL, which Parquet stores almost for free. Returns the accepted and
        the rejected rows read back; each read prunes to its partition."""
        status = F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected"))
        ordered = list(dict.fromkeys([*shared_columns, *accepted_columns, *rejected_columns]))
        staged = df.select(
            status.alias("status"),
            *[F.col(c) if c in shared_columns
              else F.when(accepted, F.col(c)).alias(c) if c in accepted_columns
              else F.when(~accepted, F.col(c)).alias(c)
              for c in ordered],
        )
        target = self.path(name)
        self._refuse_own_input(staged, target)
        staged.write.mode("overwrite").format(self.fmt).options(**self.options).partitionBy("status").save(target)
        # The written schema is known, so an empty table (no partitions) reads back too.
        table = self.spark.read.schema(staged.schema).format(self.fmt).options(**self.options).load(target)
        return (table.where(F.col("status") == "accepted").select(*shared_columns, *accepted_columns),
                table.where(F.col("status") == "rejected").select(*shared_columns, *rejected_columns))

    def read(self, name: str, fmt: str | None = None) -> DataFrame:
        return self.spark.read.format(fmt or self.fmt).options(**self.options).load(self.path(name))

    def exists(self, name: str) -> bool:
        fs, path = self._fs(self.path(name))
        return fs.exists(path)

    def is_whole(self, name: str) -> bool:
        """Whether the last write of table ``name`` ran to its end."""
        return self.exists(f"{name}/_SUCCESS")

    # -- versioned tables ---------------------------------------------------
    def _fs(self, location: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self, name: str, after: int = -1) -> list[int]:
        """Committed versions (those with ``_SUCCESS``) of a versioned table, from ``after`` + 1 on."""
        fs, path = self._fs(self.path(name))
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            match = _VERSION_DIR.match(status.getPath().getName())
            if match and int(match.group(1)) > after and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(match.group(1)))
        return sorted(found)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/v{version:06d}"

    def commit_version(self, folder: str) -> None:
        """Mark a version that consists of several folders as whole."""
        fs, path = self._fs(f"{folder}/_SUCCESS")
        fs.create(path, True).close()

    def read_current(self, name: str) -> DataFrame | None:
        versions = self.versions(name)
        if not versions:
            return None
        return self.spark.read.format(self.fmt).load(self.version_path(name, versions[-1]))

    def write_version(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name``, never over an existing
        version (so never over its own input), and return it read back. A
        version without ``_SUCCESS`` from an interrupted run is ignored and
        replaced."""
        versions = self.versions(name)
        target = self.version_path(name, (versions[-1] + 1) if versions else 1)
        writer = df.write.mode("overwrite").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return self.spark.read.schema(df.schema).format(self.fmt).load(target)
