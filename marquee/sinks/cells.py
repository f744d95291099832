"""The wide-column cell store: a table of families holding sparse cells.

A cell table lives in a store folder as versions of
``rowkey, family, qualifier, value`` partitioned by family, so a scan of one
family reads only that family's files. Its families are recorded when the
table is created. Writing rows replaces the cells of the written row keys and
keeps every other row, as a put of whole rows would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.schemas import CELL_KEY
from marquee.sinks.store import Store


class UnknownFamily(ValueError):
    """Cells name a family the table was not created with."""


class CellTable:
    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name

    @property
    def _families_name(self) -> str:
        return f"{self.name}/_families"

    def create_if_absent(self, families: list[str]) -> "CellTable":
        """Create the table with ``families`` unless it exists already."""
        if not self.store.is_whole(self._families_name):
            spark = self.store.spark
            spark.createDataFrame([(f,) for f in families], "family string").write.mode(
                "overwrite").parquet(self.store.path(self._families_name))
        return self

    def families(self) -> DataFrame:
        return self.store.spark.read.parquet(self.store.path(self._families_name))

    def current(self) -> DataFrame | None:
        return self.store.read_current(f"{self.name}/cells")

    def put_rows(self, cells: DataFrame) -> DataFrame:
        """Write ``cells`` as whole rows: the new table version holds them plus
        every stored cell of row keys not written. Returns the written cells
        as stored. Cells of a family the table lacks are refused."""
        unknown = cells.select("family").distinct().join(self.families(), "family", "left_anti")
        if not unknown.isEmpty():
            names = [r.family for r in unknown.limit(20).collect()]
            raise UnknownFamily(f"table {self.name} has no families {names}")
        existing = self.current()
        merged = cells.select(*CELL_KEY, "value")
        if existing is not None:
            kept = existing.select(*CELL_KEY, "value").join(
                cells.select("rowkey").distinct(), "rowkey", "left_anti"
            )
            merged = merged.unionByName(kept)
        stored = self.store.write_version(merged, f"{self.name}/cells", partition_by=["family"])
        written = cells.select("rowkey").distinct()
        return stored.join(written, "rowkey", "left_semi").select(*CELL_KEY, "value")
