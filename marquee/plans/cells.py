"""Wide-column jobs: movies to cells, author cells decoded, scanned, dumped
and mutated in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import cells as cell_ops
from marquee.plans.data_folder import DataFolder
from marquee.schemas import CELL_KEY, MOVIE_CELL_FAMILIES
from marquee.sinks.cells import CellTable
from marquee.sinks.layout import write_sorted_version
from marquee.sources import documents as docs


def _author_cells(ds: DataFolder) -> DataFrame:
    """Newest version of each exported author cell."""
    return cell_ops.current_cells(ds.table("author_cells"))


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalog movies as text cells in families info, people, extra,
    written partitioned by family and read back."""
    ds = DataFolder(spark, data_dir)
    cells = cell_ops.rows_to_cells(ds.catalog(), "mid", MOVIE_CELL_FAMILIES)
    return ds.store.overwrite(cells, "movie_cells", partition_by=["family"]).select(*CELL_KEY, "value")


def movies_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored Movie documents into cell table MovieDB; per mid the
    document with the greatest _id supplies the row. Cells of other row keys
    already stored are kept."""
    ds = DataFolder(spark, data_dir)
    movies = cat.latest_documents(docs.scan_typed_collection(ds.table("movie_docs")))
    cells = cell_ops.rows_to_cells(movies, "mid", MOVIE_CELL_FAMILIES)
    table = CellTable(ds.store, "MovieDB").create_if_absent(list(MOVIE_CELL_FAMILIES))
    return table.put_rows(cells)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide author row per row key from the newest cell versions.

    Two keyed aggregations: newest version per cell (versions of a cell are
    combined inside each task before the shuffle), then one row per key from
    at most one value per column, so even a row key with a huge number of
    cell versions never reaches one task as raw rows."""
    ds = DataFolder(spark, data_dir)
    return cell_ops.cells_to_rows(_author_cells(ds))


def scan_family_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """author:name of every row key having cells in family author."""
    ds = DataFolder(spark, data_dir)
    cells = cell_ops.current_cells(ds.table("author_cells").where(F.col("family") == "author"))
    return cell_ops.scan_family_column(cells, "author", "name")


def dump_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current author cell as one labelled ``line``, also written as text.
    The returned rows are the computed ones: a value with a line break stays whole."""
    ds = DataFolder(spark, data_dir)
    lines = cell_ops.dump_cells(_author_cells(ds))
    ds.store.overwrite(lines, "cora_dump", fmt="text")
    return lines


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the put mutations to the author cells as a new table version."""
    ds = DataFolder(spark, data_dir)
    result = cell_ops.upsert_cells(_author_cells(ds), ds.table("cell_mutations"))
    return ds.store.write_version(result, "cora_upserted")


def delete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the cells named by delete mutations, as a new table version."""
    ds = DataFolder(spark, data_dir)
    result = cell_ops.delete_cells(_author_cells(ds), ds.table("cell_mutations"))
    return ds.store.write_version(result, "cora_deleted")


def apply_cell_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole put/delete log, writing the new state as a version."""
    ds = DataFolder(spark, data_dir)
    result = cell_ops.apply_cell_mutations(_author_cells(ds), ds.table("cell_mutations"))
    return ds.store.write_version(result, "cora_mutated")


def latest_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each cell with its number of distinct versions."""
    return cell_ops.newest_versions(DataFolder(spark, data_dir).table("author_cells"))


def cell_qualifier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census per (family, qualifier) of the author table."""
    return cell_ops.cell_qualifier_counts(DataFolder(spark, data_dir).table("author_cells"))


def authors_per_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors per conference value of the decoded author rows."""
    return cell_ops.authors_per_conference(cells_to_rows(spark, data_dir))


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every author cell with the time it held, stored as a new version of
    author_cell_history; ``marquee.operators.cells.cells_as_of`` reads it as of any moment."""
    ds = DataFolder(spark, data_dir)
    history = cell_ops.cell_history(ds.table("author_cells"), ds.table("cell_mutations"))
    return write_sorted_version(ds.store, history, "author_cell_history", [*CELL_KEY, "valid_from"])
