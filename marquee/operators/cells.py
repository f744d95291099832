"""Wide-column cell tables as DataFrames.

A cell table has one row per cell: ``rowkey, family, qualifier, value`` (all
strings), optionally with a version time ``ts``. Row keys compare as exact
text: '5' and '00000005' are different rows. Every operator returns a new
DataFrame; merges are joins on the cell key, so the store is never updated in
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.schemas import AUTHOR_CELL_COLUMNS, CELL_KEY

DEFAULT_DUMP_TEMPLATE = "rowkey:%s,family:%s,column:%s,value:%s"


def newest_versions(versioned_cells: DataFrame) -> DataFrame:
    """One row per cell: ``rowkey, family, qualifier, value, ts`` of its
    greatest ``ts``, and ``n_versions`` (distinct ts; exact repeats once)."""
    return (
        versioned_cells.groupBy(*CELL_KEY)
        .agg(
            F.max(F.struct("ts", "value")).alias("_newest"),
            F.count_distinct("ts").alias("n_versions"),
        )
        .select(*CELL_KEY, "_newest.value", "_newest.ts", "n_versions")
    )


def current_cells(versioned_cells: DataFrame) -> DataFrame:
    """The newest version of each cell: ``rowkey, family, qualifier, value``."""
    newest = F.max(F.struct("ts", "value"))
    return versioned_cells.groupBy(*CELL_KEY).agg(newest.alias("_n")).select(*CELL_KEY, "_n.value")


def rows_to_cells(rows: DataFrame, key: str, families: dict[str, list[str]]) -> DataFrame:
    """Unpivot wide rows into cells: row key ``key`` as text, one cell per
    (family, column) of the layout whose value is not NULL; '' is a cell.
    Columns of the layout absent from ``rows`` give no cells."""
    present = set(rows.columns)
    entries = [
        F.struct(F.lit(family).alias("family"), F.lit(column).alias("qualifier"),
                 F.col(column).cast("string").alias("value"))
        for family, columns in families.items()
        for column in columns
        if column in present
    ]
    return (
        rows.select(F.col(key).cast("string").alias("rowkey"), F.explode(F.array(*entries)).alias("_c"))
        .select("rowkey", "_c.family", "_c.qualifier", "_c.value")
        .where(F.col("value").isNotNull())
    )


def cells_to_rows(cells: DataFrame, columns: list[tuple[str, str]] = AUTHOR_CELL_COLUMNS,
                  prefix_clashes: bool = True) -> DataFrame:
    """One wide row per row key with a column per (family, qualifier); an
    absent cell is NULL. A row key having only other cells still gives a row.

    ``cells`` must hold one value per cell key. A qualifier used by two
    families is named ``family_qualifier`` so the values stay apart.
    """
    qualifier_uses: dict[str, int] = {}
    for _, qualifier in columns:
        qualifier_uses[qualifier] = qualifier_uses.get(qualifier, 0) + 1
    picks = []
    for family, qualifier in columns:
        name = f"{family}_{qualifier}" if prefix_clashes and qualifier_uses[qualifier] > 1 else qualifier
        match = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        picks.append(F.max(F.when(match, F.col("value"))).alias(name))
    return cells.groupBy("rowkey").agg(*picks)


def scan_family_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Row keys having any cell in ``family``, with the value of
    ``family:qualifier`` or NULL. The family filter is a plain predicate, so
    it prunes partitions of a family-partitioned store."""
    return (
        cells.where(F.col("family") == family)
        .groupBy("rowkey")
        .agg(F.max(F.when(F.col("qualifier") == qualifier, F.col("value"))).alias("value"))
    )


def dump_cells(cells: DataFrame, template: str = DEFAULT_DUMP_TEMPLATE) -> DataFrame:
    """One labelled text ``line`` per cell, nothing escaped or trimmed."""
    return cells.select(F.format_string(template, "rowkey", "family", "qualifier", "value").alias("line"))


def latest_puts(mutations: DataFrame) -> DataFrame:
    """Per cell key, the winning put: greatest seq, then greatest value.
    Without an ``op`` column every row is a put."""
    puts = mutations.where(F.col("op") == "put") if "op" in mutations.columns else mutations
    return puts.groupBy(*CELL_KEY).agg(F.max(F.struct("seq", "value")).alias("_w")).select(
        *CELL_KEY, F.col("_w.value").alias("value")
    )


def upsert_cells(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Apply put mutations: the winning put per cell sets or creates it (also to NULL), other
    cells are unchanged, deletes are ignored. Idempotent."""
    puts = latest_puts(mutations).select(*CELL_KEY, F.struct("value").alias("_put"))
    merged = cells.join(puts, CELL_KEY, "full_outer")
    value = F.when(F.col("_put").isNotNull(), F.col("_put.value")).otherwise(F.col("value"))
    return merged.select(*CELL_KEY, value.alias("value"))


def delete_cells(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Remove every cell named by a delete mutation, whatever its seq; a
    delete of an absent cell is a no-op. Puts are ignored. Without an ``op``
    column every row names a cell to delete."""
    named = mutations.where(F.col("op") == "delete") if "op" in mutations.columns else mutations
    deletes = named.select(*CELL_KEY).distinct()
    return cells.join(deletes, CELL_KEY, "left_anti")


def apply_cell_mutations(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Apply a mixed put/delete log as the store would.

    Per cell key the mutation with the greatest seq decides; on equal seq a
    delete beats a put, and among puts the greater value wins. Returns
    ``rowkey, family, qualifier, value, updated_seq`` (NULL when untouched).
    """
    is_delete = (F.col("op") == "delete").cast("int")
    deciding = mutations.groupBy(*CELL_KEY).agg(
        F.max(F.struct(F.col("seq"), is_delete.alias("del"), F.col("value"))).alias("_m")
    )
    merged = cells.join(deciding, CELL_KEY, "full_outer")
    touched = F.col("_m").isNotNull()
    return merged.where(~touched | (F.col("_m.del") == 0)).select(
        *CELL_KEY,
        F.when(touched, F.col("_m.value")).otherwise(F.col("value")).alias("value"),
        F.col("_m.seq").alias("updated_seq"),
    )


def cell_qualifier_counts(versioned_cells: DataFrame) -> DataFrame:
    """Per (family, qualifier): rows carrying it, distinct (rowkey, ts)
    versions, and rows whose newest version is ''."""
    per_cell = newest_versions(versioned_cells)
    return per_cell.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n_versions").alias("n_versions"),
        F.count(F.when(F.col("value") == "", F.lit(1))).alias("n_empty"),
    )


def authors_per_conference(author_rows: DataFrame) -> DataFrame:
    """Distinct non-null conference values with the number of row keys."""
    return (
        author_rows.where(F.col("conference").isNotNull())
        .groupBy("conference")
        .agg(F.count(F.lit(1)).alias("n_authors"))
    )


def cell_history(versioned_cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Every value a cell ever had: ``rowkey, family, qualifier, valid_from, valid_to, value``.

    A stored version acts at its ``ts``, a mutation at its ``seq``. Of the actions at one
    time a delete beats a put, a put a stored version, and among puts the greatest value
    wins, NULL being least. ``valid_to`` is the time of the next action, NULL if none."""
    stored = versioned_cells.select(*CELL_KEY, F.col("ts").alias("time"), F.lit(0).alias("force"), "value")
    changed = mutations.select(*CELL_KEY, F.col("seq").alias("time"), F.when(F.col("op") == "delete", 2).otherwise(1).alias("force"), "value")
    acting = stored.union(changed).groupBy(*CELL_KEY, "time").agg(F.max(F.struct("force", "value")).alias("act"))
    until = F.lead("time").over(Window.partitionBy(*CELL_KEY).orderBy("time"))
    return acting.withColumn("valid_to", until).where("act.force < 2").select(
        *CELL_KEY, F.col("time").alias("valid_from"), "valid_to", F.col("act.value").alias("value"))


def cells_as_of(history: DataFrame, time: int) -> DataFrame:
    """The table as it stood at ``time``: ``rowkey, family, qualifier, value``."""
    holds = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(holds).select(*CELL_KEY, "value")
