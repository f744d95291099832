"""Catalog maintenance: the current catalog, conflicts, unknown and unrated
movies, and merging or comparing the files' catalog with a stored collection.

Movies parsed from lines carry ``src`` and ``line_no``; the current catalog
keeps, per mid, the valid line with the greatest ``(src, line_no)`` (src as
text in code-point order, then line number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.schemas import MOVIE_COLUMNS, MOVIE_TEXT_FIELDS


def latest_per_key(df: DataFrame, key: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the ``payload`` of the row with the greatest ``order``.

    ``max`` over a struct compares field by field, so the aggregate is a
    single keyed reduction with a map-side partial step; no window sort over
    whole groups is needed.
    """
    best = F.max(F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in payload]))
    return df.groupBy(*key).agg(best.alias("_best")).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in payload]
    )


def current_catalog(positioned_movies: DataFrame) -> DataFrame:
    """One movie row per mid, from its latest valid catalog line."""
    return latest_per_key(positioned_movies, ["mid"], ["src", "line_no"], MOVIE_TEXT_FIELDS).select(
        *MOVIE_COLUMNS
    )


def conflicting_movie_lines(positioned_movies: DataFrame) -> DataFrame:
    """Mids whose valid lines disagree in content: ``mid, n_lines, n_versions,
    last_src, last_line_no``. Exact repeats and padding-only differences are
    not conflicts, since they parse equal."""
    version = F.struct(*[F.col(c) for c in MOVIE_TEXT_FIELDS])
    per_version = positioned_movies.groupBy("mid", version.alias("_version")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max(F.struct("src", "line_no")).alias("_last"),
    )
    return (
        per_version.groupBy("mid")
        .agg(
            F.sum("_lines").alias("n_lines"),
            F.count(F.lit(1)).alias("n_versions"),
            F.max("_last").alias("_last"),
        )
        .where(F.col("n_versions") > 1)
        .select("mid", "n_lines", "n_versions", F.col("_last.src").alias("last_src"),
                F.col("_last.line_no").alias("last_line_no"))
    )


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of mids that no catalog row defines: ``mid, n_ratings, n_users,
    first_ts, last_ts``. The ratings are reduced to one row per mid before the
    anti join, so a movie with very many ratings is never sent to one task raw."""
    per_movie = ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("uid").alias("n_users"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_movie.join(movies.select("mid").distinct(), "mid", "left_anti")


def unknown_movie_tags(tags: DataFrame, movies: DataFrame, separator: str = "|") -> DataFrame:
    """Tag applications of mids that no catalog row defines: ``mid, n_tags,
    n_users, tags`` (the mid's distinct tags joined as ``tags_per_movie``
    joins them). Reduced to one row per mid before the anti join, as above."""
    per_movie = tags.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_tags"),
        F.count_distinct("uid").alias("n_users"),
        F.concat_ws(separator, F.array_sort(F.collect_set("tag"))).alias("tags"),
    )
    return per_movie.join(movies.select("mid").distinct(), "mid", "left_anti")


def unrated_movies(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Current-catalog movies without any valid rating: ``mid, name``."""
    rated = ratings.select("mid").distinct()
    return catalog.select("mid", "name").join(rated, "mid", "left_anti")


def latest_documents(documents: DataFrame) -> DataFrame:
    """Stored Movie documents reduced to one per mid: the greatest ``_id``."""
    return latest_per_key(documents, ["mid"], ["_id"], ["_id"] + MOVIE_TEXT_FIELDS)


def merge_catalog(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert: every mid of either side; incoming rows replace stored ones.

    ``incoming`` and ``stored`` hold one row per mid with the Movie columns.
    Result has the Movie columns and ``origin`` ('file' or 'store').
    """
    inc = incoming.select(*MOVIE_COLUMNS, F.lit("file").alias("origin"))
    kept = stored.select(*MOVIE_COLUMNS, F.lit("store").alias("origin")).join(
        incoming.select("mid"), "mid", "left_anti"
    )
    return inc.unionByName(kept)


def catalog_diff(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Per differing mid: ``change`` ('added', 'removed', 'changed') and the
    names of the differing text fields in record order. NULL equals NULL but
    differs from ''."""
    inc = incoming.select("mid", F.struct(*MOVIE_TEXT_FIELDS).alias("_in"), F.lit(True).alias("_has_in"))
    sto = stored.select("mid", F.struct(*MOVIE_TEXT_FIELDS).alias("_st"), F.lit(True).alias("_has_st"))
    both = inc.join(sto, "mid", "full_outer")
    differing = F.filter(
        F.array(*[
            F.when(~F.col(f"_in.{c}").eqNullSafe(F.col(f"_st.{c}")), F.lit(c))
            for c in MOVIE_TEXT_FIELDS
        ]),
        lambda name: name.isNotNull(),
    )
    change = (
        F.when(F.col("_has_st").isNull(), F.lit("added"))
        .when(F.col("_has_in").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return both.select(
        "mid",
        change.alias("change"),
        F.when(change == "changed", differing).otherwise(empty).alias("changed_fields"),
    ).where(F.col("change").isNotNull())
