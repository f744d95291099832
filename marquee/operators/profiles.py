"""Serving-side summaries built from the per-movie statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import epoch_yearmonth
from marquee.operators.genres import movie_genres


def movie_profile(catalog: DataFrame, ratings: DataFrame, tags: DataFrame, tag_strings: DataFrame) -> DataFrame:
    """One record per current-catalog movie for a detail page or search
    index: ``mid, name, genres, n_ratings, avg_score, n_users, last_rated,
    n_tag_lines, tags``. Every side is reduced to one row per mid before the
    joins, so the joins never see raw rating or tag lines."""
    rating_stats = ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("score").alias("avg_score"),
        F.count_distinct("uid").alias("n_users"), F.max("timestamp").alias("last_rated"))
    tag_stats = tags.groupBy("mid").agg(F.count(F.lit(1)).alias("n_tag_lines"))
    profile = (catalog.select("mid", "name", "genres")
               .join(rating_stats, "mid", "left").join(tag_stats, "mid", "left").join(tag_strings, "mid", "left"))
    return profile.select(
        "mid", "name", "genres",
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"), "avg_score",
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"), "last_rated",
        F.coalesce("n_tag_lines", F.lit(0)).cast("bigint").alias("n_tag_lines"), "tags")


def genre_monthly_trend(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating lines and mean score per genre token and UTC month of the
    rating: ``genres, yearmonth, n_ratings, avg_score``. Ratings are reduced
    to (month, movie) sums first; ratings of mids outside the catalog are
    left out."""
    per_month = ratings.groupBy(epoch_yearmonth(F.col("timestamp")).alias("yearmonth"), "mid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_sum"))
    joined = per_month.join(movie_genres(catalog), "mid")
    return joined.groupBy("genres", "yearmonth").agg(
        F.sum("_n").alias("n_ratings"), (F.sum("_sum") / F.sum("_n")).alias("avg_score"))
