"""Approximate statistics with bounded error, from Spark's built-in sketches.

* Distinct counts must hold a relative bound for every group, small groups
  included. Spark's HyperLogLog++ has no sparse mode, so a single register
  collision in a group of a dozen users already exceeds a 5% bound. The
  distinct counts are therefore exact: Spark plans ``count_distinct`` as a
  two-level aggregate that first deduplicates (group, user) pairs with a
  map-side partial step, then counts per group, so memory per group stays
  constant and a hot group is spread over the first shuffle.
* Quantiles use the Greenwald-Khanna summary of ``percentile_approx``, whose
  rank error is ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import epoch_yearmonth
from marquee.functions.lineage import reuse


def distinct_count_estimate(column: str):
    """Distinct count of ``column`` as a double estimate with zero error."""
    return F.count_distinct(column).cast("double")


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """``mid, n_users_approx``: distinct users per movie."""
    return ratings.groupBy("mid").agg(distinct_count_estimate("uid").alias("n_users_approx"))


def approx_monthly_active_users(ratings: DataFrame) -> DataFrame:
    """``yearmonth, n_users_approx``: distinct raters per UTC month."""
    month = epoch_yearmonth(F.col("timestamp")).alias("yearmonth")
    return ratings.groupBy(month).agg(distinct_count_estimate("uid").alias("n_users_approx"))


def approx_score_quantiles(ratings: DataFrame, max_rank_error: float = 0.01) -> DataFrame:
    """``mid, p25, p50, p75, n`` over non-NaN scores. Each quantile is a score
    of the movie whose rank is within ``max_rank_error * n`` of the exact
    rank; the summary is ten times finer than that bound. ``n`` is exact."""
    accuracy = int(round(10 / max_rank_error))
    quartiles = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (
        ratings.where(~F.isnan("score"))
        .groupBy("mid")
        .agg(quartiles.alias("_q"), F.count(F.lit(1)).alias("n"))
        .select("mid", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"), "n")
    )


def frequent_tags(tags: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``tag, n_approx``: non-empty tags applied on at least ``min_share`` of
    the non-empty tag lines.

    Counts per tag are exact (a partial aggregate per task, then one shuffle
    of one row per tag and task), which satisfies any share-error bound. The
    per-tag counts are checkpointed so the total is summed from them instead
    of rescanning the lines.
    """
    counts = tags.where(F.col("tag") != "").groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    counts = reuse(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "tag", F.col("n").cast("double").alias("n_approx")
    )
