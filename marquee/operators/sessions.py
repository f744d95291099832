"""Sessions of user activity: runs of ratings with no long pause between neighbours.

Ratings are first reduced to activity, one row per user, time slot and movie. A slot is no longer
than the allowed pause, so its ratings always share a session, and activity from different
batches adds up in any order. Activity is then moved once, to its user's other activity, and
everything else happens where it lies; a user with very much of it is sorted on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
ACTIVITY_SCHEMA = "uid bigint, slot bigint, mid bigint, n bigint, first_ts bigint, last_ts bigint"


def rating_activity(ratings: DataFrame, pause: int = DAY) -> DataFrame:
    """Ratings per user, slot and movie, with the first and last time. A slot spans the greatest
    power of two of seconds within ``pause``; shifting bits finds it for any 64-bit time."""
    slot = F.shiftright("timestamp", pause.bit_length() - 1)
    return ratings.groupBy("uid", slot.alias("slot"), "mid").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def add_up_activity(parts: DataFrame) -> DataFrame:
    return parts.groupBy("uid", "slot", "mid").agg(
        F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def sessions(activity: DataFrame, pause: int = DAY) -> DataFrame:
    """``uid, start_ts, end_ts, n_ratings, n_movies`` per longest run of a user's ratings whose
    neighbours lie at most ``pause`` seconds apart. ``activity`` must come from the same pause; rows
    of one slot and movie that were not added up yet count together."""
    in_order = Window.partitionBy("uid").orderBy("first_ts")
    until_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_before = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # A gap too wide for 64 bits is NULL, and a pause in any case.
    goes_on = F.coalesce(F.try_subtract("first_ts", last_before) <= pause, F.lit(False))
    begun = activity.withColumn("begin", F.when(~goes_on, F.col("first_ts")))
    return begun.withColumn("start_ts", F.max("begin").over(until_now)).groupBy("uid", "start_ts").agg(
        F.max("last_ts").alias("end_ts"), F.sum("n").alias("n_ratings"), F.count_distinct("mid").alias("n_movies"))
