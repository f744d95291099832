"""Rating statistics: popularity, averages, thresholds, top lists and calendars.

All inputs are typed ratings (``uid, mid, score, timestamp``). Grouped
statistics use hash aggregation with a map-side partial step, so a hot movie
or user is reduced inside each input task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import epoch_day, epoch_yearmonth, months_between_yearmonths
from marquee.functions.partitions import spread_by

# The ten half-star scores 0.5, 1.0, ..., 5.0.
HALF_STAR_SCORES = [step / 2 for step in range(1, 11)]


def rating_counts(ratings: DataFrame) -> DataFrame:
    """``mid, count``: rating lines per movie, repeats included."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def average_scores(ratings: DataFrame) -> DataFrame:
    """``mid, avgScore``: unweighted, unrounded mean score per movie (NaN if any is NaN)."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avgScore"))


def high_scoring_movies(averages: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Movies whose mean is strictly above ``threshold``. Spark orders NaN above
    every number, so a NaN mean is kept."""
    return averages.where(F.col("avgScore") > F.lit(threshold))


def frequently_rated_movies(counts: DataFrame, threshold: int = 3) -> DataFrame:
    """Movies with strictly more than ``threshold`` rating lines."""
    return counts.where(F.col("count") > F.lit(threshold))


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based ``rank`` column.

    Planned as a single top-k (``TakeOrderedAndProject``): each task keeps its
    own best ``n`` rows, so only ``n`` rows per task reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def high_scorers_sorted(high_scoring: DataFrame, n: int = 30, ascending: bool = True) -> DataFrame:
    """``rank, mid, avgScore``: the ``n`` lowest (or highest) means of the
    high-scoring movies, ties by smaller mid, NaN last."""
    score = F.col("avgScore").asc() if ascending else F.col("avgScore").desc()
    return ranked(high_scoring, [score, F.col("mid").asc()], n).select("rank", "mid", "avgScore")


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group, with an int ``rank`` column.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each task forwards at most ``k`` rows per group and one big
    group never reaches a single task whole.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= k)


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """``yearmonth, mid, count`` per UTC calendar month of the timestamp."""
    return (
        ratings.groupBy(epoch_yearmonth(F.col("timestamp")).alias("yearmonth"), "mid")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def monthly_top_movies(monthly_counts: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` most-rated movies, ties by smaller mid."""
    return top_per_group(
        monthly_counts, ["yearmonth"], [F.col("count").desc(), F.col("mid").asc()], k
    ).select("yearmonth", "rank", "mid", "count")


def daily_rating_volume(ratings: DataFrame) -> DataFrame:
    """``day, n_ratings, n_users, n_movies`` per UTC calendar date.

    Each rating counts for its user and for its movie; these are first reduced to one row per
    day and user or movie, in tasks that do not grow with the input."""
    sides = F.array(*[F.struct(F.lit(name).alias("side"), F.col(name).alias("id")) for name in ("uid", "mid")])
    active = spread_by(ratings.select(epoch_day(F.col("timestamp")).alias("day"), F.inline(sides)), "day", "side", "id") \
        .groupBy("day", "side", "id").agg(F.count(F.lit(1)).alias("n"))
    is_user = F.col("side") == "uid"
    return active.groupBy("day").agg(
        F.sum(F.when(is_user, F.col("n"))).alias("n_ratings"),
        F.count(F.when(is_user, F.col("id"))).alias("n_users"),
        F.count(F.when(~is_user, F.col("id"))).alias("n_movies"),
    )


def movie_score_histogram(ratings: DataFrame) -> DataFrame:
    """``mid, score, n`` for lines whose score is one of the ten half-star values."""
    return (
        ratings.where(F.col("score").isin(*HALF_STAR_SCORES))
        .groupBy("mid", "score")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: lines, distinct movies, mean score, first and last timestamp."""
    return ratings.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("mid").alias("n_movies"),
        F.avg("score").alias("avg_score"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def latest_user_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating per (uid, mid): the line with the greatest timestamp,
    then the greatest score (NaN greatest), plus ``n_lines``."""
    latest = F.max(F.struct("timestamp", "score"))
    return (
        spread_by(ratings, "uid", "mid").groupBy("uid", "mid")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_lines"))
        .select("uid", "mid", "_latest.score", "_latest.timestamp", "n_lines")
    )


def repeated_rating_lines(ratings: DataFrame) -> DataFrame:
    """Parsed ratings delivered more than once, with their number of copies.
    Grouping treats NaN as equal to NaN."""
    return (
        ratings.groupBy("uid", "mid", "score", "timestamp")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def file_month(src: Column) -> Column:
    """YYYYMM of a rating file path ``ratings/YYYYMM/...``; NULL when absent."""
    return F.regexp_extract(src, r"(^|/)ratings/([0-9]{6})(/|$)", 2).try_cast("int")


def late_rating_lines(positioned_ratings: DataFrame) -> DataFrame:
    """Valid lines dated in an earlier UTC month than the month of their file.

    Input carries ``src`` and ``line_no`` besides the rating columns."""
    with_months = positioned_ratings.select(
        "src", "line_no", "uid", "mid", "timestamp",
        file_month(F.col("src")).alias("file_month"),
        epoch_yearmonth(F.col("timestamp")).alias("event_month"),
    )
    return with_months.where(F.col("event_month") < F.col("file_month")).withColumn(
        "months_late", months_between_yearmonths(F.col("event_month"), F.col("file_month"))
    )


FAR_FUTURE_SECONDS = 2**31


def suspicious_ratings(positioned_ratings: DataFrame) -> DataFrame:
    """Valid lines with a doubtful value: ``nan_score``, ``off_grid_score`` (not a
    half star from 0.5 to 5.0) or ``far_future`` (timestamp at or beyond 2^31)."""
    score = F.col("score")
    reason = (
        F.when(F.isnan(score), F.lit("nan_score"))
        .when(~score.isin(*HALF_STAR_SCORES), F.lit("off_grid_score"))
        .when(F.col("timestamp") >= F.lit(FAR_FUTURE_SECONDS), F.lit("far_future"))
    )
    return positioned_ratings.select(
        "src", "line_no", "uid", "mid", "score", "timestamp", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
