"""An anonymised dataset of ratings, tags and movies for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ratings import HALF_STAR_SCORES

BUCKETS = 1024  # user numbers are dealt out in so many parts, each sorted by one task


def released_ratings(current: DataFrame, catalog: DataFrame, least: int = 20) -> DataFrame:
    """Current half-star ratings of catalog movies, by users with ``least`` of them or more."""
    usable = current.where(F.col("score").isin(*HALF_STAR_SCORES)).join(catalog.select("mid"), "mid", "left_semi")
    active = usable.groupBy("uid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return usable.join(active, "uid", "left_semi").select("uid", "mid", "score", "timestamp")


def draw_lots(ratings: DataFrame) -> DataFrame:
    """``uid`` and a random ``lot``. Write the result before numbering: it differs with every run."""
    return ratings.select("uid").distinct().withColumn("lot", F.rand())


def user_numbers(lots: DataFrame) -> DataFrame:
    """``uid, userId``: the numbers 1 to n in the order of the lots."""
    bucket = F.floor(F.col("lot") * BUCKETS).alias("bucket")
    placed = lots.select("uid", bucket, F.row_number().over(Window.partitionBy(bucket).orderBy("lot", "uid")).alias("place"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = lots.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "bucket").select("uid", (F.col("start") + F.col("place")).alias("userId"))  # BUCKETS rows at most


def release_tables(ratings: DataFrame, tags: DataFrame, catalog: DataFrame, numbers: DataFrame) -> dict[str, DataFrame]:
    """The three published tables: user numbers replace user ids, and only movies with a released rating or tag are kept."""
    rated = ratings.join(numbers, "uid").select("userId", F.col("mid").alias("movieId"), F.col("score").alias("rating"), "timestamp")
    tagged = (tags.where("tag <> ''").select("uid", "mid", "tag", "timestamp").distinct().join(catalog.select("mid"), "mid", "left_semi")
              .join(numbers, "uid").select("userId", F.col("mid").alias("movieId"), "tag", "timestamp"))
    used = rated.select("movieId").union(tagged.select("movieId")).distinct()
    movies = catalog.select(F.col("mid").alias("movieId"), F.col("name").alias("title"), "genres").join(used, "movieId", "left_semi")
    return {"ratings": rated, "tags": tagged, "movies": movies}
