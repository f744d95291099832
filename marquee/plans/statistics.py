"""Rating statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as cat
from marquee.operators import fair_scores
from marquee.operators import genres as gen
from marquee.operators import profiles
from marquee.operators import ratings as rat
from marquee.operators import tags as tag_ops
from marquee.plans.data_folder import DataFolder


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time popularity: valid rating lines per movie."""
    return rat.rating_counts(DataFolder(spark, data_dir).ratings())


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per movie over all valid rating lines."""
    return rat.average_scores(DataFolder(spark, data_dir).ratings())


def high_scoring_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies averaging strictly above 4.5, with no minimum of ratings."""
    return rat.high_scoring_movies(average_scores(spark, data_dir))


def frequently_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with more than three valid rating lines."""
    return rat.frequently_rated_movies(rating_counts(spark, data_dir))


def high_scorers_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 lowest means above 4.5, ascending, as a ranked list."""
    return rat.high_scorers_sorted(high_scoring_movies(spark, data_dir))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent popularity: rating lines per movie per UTC month."""
    return rat.monthly_rating_counts(DataFolder(spark, data_dir).ratings())


def monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten most-rated movies."""
    return rat.monthly_top_movies(monthly_rating_counts(spark, data_dir))


def daily_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, active users and rated movies per UTC day."""
    return rat.daily_rating_volume(DataFolder(spark, data_dir).ratings())


def movie_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, lines on each half-star score."""
    return rat.movie_score_histogram(DataFolder(spark, data_dir).ratings())


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: volume, breadth, mean score and active period."""
    return rat.user_rating_stats(DataFolder(spark, data_dir).ratings())


def latest_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per user and movie."""
    return rat.latest_user_ratings(DataFolder(spark, data_dir).ratings())


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the ten best mean scores, one row per (genre, rank)."""
    ds = DataFolder(spark, data_dir)
    return gen.genre_top_movies(ds.catalog(), rat.average_scores(ds.ratings()))


def genre_top_movies_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the ten best-scored movies as one ranked record list."""
    return gen.nest_ranked(genre_top_movies(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: catalog movies, rating volume and mean score."""
    ds = DataFolder(spark, data_dir)
    return gen.genre_rating_summary(ds.catalog(), ds.ratings())


def actor_average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: catalog movies, rating volume and mean score."""
    ds = DataFolder(spark, data_dir)
    return gen.actor_average_scores(ds.catalog(), ds.ratings())


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two genres are listed on one catalog movie."""
    return gen.genre_cooccurrence(DataFolder(spark, data_dir).catalog())


def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: movies rated and mean current score."""
    ds = DataFolder(spark, data_dir)
    return gen.user_genre_preferences(rat.latest_user_ratings(ds.ratings()), ds.catalog())


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-catalog movies without any valid rating."""
    ds = DataFolder(spark, data_dir)
    return cat.unrated_movies(ds.catalog(), ds.ratings())


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current-catalog movie: rating volume, mean, raters, last rating
    time, tag lines and tag string, as one serving record."""
    ds = DataFolder(spark, data_dir)
    tags = ds.tags()
    return profiles.movie_profile(ds.catalog(), ds.ratings(), tags, tag_ops.tags_per_movie(tags))


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and UTC month: rating lines and mean score."""
    ds = DataFolder(spark, data_dir)
    return profiles.genre_monthly_trend(ds.catalog(), ds.ratings())


def fair_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie scores corrected for generous or strict raters and for few ratings, from every user's
    current score between half a star and five stars."""
    latest = rat.latest_user_ratings(DataFolder(spark, data_dir).ratings())
    return fair_scores.fair_scores(latest.where("score between 0.5 and 5"))
