"""Movie scores freed of how generous a movie's raters are and of how few they are.

With ``mean`` over all scores, every movie gets an offset ``a`` and every user an offset ``b``
such that the sum of ``(score - mean - a - b)^2`` over all rows plus ``shrinkage`` times the sum
of all squared offsets is least. A user's best offset follows from the offsets of the movies
rated, which leaves one linear equation per movie. Conjugate gradients solve these. Users are
dealt to blocks, each with the lists of movies that its users rated. A step sends every block one
number per movie and gets back one sum per movie, so no pair of movies is ever built, no score is
joined again, and nothing is broadcast through the driver, however many steps there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.shipping import ship_by_value

ship_by_value(__name__)

SCORES_PER_BLOCK = 8_000_000  # what one task holds


def _user_lists(scores: DataFrame) -> tuple[DataFrame, int]:
    """``block, mids`` with one row per user, and the number of blocks: as few as tasks can hold,
    but several for small inputs, to keep many tasks busy."""
    n = scores.count()
    blocks = max(1, -(-n // SCORES_PER_BLOCK), min(16, -(-n // 100_000)))
    block = F.pmod(F.xxhash64("uid"), F.lit(blocks)).cast("int")
    return scores.groupBy("uid").agg(F.collect_list("mid").alias("mids")).select(block.alias("block"), "mids"), blocks


def _share(shrinkage: float):
    def compute(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        if users.empty:
            return pd.DataFrame({"mid": [], "coupled": []})
        movies = movies.sort_values("mid")
        mids, value = movies["mid"].to_numpy(), movies["value"].to_numpy()
        sizes = users["mids"].str.len().to_numpy()
        place = np.searchsorted(mids, np.concatenate(users["mids"].to_numpy()))
        held = np.add.reduceat(value[place], np.cumsum(sizes) - sizes) / (sizes + shrinkage)
        coupled = np.bincount(place, weights=np.repeat(held, sizes), minlength=len(mids))
        rated = np.flatnonzero(np.bincount(place, minlength=len(mids)))
        return pd.DataFrame({"mid": mids[rated], "coupled": coupled[rated]})

    return compute


def _through_raters(lists: DataFrame, blocks: int, per_movie: DataFrame, shrinkage: float) -> DataFrame:
    """``mid, coupled``: each user averages ``value`` over the movies rated (shrunk), each
    movie adds up what its users hold."""
    copies = per_movie.select("mid", "value", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    shared = lists.groupBy("block").cogroup(copies.groupBy("block")).applyInPandas(_share(shrinkage), "mid long, coupled double")
    return shared.groupBy("mid").agg(F.sum("coupled").alias("coupled"))


def fair_scores(current: DataFrame, shrinkage: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """``mid, n_users, avg_score, fair_score`` from one score per ``uid, mid``.

    Every ``fair_score`` lies within ``tolerance`` of the exact solution: all eigenvalues of the
    movies' equations are at least ``shrinkage``, so the length of the residual divided by
    ``shrinkage`` bounds every offset's error, and the steps go on until that bound is met.
    Scores must not be null or NaN. Each step's vectors are checkpointed, so the session needs a
    checkpoint folder."""
    scores = current.select("uid", "mid", "score").checkpoint()
    mean = scores.agg(F.avg("score")).first()[0] or 0.0
    weight = F.col("n_users") + F.lit(shrinkage)
    lists, blocks = _user_lists(scores)
    lists = lists.checkpoint()

    # What the movies' equations must equal: scores above the mean, less the users' share.
    above = scores.withColumn("above", F.col("score") - F.lit(mean))
    users = above.groupBy("uid").agg((F.sum("above") / (F.count(F.lit(1)) + F.lit(shrinkage))).alias("generous"))
    state = above.join(users.hint("merge"), "uid").groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("score").alias("avg_score"),
        F.sum(F.col("above") - F.col("generous")).alias("residual"),
    ).select("*", F.lit(0.0).alias("offset"), (F.col("residual") / weight).alias("step")).checkpoint()

    while True:
        coupled = _through_raters(lists, blocks, state.select("mid", F.col("step").alias("value")), shrinkage)
        state = state.join(coupled.hint("merge"), "mid").withColumn("image", weight * F.col("step") - F.col("coupled")) \
            .drop("coupled").checkpoint()
        r, q = F.col("residual"), F.col("image")
        rr, rq, qq, wrr, wrq, wqq, curvature = state.agg(
            F.sum(r * r), F.sum(r * q), F.sum(q * q), F.sum(r * r / weight), F.sum(r * q / weight),
            F.sum(q * q / weight), F.sum(F.col("step") * q)).first()
        if not curvature:  # no rows, or nothing left to correct
            break
        length = wrr / curvature
        left = rr - 2 * length * rq + length * length * qq
        turn = max(wrr - 2 * length * wrq + length * length * wqq, 0.0) / wrr
        residual = r - F.lit(length) * q
        state = state.select("mid", "n_users", "avg_score", residual.alias("residual"),
                             (F.col("offset") + F.lit(length) * F.col("step")).alias("offset"),
                             (residual / weight + F.lit(turn) * F.col("step")).alias("step"))
        if math.sqrt(max(left, 0.0)) <= shrinkage * tolerance:
            break
    return state.select("mid", "n_users", "avg_score", (F.lit(mean) + F.col("offset")).alias("fair_score"))
