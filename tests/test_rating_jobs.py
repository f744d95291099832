"""Fair scores, sessions, the two-key layout, erasure and the comparison of recommenders,
on small made-up ratings and against brute force."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import numpy as np
import pytest
from marquee.operators.fair_scores import fair_scores
from marquee.operators.sessions import add_up_activity, rating_activity, sessions
from marquee.sinks import erasure

RATING = "uid long, mid long, score double, timestamp long"


def scattered(n_users: int, n_movies: int, share: float) -> list[tuple]:
    """One score per pair; user 0 rated everything, movie 0 was rated by everyone."""
    rng = random.Random(5)
    return [(u, m, rng.randint(1, 10) / 2, rng.randint(0, 10**6)) for u in range(n_users) for m in range(n_movies)
            if u == 0 or m == 0 or rng.random() < share]


def test_fair_scores_equal_the_solved_equations(spark):
    rows = scattered(40, 25, 0.2) + [(99, 77, 0.5, 1)]
    users, movies = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    mean = np.mean([r[2] for r in rows])
    design = np.zeros((len(rows), len(movies) + len(users)))
    for i, (uid, mid, _, _) in enumerate(rows):
        design[i, movies.index(mid)] = design[i, len(movies) + users.index(uid)] = 1
    offsets = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (np.array([r[2] for r in rows]) - mean))
    found = {r.mid: r for r in fair_scores(spark.createDataFrame(rows, RATING)).collect()}
    assert set(found) == set(movies)
    for place, mid in enumerate(movies):
        scores = [r[2] for r in rows if r[1] == mid]
        assert found[mid].fair_score == pytest.approx(mean + offsets[place], abs=1e-4)
        assert (found[mid].n_users, found[mid].avg_score) == (len(scores), pytest.approx(np.mean(scores)))


def test_fair_scores_of_nothing_and_of_equal_scores(spark):
    assert fair_scores(spark.createDataFrame([], RATING)).collect() == []
    alike = spark.createDataFrame([(1, 1, 3.0, 0), (2, 1, 3.0, 0), (1, 2, 3.0, 0)], RATING)
    assert sorted((r.mid, r.fair_score) for r in fair_scores(alike).collect()) == [(1, 3.0), (2, 3.0)]


def test_steps_of_fair_scores_broadcast_nothing(spark, monkeypatch):
    frames = type(spark.range(1))
    plans, checkpoint = [], frames.checkpoint

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(frames, "checkpoint", noted)
    fair_scores(spark.createDataFrame(scattered(20, 10, 0.3), RATING))
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


SESSION_TIMES = {1: [0, 86_400, 172_801, 172_801], 2: [-2**63, -5, 5, 2**63 - 1], 3: [65_535, 65_536, 200_000]}


def test_sessions_split_after_the_pause_only(spark):
    rows = [(uid, place, 3.0, at) for uid, times in SESSION_TIMES.items() for place, at in enumerate(times)]
    found = {tuple(r) for r in sessions(rating_activity(spark.createDataFrame(rows, RATING))).collect()}
    assert found == {(1, 0, 86_400, 2, 2), (1, 172_801, 172_801, 2, 2), (2, -2**63, -2**63, 1, 1), (2, -5, 5, 2, 2),
                     (2, 2**63 - 1, 2**63 - 1, 1, 1), (3, 65_535, 65_536, 2, 2), (3, 200_000, 200_000, 1, 1)}


def test_sessions_move_activity_once(spark):
    rows = spark.createDataFrame([(1, 2, 3.0, 4)], RATING)
    activity = spark.createDataFrame(rating_activity(rows).collect(), "uid long, slot long, mid long, n long, first_ts long, last_ts long")
    plan = sessions(activity)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_activity_of_batches_adds_up_in_any_order(spark):
    rows = [(1, m % 7, 3.0, m * 50_000 % 3_000_000) for m in range(90)]
    whole = sessions(rating_activity(spark.createDataFrame(rows, RATING))).collect()
    parts = [rating_activity(spark.createDataFrame(rows[k::3], RATING)) for k in (2, 0, 1)]
    merged = add_up_activity(parts[0].union(parts[1]).union(parts[2]))
    assert sorted(sessions(merged).collect()) == sorted(whole)


def land(spark, folder: Path, src: str, values: list[str]) -> None:
    lines = spark.createDataFrame([(src, i + 1, v) for i, v in enumerate(values)], "src string, line_no long, value string")
    lines.coalesce(1).write.parquet(str(folder / src.replace("/", "_")))
