"""DuckDB statement of the movie similarity job: a brute-force self join of
current scores on the user, stating the exact expected top lists."""

from __future__ import annotations

from marquee.plans.statistics_sql import LATEST_USER_RATINGS_SQL

SIMILAR_MOVIES_SQL = f"""
WITH cur AS (SELECT uid, mid, score FROM ({LATEST_USER_RATINGS_SQL}) WHERE NOT isnan(score)),
norms AS (SELECT mid, sqrt(sum(score * score)) AS norm FROM cur GROUP BY mid),
pairs AS (
  SELECT a.mid, b.mid AS other_mid, sum(a.score * b.score) AS dot, count(*) AS n_common
  FROM cur a JOIN cur b ON a.uid = b.uid AND a.mid <> b.mid GROUP BY ALL),
sims AS (
  SELECT p.mid, p.other_mid, p.dot / (na.norm * nb.norm) AS sim, p.n_common
  FROM pairs p JOIN norms na ON na.mid = p.mid JOIN norms nb ON nb.mid = p.other_mid)
SELECT mid, rank, other_mid, sim, n_common FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY mid ORDER BY sim DESC, other_mid ASC) AS INTEGER) AS rank
  FROM sims) WHERE rank <= 10
"""

# Hits of the most rated and of the most similar movies, for all users with a held-out movie.
RECOMMENDER_HITS_SQL = f"""
WITH current AS (SELECT uid, mid, score, timestamp FROM ({LATEST_USER_RATINGS_SQL}) WHERE NOT isnan(score)),
     placed AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, mid DESC) AS back, count(*) OVER (PARTITION BY uid) AS n FROM current),
     train AS (SELECT * FROM placed WHERE back > 1 OR n < 5),
     held AS (SELECT uid, mid FROM placed WHERE back = 1 AND n >= 5 AND mid IN (SELECT mid FROM train)),
     pairs AS (SELECT a.mid, b.mid AS other_mid, sum(a.score * b.score) AS dot FROM train a JOIN train b ON a.uid = b.uid AND a.mid <> b.mid GROUP BY ALL),
     norms AS (SELECT mid, sqrt(sum(score * score)) AS norm FROM train GROUP BY mid),
     alike AS (SELECT p.mid, other_mid, dot / (a.norm * b.norm) AS sim FROM pairs p JOIN norms a ON a.mid = p.mid JOIN norms b ON b.mid = other_mid
               WHERE a.norm > 0 AND b.norm > 0 QUALIFY row_number() OVER (PARTITION BY p.mid ORDER BY sim DESC, other_mid) <= 10),
     worth AS (SELECT 'popular' AS method, uid, m.mid, m.n AS worth FROM held, (SELECT mid, count(*) AS n FROM train GROUP BY mid) m
               UNION ALL SELECT 'similar', uid, other_mid, round(sum(sim), 9) FROM train JOIN alike USING (mid) WHERE uid IN (SELECT uid FROM held) GROUP BY uid, other_mid),
     lists AS (SELECT * FROM worth ANTI JOIN train USING (uid, mid) QUALIFY row_number() OVER (PARTITION BY method, uid ORDER BY worth DESC, mid) <= 10)
SELECT method, (SELECT count(*) FROM held) AS n_users, count(h.uid) AS n_hits, count(h.uid) / (SELECT count(*) FROM held) AS hit_rate, count(DISTINCT l.mid) AS n_movies
FROM lists l LEFT JOIN held h ON h.uid = l.uid AND h.mid = l.mid GROUP BY method
"""
