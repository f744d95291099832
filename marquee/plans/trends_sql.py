"""DuckDB statements of what the jobs over time return."""

from __future__ import annotations

from marquee.plans.ingest_sql import CURRENT_CATALOG_SQL, VALID_RATINGS_SQL

_MONTH_DATE = "date_trunc('month', make_timestamp(timestamp * 1000000))::DATE"
_LATEST = "(SELECT max(strptime(regexp_extract(src, 'ratings/([0-9]{6})/', 1), '%Y%m'))::DATE FROM rating_lines)"
_DATED = f"(SELECT *, {_MONTH_DATE} AS m FROM ({VALID_RATINGS_SQL}) WHERE timestamp <= 253402300799)"

RETENTION_COHORTS_SQL = f"""
WITH active AS (SELECT DISTINCT uid, m FROM {_DATED}),
     first AS (SELECT uid, min(m) AS c FROM active GROUP BY uid),
     size AS (SELECT c, count(*) AS cohort_size FROM first GROUP BY c)
SELECT CAST(strftime(c, '%Y%m') AS INTEGER) AS cohort, CAST(datediff('month', c, m) AS INTEGER) AS months_after,
       count(*) AS n_users, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN first USING (uid) JOIN size USING (c) GROUP BY c, m
"""

TRENDING_MOVIES_SQL = f"""
WITH month AS (SELECT {_LATEST} - INTERVAL 1 MONTH AS latest),
     counted AS (SELECT mid, count(*) FILTER (m = latest) AS count, count(*) FILTER (m < latest AND m >= latest - INTERVAL 6 MONTH) AS prior_count
                 FROM {_DATED}, month GROUP BY mid)
SELECT CAST(row_number() OVER (ORDER BY count - prior_count / 6 DESC, mid) AS INTEGER) AS rank, mid, name,
       CAST(strftime(latest, '%Y%m') AS INTEGER) AS yearmonth, count, prior_count, count - prior_count / 6 AS growth
FROM counted JOIN ({CURRENT_CATALOG_SQL}) USING (mid), month WHERE count - prior_count / 6 > 0 ORDER BY rank LIMIT 30
"""

TASTE_DRIFT_SQL = f"""
WITH tokens AS (
       SELECT DISTINCT mid, trim(g, ' ' || chr(9) || chr(13)) AS genre FROM (SELECT mid, unnest(string_split(genres, '|')) AS g FROM ({CURRENT_CATALOG_SQL}))
       WHERE trim(g, ' ' || chr(9) || chr(13)) NOT IN ('', '(no genres listed)')),
     rated AS (SELECT DISTINCT uid, mid, m > {_LATEST} - INTERVAL 12 MONTH AS recent FROM {_DATED} WHERE m <= {_LATEST}),
     counts AS (SELECT uid, genre, count(*) FILTER (recent) AS r, count(*) FILTER (NOT recent) AS b FROM rated JOIN tokens USING (mid) GROUP BY ALL),
     mixes AS (SELECT uid, r / nullif(sum(r) OVER (PARTITION BY uid), 0) AS r, b / nullif(sum(b) OVER (PARTITION BY uid), 0) AS b FROM counts),
     movies AS (SELECT uid, count(DISTINCT mid) FILTER (recent) AS n_recent, count(DISTINCT mid) FILTER (NOT recent) AS n_before
                FROM rated JOIN tokens USING (mid) GROUP BY uid)
SELECT uid, n_recent, n_before, sum(abs(r - b)) / 2 AS drift FROM mixes JOIN movies USING (uid) WHERE n_recent > 0 AND n_before > 0 GROUP BY ALL
"""

RATING_SESSIONS_SQL = f"""
WITH gaps AS (SELECT *, timestamp::HUGEINT - lag(timestamp) OVER (PARTITION BY uid ORDER BY timestamp) AS gap FROM ({VALID_RATINGS_SQL})),
     numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 86400) OVER (PARTITION BY uid ORDER BY timestamp) AS session FROM gaps)
SELECT uid, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS n_ratings, count(DISTINCT mid) AS n_movies FROM numbered GROUP BY uid, session
"""
