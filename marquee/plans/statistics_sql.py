"""DuckDB statements of what the statistics, tag and validation jobs return,
over the raw line tables registered as views under their own names."""

from __future__ import annotations

from marquee.plans.ingest_sql import (
    CURRENT_CATALOG_SQL,
    POSITIONED_MOVIES_SQL,
    POSITIONED_RATINGS_SQL,
    VALID_MOVIES_SQL,
    VALID_RATINGS_SQL,
    VALID_TAGS_SQL,
)

# The ten half-star scores.
_HALF_STARS = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

RATING_COUNTS_SQL = f"SELECT mid, count(*) AS count FROM ({VALID_RATINGS_SQL}) GROUP BY mid"
AVERAGE_SCORES_SQL = f"SELECT mid, avg(score) AS avgScore FROM ({VALID_RATINGS_SQL}) GROUP BY mid"
HIGH_SCORING_MOVIES_SQL = f"SELECT mid, avgScore FROM ({AVERAGE_SCORES_SQL}) WHERE avgScore > 4.5"
FREQUENTLY_RATED_MOVIES_SQL = f"SELECT mid, count FROM ({RATING_COUNTS_SQL}) WHERE count > 3"
LOWEST_HIGH_SCORERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avgScore ASC, mid ASC) AS INTEGER) AS rank, mid, avgScore
FROM ({HIGH_SCORING_MOVIES_SQL}) ORDER BY avgScore ASC, mid ASC LIMIT 30
"""

_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER))"
_YEARMONTH = f"CAST(year({_UTC_DATE}) * 100 + month({_UTC_DATE}) AS INTEGER)"

MONTHLY_RATING_COUNTS_SQL = f"""
SELECT {_YEARMONTH} AS yearmonth, mid, count(*) AS count FROM ({VALID_RATINGS_SQL}) GROUP BY ALL
"""
MONTHLY_TOP_MOVIES_SQL = f"""
SELECT yearmonth, rank, mid, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, mid ASC) AS INTEGER) AS rank
  FROM ({MONTHLY_RATING_COUNTS_SQL})) WHERE rank <= 10
"""
DAILY_RATING_VOLUME_SQL = f"""
SELECT {_UTC_DATE} AS day, count(*) AS n_ratings, count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_movies
FROM ({VALID_RATINGS_SQL}) GROUP BY ALL
"""
MOVIE_SCORE_HISTOGRAM_SQL = f"""
SELECT mid, score, count(*) AS n FROM ({VALID_RATINGS_SQL}) WHERE score IN {_HALF_STARS} GROUP BY ALL
"""
USER_RATING_STATS_SQL = f"""
SELECT uid, count(*) AS n_ratings, count(DISTINCT mid) AS n_movies, avg(score) AS avg_score,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ({VALID_RATINGS_SQL}) GROUP BY uid
"""
LATEST_USER_RATINGS_SQL = f"""
SELECT uid, mid, arg_max(score, (timestamp, CASE WHEN isnan(score) THEN 1 ELSE 0 END, score)) AS score,
       max(timestamp) AS timestamp, count(*) AS n_lines
FROM ({VALID_RATINGS_SQL}) GROUP BY uid, mid
"""

_GENRE_TOKENS = r"""
SELECT DISTINCT mid, g AS genres FROM (
  SELECT mid, unnest(string_split(genres, '|')) AS raw FROM ({catalog})
) , LATERAL (SELECT regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS g)
WHERE g <> '' AND g <> '(no genres listed)'
"""
MOVIE_GENRES_SQL = _GENRE_TOKENS.format(catalog=CURRENT_CATALOG_SQL)

GENRE_TOP_MOVIES_SQL = f"""
SELECT genres, rank, mid, score FROM (
  SELECT g.genres, g.mid, a.avgScore AS score,
         CAST(row_number() OVER (PARTITION BY g.genres ORDER BY a.avgScore DESC, g.mid ASC) AS INTEGER) AS rank
  FROM ({MOVIE_GENRES_SQL}) g JOIN ({AVERAGE_SCORES_SQL}) a ON g.mid = a.mid
  WHERE NOT isnan(a.avgScore)
) WHERE rank <= 10
"""
GENRE_TOP_MOVIES_NESTED_SQL = f"""
SELECT genres, list({{'mid': mid, 'score': score}} ORDER BY rank) AS recs FROM ({GENRE_TOP_MOVIES_SQL}) GROUP BY genres
"""
GENRE_RATING_SUMMARY_SQL = f"""
SELECT g.genres, count(DISTINCT g.mid) AS n_movies, count(r.mid) AS n_ratings, avg(r.score) AS avg_score
FROM ({MOVIE_GENRES_SQL}) g LEFT JOIN ({VALID_RATINGS_SQL}) r ON g.mid = r.mid GROUP BY g.genres
"""
ACTOR_AVERAGE_SCORES_SQL = rf"""
WITH actors AS (
  SELECT DISTINCT mid, a AS actor FROM (
    SELECT mid, unnest(string_split(actors, '|')) AS raw FROM ({CURRENT_CATALOG_SQL})
  ), LATERAL (SELECT regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a) WHERE a <> '')
SELECT a.actor, count(DISTINCT a.mid) AS n_movies, count(r.mid) AS n_ratings, avg(r.score) AS avg_score
FROM actors a LEFT JOIN ({VALID_RATINGS_SQL}) r ON a.mid = r.mid GROUP BY a.actor
"""
GENRE_COOCCURRENCE_SQL = f"""
SELECT a.genres AS genre_a, b.genres AS genre_b, count(*) AS n_movies
FROM ({MOVIE_GENRES_SQL}) a JOIN ({MOVIE_GENRES_SQL}) b ON a.mid = b.mid AND a.genres < b.genres
GROUP BY ALL
"""
USER_GENRE_PREFERENCES_SQL = f"""
SELECT l.uid, g.genres, count(*) AS n_movies, avg(l.score) AS avg_score
FROM ({LATEST_USER_RATINGS_SQL}) l JOIN ({MOVIE_GENRES_SQL}) g ON l.mid = g.mid GROUP BY ALL
"""
UNRATED_MOVIES_SQL = f"""
SELECT mid, name FROM ({CURRENT_CATALOG_SQL}) WHERE mid NOT IN (SELECT mid FROM ({VALID_RATINGS_SQL}))
"""

TAGS_PER_MOVIE_SQL = f"""
SELECT mid, array_to_string(list_sort(list(DISTINCT tag)), '|') AS tags FROM ({VALID_TAGS_SQL}) GROUP BY mid
"""
MOVIES_WITH_TAGS_SQL = f"""
SELECT m.*, t.tags FROM ({VALID_MOVIES_SQL}) m LEFT JOIN ({TAGS_PER_MOVIE_SQL}) t ON m.mid = t.mid
"""
TAG_COUNTS_SQL = f"""
SELECT tag, count(*) AS n_applications, count(DISTINCT mid) AS n_movies, count(DISTINCT uid) AS n_users
FROM ({VALID_TAGS_SQL}) GROUP BY tag
"""
TOP_TAGS_PER_MOVIE_SQL = f"""
SELECT mid, rank, tag, n FROM (
  SELECT mid, tag, n, CAST(row_number() OVER (PARTITION BY mid ORDER BY n DESC, tag ASC) AS INTEGER) AS rank
  FROM (SELECT mid, tag, count(*) AS n FROM ({VALID_TAGS_SQL}) WHERE tag <> '' GROUP BY ALL)
) WHERE rank <= 5
"""

CONFLICTING_MOVIE_LINES_SQL = f"""
SELECT mid, count(*) AS n_lines,
       count(DISTINCT (name, descri, timelong, issue, shoot, language, genres, actors, directors)) AS n_versions,
       arg_max(src, (src, line_no)) AS last_src, arg_max(line_no, (src, line_no)) AS last_line_no
FROM ({POSITIONED_MOVIES_SQL}) GROUP BY mid HAVING n_versions > 1
"""
REPEATED_RATING_LINES_SQL = f"""
SELECT uid, mid, score, timestamp, count(*) AS copies FROM ({VALID_RATINGS_SQL}) GROUP BY ALL HAVING count(*) > 1
"""
LATE_RATING_LINES_SQL = f"""
SELECT src, line_no, uid, mid, timestamp, file_month, event_month,
       CAST((file_month // 100 * 12 + file_month % 100) - (event_month // 100 * 12 + event_month % 100) AS INTEGER)
         AS months_late
FROM (
  SELECT *, CAST(regexp_extract(src, '(^|/)ratings/([0-9]{{6}})(/|$)', 2) AS INTEGER) AS file_month,
         {_YEARMONTH} AS event_month
  FROM ({POSITIONED_RATINGS_SQL})
) WHERE event_month < file_month
"""
SUSPICIOUS_RATINGS_SQL = f"""
SELECT * FROM (
  SELECT src, line_no, uid, mid, score, timestamp,
         CASE WHEN isnan(score) THEN 'nan_score'
              WHEN score NOT IN {_HALF_STARS} THEN 'off_grid_score'
              WHEN timestamp >= 2147483648 THEN 'far_future' END AS reason
  FROM ({POSITIONED_RATINGS_SQL})) WHERE reason IS NOT NULL
"""
RATINGS_FOR_UNKNOWN_MOVIES_SQL = f"""
SELECT mid, count(*) AS n_ratings, count(DISTINCT uid) AS n_users, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts
FROM ({VALID_RATINGS_SQL}) WHERE mid NOT IN (SELECT mid FROM ({VALID_MOVIES_SQL})) GROUP BY mid
"""
TAGS_FOR_UNKNOWN_MOVIES_SQL = f"""
SELECT t.mid, count(*) AS n_tags, count(DISTINCT t.uid) AS n_users,
       array_to_string(list_sort(list(DISTINCT t.tag)), '|') AS tags
FROM ({VALID_TAGS_SQL}) t WHERE t.mid NOT IN (SELECT mid FROM ({VALID_MOVIES_SQL})) GROUP BY t.mid
"""

MOVIE_PROFILE_SQL = f"""
WITH r AS (SELECT mid, count(*) AS n_ratings, avg(score) AS avg_score, count(DISTINCT uid) AS n_users,
                  max(timestamp) AS last_rated FROM ({VALID_RATINGS_SQL}) GROUP BY mid),
t AS (SELECT mid, count(*) AS n_tag_lines FROM ({VALID_TAGS_SQL}) GROUP BY mid)
SELECT c.mid, c.name, c.genres, coalesce(r.n_ratings, 0) AS n_ratings, r.avg_score,
       coalesce(r.n_users, 0) AS n_users, r.last_rated, coalesce(t.n_tag_lines, 0) AS n_tag_lines, s.tags
FROM ({CURRENT_CATALOG_SQL}) c LEFT JOIN r ON r.mid = c.mid LEFT JOIN t ON t.mid = c.mid
LEFT JOIN ({TAGS_PER_MOVIE_SQL}) s ON s.mid = c.mid
"""

GENRE_MONTHLY_TREND_SQL = f"""
SELECT g.genres, {_YEARMONTH} AS yearmonth, count(*) AS n_ratings, avg(r.score) AS avg_score
FROM ({VALID_RATINGS_SQL}) r JOIN ({MOVIE_GENRES_SQL}) g ON r.mid = g.mid GROUP BY ALL
"""
