"""DuckDB statements of what the wide-column jobs return, over the tables
``author_cells`` and ``cell_mutations`` registered as views."""

from __future__ import annotations

from marquee.plans.ingest_sql import CURRENT_CATALOG_SQL

CURRENT_AUTHOR_CELLS_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, ts) AS value FROM author_cells GROUP BY ALL
"""

LATEST_CELL_VERSIONS_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, ts) AS value, max(ts) AS ts, count(DISTINCT ts) AS n_versions
FROM author_cells GROUP BY ALL
"""

AUTHOR_ROWS_SQL = f"""
SELECT rowkey,
       max(value) FILTER (WHERE family = 'author' AND qualifier = 'name') AS name,
       max(value) FILTER (WHERE family = 'author' AND qualifier = 'age') AS age,
       max(value) FILTER (WHERE family = 'author' AND qualifier = 'institution') AS institution,
       max(value) FILTER (WHERE family = 'paper' AND qualifier = 'title') AS title,
       max(value) FILTER (WHERE family = 'paper' AND qualifier = 'conference') AS conference
FROM ({CURRENT_AUTHOR_CELLS_SQL}) GROUP BY rowkey
"""

AUTHOR_NAME_SCAN_SQL = f"""
SELECT rowkey, max(value) FILTER (WHERE qualifier = 'name') AS value
FROM ({CURRENT_AUTHOR_CELLS_SQL}) WHERE family = 'author' GROUP BY rowkey
"""

CELL_DUMP_LINES_SQL = f"""
SELECT 'rowkey:' || rowkey || ',family:' || family || ',column:' || qualifier || ',value:' || value AS line
FROM ({CURRENT_AUTHOR_CELLS_SQL})
"""

UPSERTED_CELLS_SQL = f"""
WITH puts AS (
  SELECT rowkey, family, qualifier, arg_max([value], (seq, value IS NOT NULL, value)) AS winner
  FROM cell_mutations WHERE op = 'put' GROUP BY ALL)
SELECT rowkey, family, qualifier, CASE WHEN p.winner IS NULL THEN c.value ELSE p.winner[1] END AS value
FROM ({CURRENT_AUTHOR_CELLS_SQL}) c FULL OUTER JOIN puts p USING (rowkey, family, qualifier)
"""

DELETED_CELLS_SQL = f"""
SELECT * FROM ({CURRENT_AUTHOR_CELLS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations m WHERE m.op = 'delete' AND m.rowkey = c.rowkey
                  AND m.family = c.family AND m.qualifier = c.qualifier)
"""

MUTATED_CELLS_SQL = f"""
WITH deciding AS (
  SELECT rowkey, family, qualifier,
         arg_max(op, (seq, CASE WHEN op = 'delete' THEN 1 ELSE 0 END, value)) AS op,
         arg_max(value, (seq, CASE WHEN op = 'delete' THEN 1 ELSE 0 END, value)) AS value,
         max(seq) AS seq
  FROM cell_mutations GROUP BY ALL)
SELECT rowkey, family, qualifier,
       CASE WHEN d.op IS NULL THEN c.value ELSE d.value END AS value, d.seq AS updated_seq
FROM ({CURRENT_AUTHOR_CELLS_SQL}) c FULL OUTER JOIN deciding d USING (rowkey, family, qualifier)
WHERE d.op IS NULL OR d.op = 'put'
"""

CELL_QUALIFIER_COUNTS_SQL = f"""
SELECT v.family, v.qualifier, count(DISTINCT v.rowkey) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT rowkey, ts FROM author_cells a
         WHERE a.family = v.family AND a.qualifier = v.qualifier)) AS n_versions,
       count(*) FILTER (WHERE v.value = '') AS n_empty
FROM ({CURRENT_AUTHOR_CELLS_SQL}) v GROUP BY ALL
"""

AUTHORS_PER_CONFERENCE_SQL = f"""
SELECT conference, count(*) AS n_authors FROM ({AUTHOR_ROWS_SQL}) WHERE conference IS NOT NULL GROUP BY ALL
"""

CATALOG_CELLS_SQL = f"""
SELECT CAST(mid AS VARCHAR) AS rowkey, family, qualifier, value FROM (
  SELECT mid, 'info' AS family, 'mid' AS qualifier, CAST(mid AS VARCHAR) AS value FROM ({CURRENT_CATALOG_SQL})
  UNION ALL SELECT mid, 'info', 'name', name FROM ({CURRENT_CATALOG_SQL})
  UNION ALL SELECT mid, 'info', 'genres', genres FROM ({CURRENT_CATALOG_SQL})
  UNION ALL SELECT mid, 'info', 'issue', issue FROM ({CURRENT_CATALOG_SQL})
  UNION ALL SELECT mid, 'info', 'language', language FROM ({CURRENT_CATALOG_SQL})
  UNION ALL SELECT mid, 'info', 'shoot', shoot FROM ({CURRENT_CATALOG_SQL})
  UNION ALL SELECT mid, 'people', 'actors', actors FROM ({CURRENT_CATALOG_SQL})
  UNION ALL SELECT mid, 'people', 'directors', directors FROM ({CURRENT_CATALOG_SQL})
  UNION ALL SELECT mid, 'extra', 'timelong', timelong FROM ({CURRENT_CATALOG_SQL})
  UNION ALL SELECT mid, 'extra', 'descri', descri FROM ({CURRENT_CATALOG_SQL})
) WHERE value IS NOT NULL
"""

CELL_HISTORY_SQL = """
WITH actions AS (
  SELECT rowkey, family, qualifier, ts AS t, 0 AS force, value FROM author_cells UNION ALL
  SELECT rowkey, family, qualifier, seq, CASE op WHEN 'delete' THEN 2 ELSE 1 END, value FROM cell_mutations),
acting AS (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier, t ORDER BY force DESC, value DESC NULLS LAST) AS place FROM actions)
SELECT rowkey, family, qualifier, valid_from, valid_to, value FROM (
  SELECT rowkey, family, qualifier, t AS valid_from, lead(t) OVER (PARTITION BY rowkey, family, qualifier ORDER BY t) AS valid_to, value, force
  FROM acting WHERE place = 1) WHERE force < 2
"""
