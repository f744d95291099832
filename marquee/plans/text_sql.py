"""DuckDB statements of what the text and list jobs return."""

from __future__ import annotations

WORD_COUNTS_SQL = r"""
WITH lines AS (
  SELECT unnest(string_split(regexp_replace(text, '\r\n|\r', chr(10), 'g'), chr(10))) AS line
  FROM documents WHERE text IS NOT NULL),
tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines)
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

REGION_SUPPLIER_PAIRS_SQL = """
SELECT CAST(r.r_regionkey AS DOUBLE) AS a, CAST(s.s_acctbal AS DOUBLE) AS b FROM region r, supplier s
"""
