"""DuckDB statements of what the collection jobs return, over ``movie_docs``,
``stored_counts`` and the line tables registered as views. JSON values are
typed with DuckDB's own JSON functions, independently of the Spark reader."""

from __future__ import annotations

from marquee.plans.ingest_sql import CURRENT_CATALOG_SQL
from marquee.plans.statistics_sql import RATING_COUNTS_SQL, TAGS_PER_MOVIE_SQL

_TEXT = r"json_extract_string(doc, '$.{f}')"
_TRIMMED = r"regexp_replace(json_extract_string(doc, '$.{f}'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_AS_DOUBLE = "TRY_CAST(json_extract_string(doc, '$.{f}') AS DOUBLE)"

# The integer a JSON field holds: an integer, an integral number, or a string
# of decimal digits with optional sign and surrounding blanks; NULL otherwise.
_INTEGER_FIELD = f"""(CASE json_type(doc, '$.{{f}}')
  WHEN 'BIGINT' THEN TRY_CAST({_TEXT} AS BIGINT)
  WHEN 'UBIGINT' THEN TRY_CAST({_TEXT} AS BIGINT)
  WHEN 'DOUBLE' THEN CASE WHEN {_AS_DOUBLE} = floor({_AS_DOUBLE}) THEN TRY_CAST({_AS_DOUBLE} AS BIGINT) END
  WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?[0-9]+') THEN TRY_CAST({_TRIMMED} AS BIGINT) END
END)"""


def _int_field(name: str) -> str:
    return _INTEGER_FIELD.replace("{f}", name)


def _int32_field(name: str) -> str:
    value = _int_field(name)
    return f"(CASE WHEN {value} BETWEEN -2147483648 AND 2147483647 THEN CAST({value} AS INTEGER) END)"


_MOVIE_TEXT = ["name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors"]
_TEXT_COLUMNS = ", ".join(f"json_extract_string(doc, '$.{c}') AS {c}" for c in _MOVIE_TEXT)

TYPED_MOVIE_DOCUMENTS_SQL = f"""
SELECT * FROM (
  SELECT json_extract_string(doc, '$._id') AS _id, {_int_field('mid')} AS mid, {_TEXT_COLUMNS} FROM movie_docs
) WHERE mid IS NOT NULL
"""

DECLARED_COUNT_RECORDS_SQL = f"""
SELECT {_int32_field('mid')} AS mid, {_int32_field('count')} AS count FROM stored_counts
"""

FREQUENT_STORED_COUNTS_SQL = f"SELECT mid, count FROM ({DECLARED_COUNT_RECORDS_SQL}) WHERE count > 3"

# The inferred schema depends on the documents; this statement fixes the one
# that stored counts holding string, integer and fractional counts infer.
INFERRED_COUNT_DOCUMENTS_SQL = """
SELECT json_extract_string(doc, '$._id') AS _id,
       CASE WHEN json_type(doc, '$.count') = 'VARCHAR' THEN json_extract_string(doc, '$.count')
            WHEN json_type(doc, '$.count') = 'NULL' THEN NULL
            ELSE CAST(json_extract(doc, '$.count') AS VARCHAR) END AS count,
       TRY_CAST(json_extract_string(doc, '$.mid') AS BIGINT) AS mid
FROM stored_counts
"""

STALE_COUNT_CHECK_SQL = f"""
WITH stored AS (
  SELECT mid, max(count) AS stored_count FROM (
    SELECT {_int_field('mid')} AS mid, {_int_field('count')} AS count FROM stored_counts
  ) WHERE mid IS NOT NULL GROUP BY mid),
fresh AS ({RATING_COUNTS_SQL})
SELECT coalesce(s.mid, f.mid) AS mid, s.stored_count, f.count AS fresh_count, f.count - s.stored_count AS diff
FROM stored s FULL OUTER JOIN fresh f ON s.mid = f.mid
"""

DUPLICATE_DOCUMENT_MIDS_SQL = f"""
WITH ids AS (
  SELECT 'movie_docs' AS collection, mid, _id FROM ({TYPED_MOVIE_DOCUMENTS_SQL})
  UNION ALL
  SELECT 'stored_counts', {_int_field('mid')}, json_extract_string(doc, '$._id') FROM stored_counts
)
SELECT collection, mid, count(*) AS n_docs, list_sort(list(_id)) AS ids
FROM ids WHERE mid IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

LATEST_MOVIE_DOCUMENTS_SQL = f"""
SELECT * FROM ({TYPED_MOVIE_DOCUMENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY _id DESC) = 1
"""

MERGED_CATALOG_SQL = f"""
SELECT mid, {', '.join(_MOVIE_TEXT)}, 'file' AS origin FROM ({CURRENT_CATALOG_SQL})
UNION ALL
SELECT mid, {', '.join(_MOVIE_TEXT)}, 'store' FROM ({LATEST_MOVIE_DOCUMENTS_SQL})
WHERE mid NOT IN (SELECT mid FROM ({CURRENT_CATALOG_SQL}))
"""

_DIFFERING = " || ".join(
    f"CASE WHEN i.{c} IS DISTINCT FROM s.{c} THEN ['{c}'] ELSE []::VARCHAR[] END" for c in _MOVIE_TEXT
)
CATALOG_DIFF_SQL = f"""
SELECT * FROM (
  SELECT coalesce(i.mid, s.mid) AS mid,
         CASE WHEN s.mid IS NULL THEN 'added' WHEN i.mid IS NULL THEN 'removed'
              WHEN len({_DIFFERING}) > 0 THEN 'changed' END AS change,
         CASE WHEN i.mid IS NOT NULL AND s.mid IS NOT NULL THEN {_DIFFERING} ELSE []::VARCHAR[] END AS changed_fields
  FROM ({CURRENT_CATALOG_SQL}) i FULL OUTER JOIN ({LATEST_MOVIE_DOCUMENTS_SQL}) s ON i.mid = s.mid
) WHERE change IS NOT NULL
"""

_CELL_LAYOUT = [("info", "_id"), ("info", "mid"), ("info", "name"), ("info", "genres"), ("info", "issue"),
                ("info", "language"), ("info", "shoot"), ("people", "actors"), ("people", "directors"),
                ("extra", "timelong"), ("extra", "descri")]
MOVIE_DOCUMENT_CELLS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT CAST(mid AS VARCHAR) AS rowkey, '{fam}' AS family, '{q}' AS qualifier, "
    f"CAST({q} AS VARCHAR) AS value FROM ({LATEST_MOVIE_DOCUMENTS_SQL})"
    for fam, q in _CELL_LAYOUT
) + ") WHERE value IS NOT NULL"

MOVIE_SEARCH_DOCUMENTS_SQL = f"""
SELECT CAST(c.mid AS VARCHAR) AS id,
       CASE WHEN t.tags IS NULL THEN json_object('mid', c.mid, 'name', c.name)
            ELSE json_object('mid', c.mid, 'name', c.name, 'tags', t.tags) END::VARCHAR AS doc
FROM ({CURRENT_CATALOG_SQL}) c LEFT JOIN ({TAGS_PER_MOVIE_SQL}) t ON c.mid = t.mid
"""

