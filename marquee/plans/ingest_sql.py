"""DuckDB statements of what the ingest jobs return, over the raw line tables
registered as views under their own names. They restate the parsing rules
independently of the Spark expressions and serve as test expectations."""

from __future__ import annotations

# Trim of characters U+0000..U+0020 from both ends of a field.
_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
# An optionally signed decimal integer fitting 64 bits.
_IS_INT = r"(regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL)"
# A decimal number or NaN in any letter case.
_IS_SCORE = r"(regexp_full_match({0}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR lower({0}) = 'nan')"


def _trimmed_fields(table: str, separator: str, width: int) -> str:
    fields = ", ".join(f"{_TRIM.format(f'f[{i}]')} AS f{i}" for i in range(1, width + 1))
    return (
        f"SELECT src, line_no, value, len(f) AS n, {fields} "
        f"FROM (SELECT src, line_no, value, string_split(value, '{separator}') AS f FROM {table})"
    )


PARSED_MOVIE_LINES_SQL = f"""
SELECT src, line_no, value,
       CASE WHEN n < 10 THEN 'too_few_fields' WHEN NOT {_IS_INT.format('f1')} THEN 'bad_integer' END AS reason,
       TRY_CAST(f1 AS BIGINT) AS mid, f2 AS name, f3 AS descri, f4 AS timelong, f5 AS issue, f6 AS shoot,
       f7 AS language, f8 AS genres, f9 AS actors, f10 AS directors
FROM ({_trimmed_fields('movie_lines', '^', 10)})
"""

PARSED_RATING_LINES_SQL = f"""
SELECT src, line_no, value,
       CASE WHEN n < 4 THEN 'too_few_fields'
            WHEN NOT ({_IS_INT.format('f1')} AND {_IS_INT.format('f2')} AND {_IS_INT.format('f4')}) THEN 'bad_integer'
            WHEN NOT {_IS_SCORE.format('f3')} THEN 'bad_score' END AS reason,
       TRY_CAST(f1 AS BIGINT) AS uid, TRY_CAST(f2 AS BIGINT) AS mid, TRY_CAST(f3 AS DOUBLE) AS score,
       TRY_CAST(f4 AS BIGINT) AS timestamp
FROM ({_trimmed_fields('rating_lines', ',', 4)})
"""

PARSED_TAG_LINES_SQL = f"""
SELECT src, line_no, value,
       CASE WHEN n < 4 THEN 'too_few_fields'
            WHEN NOT ({_IS_INT.format('f1')} AND {_IS_INT.format('f2')} AND {_IS_INT.format('f4')}) THEN 'bad_integer'
       END AS reason,
       TRY_CAST(f1 AS BIGINT) AS uid, TRY_CAST(f2 AS BIGINT) AS mid, f3 AS tag, TRY_CAST(f4 AS BIGINT) AS timestamp
FROM ({_trimmed_fields('tag_lines', ',', 4)})
"""

POSITIONED_MOVIES_SQL = f"""
SELECT src, line_no, mid, name, descri, timelong, issue, shoot, language, genres, actors, directors
FROM ({PARSED_MOVIE_LINES_SQL}) WHERE reason IS NULL
"""
VALID_MOVIES_SQL = f"""
SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors
FROM ({PARSED_MOVIE_LINES_SQL}) WHERE reason IS NULL
"""
POSITIONED_RATINGS_SQL = f"""
SELECT src, line_no, uid, mid, score, timestamp FROM ({PARSED_RATING_LINES_SQL}) WHERE reason IS NULL
"""
VALID_RATINGS_SQL = f"SELECT uid, mid, score, timestamp FROM ({PARSED_RATING_LINES_SQL}) WHERE reason IS NULL"
VALID_TAGS_SQL = f"SELECT uid, mid, tag, timestamp FROM ({PARSED_TAG_LINES_SQL}) WHERE reason IS NULL"

REJECTED_LINES_SQL = f"""
SELECT 'movies' AS source, src, line_no, value, reason FROM ({PARSED_MOVIE_LINES_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'ratings', src, line_no, value, reason FROM ({PARSED_RATING_LINES_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'tags', src, line_no, value, reason FROM ({PARSED_TAG_LINES_SQL}) WHERE reason IS NOT NULL
"""

CURRENT_CATALOG_SQL = f"""
SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors
FROM ({POSITIONED_MOVIES_SQL})
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY src DESC, line_no DESC) = 1
"""

RELOADED_TABLE_SUMMARY_SQL = f"""
SELECT 'movies' AS table_name, count(*) AS n_rows, sum(mid) AS mid_sum FROM ({VALID_MOVIES_SQL})
UNION ALL SELECT 'ratings', count(*), sum(mid) FROM ({VALID_RATINGS_SQL})
UNION ALL SELECT 'tags', count(*), sum(mid) FROM ({VALID_TAGS_SQL})
"""

LOAD_SUMMARY_SQL = f"""
SELECT 'movies' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS rows_written,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM ({PARSED_MOVIE_LINES_SQL})
UNION ALL
SELECT 'ratings', count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
FROM ({PARSED_RATING_LINES_SQL})
UNION ALL
SELECT 'tags', count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
FROM ({PARSED_TAG_LINES_SQL})
UNION ALL
SELECT 'movies_with_tags', count(*), 0 FROM ({VALID_MOVIES_SQL})
UNION ALL
SELECT 'search_documents', count(DISTINCT mid), 0 FROM ({VALID_MOVIES_SQL})
"""
