"""DuckDB statements of the full-text index and the answers from it."""

from __future__ import annotations

from marquee.plans.ingest_sql import CURRENT_CATALOG_SQL, VALID_TAGS_SQL
from marquee.plans.statistics_sql import TAGS_PER_MOVIE_SQL


def _terms(text: str) -> str:
    return f"regexp_extract_all(nfc_normalize(lower({text})), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')"


SEARCH_INDEX_SQL = f"""
WITH movies AS (SELECT * FROM ({CURRENT_CATALOG_SQL}) LEFT JOIN ({TAGS_PER_MOVIE_SQL}) USING (mid)),
     found AS (SELECT mid, 'name' AS field, unnest({_terms('name')}) AS term FROM movies UNION ALL
               SELECT mid, 'descri', unnest({_terms('descri')}) FROM movies UNION ALL
               SELECT mid, 'people', unnest({_terms("actors || '|' || directors")}) FROM movies UNION ALL
               SELECT mid, 'tags', unnest({_terms('tags')}) FROM movies)
SELECT term, mid, count(*) FILTER (field = 'name') AS in_name, count(*) FILTER (field = 'descri') AS in_descri,
       count(*) FILTER (field = 'people') AS in_people, count(*) FILTER (field = 'tags') AS in_tags
FROM found GROUP BY term, mid
"""

SEARCH_ANSWERS_SQL = f"""
WITH postings AS MATERIALIZED (SELECT term, mid, in_name + in_descri + in_people + in_tags AS f FROM ({SEARCH_INDEX_SQL})),
     lengths AS (SELECT mid, sum(f) AS length FROM postings GROUP BY mid),
     corpus AS (SELECT count(*) AS movies, avg(length) AS mean FROM lengths),
     having_term AS (SELECT term, count(*) AS n FROM postings GROUP BY term),
     phrases AS (SELECT DISTINCT array_to_string({_terms('tag')}, ' ') AS phrase FROM ({VALID_TAGS_SQL})),
     wanted AS (SELECT phrase, unnest(list_distinct(string_split(phrase, ' '))) AS term FROM phrases WHERE phrase <> ''),
     scored AS (SELECT phrase, mid, sum(ln(1 + (movies - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS score
                FROM wanted JOIN postings USING (term) JOIN having_term USING (term) JOIN lengths USING (mid), corpus GROUP BY ALL)
SELECT phrase, rank, mid, name, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, mid) AS INTEGER) AS rank FROM scored WHERE score > 0)
JOIN ({CURRENT_CATALOG_SQL}) USING (mid) WHERE rank <= 10
"""
