"""DuckDB statement that compares all movies with each other by content."""

from __future__ import annotations

from marquee.plans.ingest_sql import CURRENT_CATALOG_SQL, VALID_TAGS_SQL


def _tokens(column: str) -> str:
    return (f"SELECT mid, '{column}' AS kind, regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS feature "
            f"FROM (SELECT mid, unnest(string_split({column}, '|')) AS t FROM catalog)")


ALL_CONTENT_SIMILARITIES_SQL = f"""
WITH catalog AS MATERIALIZED ({CURRENT_CATALOG_SQL}),
     features AS MATERIALIZED (SELECT DISTINCT * FROM (
       {_tokens('genres')} UNION ALL {_tokens('actors')} UNION ALL SELECT mid, 'directors', directors FROM catalog
       UNION ALL SELECT mid, 'tag', lower(tag) FROM ({VALID_TAGS_SQL}) WHERE mid IN (SELECT mid FROM catalog))
       WHERE feature <> '' AND NOT (kind = 'genres' AND feature = '(no genres listed)')),
     weights AS (SELECT kind, feature, ln((SELECT count(*) FROM catalog) / count(*)) ** 2 AS squared FROM features GROUP BY ALL),
     weighted AS MATERIALIZED (SELECT * FROM features JOIN weights USING (kind, feature)),
     own AS (SELECT mid, sum(squared) AS own FROM weighted GROUP BY mid)
SELECT mid, other_mid, common / sqrt(a.own * b.own) AS sim
FROM (SELECT x.mid, y.mid AS other_mid, sum(x.squared) AS common FROM weighted x JOIN weighted y USING (kind, feature) WHERE x.mid <> y.mid GROUP BY ALL) p
JOIN own a USING (mid) JOIN own b ON b.mid = other_mid WHERE common > 0
"""
