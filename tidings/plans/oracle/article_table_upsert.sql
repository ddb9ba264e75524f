-- article_table_upsert
-- uses: _messages
, upd AS (
  SELECT l.object_key, json_extract_string(a.oj, '$.uuid') AS uuid, json_extract_string(a.oj, '$.title') AS title,
    json_extract_string(a.oj, '$.description') AS description, json_extract_string(a.oj, '$.snippet') AS snippet,
    json_extract_string(a.oj, '$.language') AS language, json_extract_string(a.oj, '$.published_at') AS published_at,
    json_extract_string(a.oj, '$.source') AS source, CAST(json_extract(a.oj, '$.categories') AS VARCHAR[]) AS categories,
    l."timestamp" AS updated_at, 0 AS prio
  FROM latest l JOIN routed a USING ("partition", "offset")
),
allv AS (
  SELECT object_key, uuid, title, description, snippet, language, published_at, source, categories, stored_at AS updated_at, 1 AS prio FROM articles
  UNION ALL SELECT * FROM upd
)
SELECT object_key, uuid, title, description, snippet, language, published_at, source, categories, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY updated_at DESC, prio DESC) AS rn FROM allv) WHERE rn = 1
