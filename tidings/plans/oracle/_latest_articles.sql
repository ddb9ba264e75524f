-- Articles as the latest accepted topic version of each story (after _messages).
articles AS (
  SELECT l.object_key, json_extract_string(a.oj, '$.uuid') AS uuid, json_extract_string(a.oj, '$.title') AS title,
    json_extract_string(a.oj, '$.description') AS description, json_extract_string(a.oj, '$.keywords') AS keywords,
    json_extract_string(a.oj, '$.snippet') AS snippet, json_extract_string(a.oj, '$.url') AS url,
    json_extract_string(a.oj, '$.image_url') AS image_url, json_extract_string(a.oj, '$.language') AS language,
    json_extract_string(a.oj, '$.published_at') AS published_at, json_extract_string(a.oj, '$.source') AS source,
    CAST(json_extract(a.oj, '$.categories') AS VARCHAR[]) AS categories,
    CAST(json_extract(a.oj, '$.relevance_score') AS DOUBLE) AS relevance_score, json_extract_string(a.oj, '$.locale') AS locale,
    l."timestamp" AS stored_at
  FROM latest l JOIN routed a USING ("partition", "offset")
)
