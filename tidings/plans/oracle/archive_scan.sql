-- archive_scan
-- uses: _messages
SELECT l.object_key, l.publish_date, a.pts AS ts,
  json_extract_string(l.payload, '$.uuid') AS uuid, json_extract_string(l.payload, '$.title') AS title,
  json_extract_string(l.payload, '$.description') AS description, json_extract_string(l.payload, '$.snippet') AS snippet,
  json_extract_string(l.payload, '$.language') AS language, json_extract_string(l.payload, '$.published_at') AS published_at,
  json_extract_string(l.payload, '$.source') AS source, CAST(json_extract(l.payload, '$.categories') AS VARCHAR[]) AS categories
FROM latest l JOIN arch a USING ("partition", "offset")
