-- topic_subscribe
-- uses: _messages
SELECT "partition", "offset", "timestamp",
  CASE WHEN reject_reason IS DISTINCT FROM 'malformed' AND reject_reason IS DISTINCT FROM 'null_value' THEN json_extract_string(oj, '$.uuid') END AS uuid,
  CASE WHEN reject_reason IS DISTINCT FROM 'malformed' AND reject_reason IS DISTINCT FROM 'null_value' THEN json_extract_string(oj, '$.title') END AS title,
  CASE WHEN reject_reason IS DISTINCT FROM 'malformed' AND reject_reason IS DISTINCT FROM 'null_value' THEN json_extract_string(oj, '$.published_at') END AS published_at,
  CASE WHEN reject_reason IS DISTINCT FROM 'malformed' AND reject_reason IS DISTINCT FROM 'null_value' THEN json_extract_string(oj, '$.language') END AS language,
  CASE WHEN reject_reason IS DISTINCT FROM 'malformed' AND reject_reason IS DISTINCT FROM 'null_value' THEN json_extract_string(oj, '$.source') END AS source,
  CASE WHEN reject_reason IS DISTINCT FROM 'malformed' AND reject_reason IS DISTINCT FROM 'null_value' THEN CAST(json_extract(oj, '$.categories') AS VARCHAR[]) END AS categories
FROM routed
