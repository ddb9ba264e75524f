-- unknown_payload_fields
-- uses: _messages
SELECT field, count(*)::BIGINT AS messages,
  count(*) FILTER (WHERE json_type(json_extract(oj, '$."' || field || '"')) <> 'NULL')::BIGINT AS non_null
FROM (SELECT DISTINCT "partition", "offset", oj, unnest(json_keys(oj)) AS field FROM routed WHERE oj IS NOT NULL)
WHERE field NOT IN ('uuid', 'title', 'description', 'keywords', 'snippet', 'url', 'image_url', 'language',
                    'published_at', 'source', 'categories', 'relevance_score', 'locale')
GROUP BY field
