-- Shared steps over fetched feed pages, stated in DuckDB SQL.
pv AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vj FROM feed_pages),
po AS (SELECT *, CASE WHEN json_type(vj::JSON) = 'OBJECT' THEN vj END AS oj FROM pv),
pd AS (SELECT *, CASE WHEN json_type(json_extract(oj, '$.data')) = 'ARRAY' THEN json_extract(oj, '$.data') END AS data FROM po),
elems AS (
  SELECT page_id, (i - 1)::INTEGER AS pos, data ->> ('$[' || (i - 1) || ']') AS e_raw, json_extract(data, '$[' || (i - 1) || ']') AS e
  FROM (SELECT page_id, data, unnest(range(1, json_array_length(data)::BIGINT + 1)) AS i FROM pd WHERE data IS NOT NULL)
),
fa AS (
  SELECT page_id, pos,
    json_extract_string(e, '$.uuid') AS uuid, json_extract_string(e, '$.title') AS title,
    json_extract_string(e, '$.description') AS description, json_extract_string(e, '$.keywords') AS keywords,
    json_extract_string(e, '$.snippet') AS snippet, json_extract_string(e, '$.url') AS url,
    json_extract_string(e, '$.image_url') AS image_url, json_extract_string(e, '$.language') AS language,
    json_extract_string(e, '$.published_at') AS published_at, json_extract_string(e, '$.source') AS source,
    CAST(json_extract(e, '$.categories') AS VARCHAR[]) AS categories,
    CAST(json_extract(e, '$.relevance_score') AS DOUBLE) AS relevance_score, json_extract_string(e, '$.locale') AS locale
  FROM elems
)
