-- Shared steps of the ingest path, stated in DuckDB SQL.
msg AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
decoded AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS vj FROM (SELECT *, decode(value) AS payload FROM msg)
),
objs AS (
  SELECT *, CASE WHEN json_type(vj::JSON) = 'OBJECT' THEN vj END AS oj FROM decoded
),
routed AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN oj IS NULL THEN 'malformed'
         WHEN json_extract_string(oj, '$.uuid') IS NULL OR json_extract_string(oj, '$.published_at') IS NULL THEN 'missing_key'
    END AS reject_reason
  FROM objs
),
arch AS (
  SELECT
    CASE WHEN reject_reason IS NULL THEN 'news-articles/' || json_extract_string(oj, '$.published_at') || '_' || json_extract_string(oj, '$.uuid') || '.json' END AS object_key,
    payload, "timestamp", "partition", "offset", reject_reason,
    CASE WHEN reject_reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
    CASE WHEN reject_reason IS NULL THEN CAST(pts AS DATE) END AS publish_date,
    pts
  FROM (
    SELECT *,
      CASE WHEN reject_reason IS NULL AND regexp_full_match(json_extract_string(oj, '$.published_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
            AND strftime(try_strptime(substr(json_extract_string(oj, '$.published_at'), 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(json_extract_string(oj, '$.published_at'), 1, 10)
        THEN try_strptime(regexp_replace(json_extract_string(oj, '$.published_at'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])
      END AS pts
    FROM routed)
),
latest AS (
  SELECT object_key, payload, "timestamp", "partition", "offset", publish_date FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM arch WHERE status = 'accepted') WHERE rn = 1
)
