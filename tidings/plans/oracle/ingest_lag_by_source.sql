-- ingest_lag_by_source
-- uses: _messages
SELECT source, count(*)::BIGINT AS messages, avg(lag_s) AS mean_lag_s, max(lag_s)::BIGINT AS max_lag_s,
  count(*) FILTER (WHERE lag_s > 86400) / count(*) AS late_share
FROM (SELECT json_extract_string(payload, '$.source') AS source, floor((epoch_us("timestamp") - epoch_us(pts)) / 1e6)::BIGINT AS lag_s
      FROM arch WHERE status = 'accepted' AND pts IS NOT NULL)
WHERE source IS NOT NULL GROUP BY source
