-- stream_reject_rate
-- uses: _messages
SELECT date_trunc('hour', "timestamp") AS window_start, count(*)::BIGINT AS messages,
  count(*) FILTER (WHERE reject_reason = 'null_value')::BIGINT AS null_value,
  count(*) FILTER (WHERE reject_reason = 'malformed')::BIGINT AS malformed,
  count(*) FILTER (WHERE reject_reason = 'missing_key')::BIGINT AS missing_key,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) / count(*) AS reject_share
FROM routed GROUP BY ALL
