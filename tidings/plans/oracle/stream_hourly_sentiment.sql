-- stream_hourly_sentiment
-- uses: _messages _latest_articles _chain
SELECT date_trunc('hour', ts) AS window_start, count(*)::BIGINT AS stories,
  count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive, count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative,
  avg(polarity) AS mean_polarity
FROM sent WHERE ts IS NOT NULL GROUP BY ALL
