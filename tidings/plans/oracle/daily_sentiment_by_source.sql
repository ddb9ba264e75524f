-- daily_sentiment_by_source
SELECT CAST(ts AS DATE) AS day, source, count(*)::BIGINT AS articles,
  count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive,
  count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative, avg(polarity) AS mean_polarity
FROM sent WHERE ts IS NOT NULL AND source IS NOT NULL GROUP BY ALL
