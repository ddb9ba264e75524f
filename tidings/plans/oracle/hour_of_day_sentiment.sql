-- hour_of_day_sentiment
SELECT hour(ts)::INTEGER AS hour, count(*)::BIGINT AS articles,
  count(*) FILTER (WHERE label = 'positive') / count(*) AS positive_share, avg(polarity) AS mean_polarity
FROM sent WHERE ts IS NOT NULL GROUP BY ALL
