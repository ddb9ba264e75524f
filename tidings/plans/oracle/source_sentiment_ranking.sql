-- source_sentiment_ranking
SELECT source, articles, mean_polarity,
  row_number() OVER (ORDER BY mean_polarity DESC, source)::INTEGER AS rank
FROM (SELECT source, count(*)::BIGINT AS articles, avg(polarity) AS mean_polarity FROM sent
      WHERE source IS NOT NULL GROUP BY source HAVING count(*) >= 50)
