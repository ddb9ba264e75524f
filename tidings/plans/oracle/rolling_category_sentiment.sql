-- rolling_category_sentiment
, daily AS (
  SELECT CAST(ts AS DATE) AS day, category, count(*) AS articles, count(*) FILTER (WHERE label = 'positive') AS positive
  FROM (SELECT DISTINCT object_key, ts, label, unnest(categories) AS category FROM sent WHERE ts IS NOT NULL)
  WHERE category IS NOT NULL GROUP BY ALL)
SELECT a.category, a.day, sum(b.articles)::BIGINT AS articles_7d, sum(b.positive)::BIGINT AS positive_7d,
  sum(b.positive) / sum(b.articles) AS positive_share_7d
FROM daily a JOIN daily b ON a.category = b.category AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.category, a.day
