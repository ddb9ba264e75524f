-- category_label_share
SELECT category, count(*)::BIGINT AS articles,
  count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive,
  count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative,
  count(*) FILTER (WHERE label = 'positive') / count(*) AS positive_share
FROM (SELECT DISTINCT object_key, label, unnest(categories) AS category FROM sent)
WHERE category IS NOT NULL GROUP BY ALL
