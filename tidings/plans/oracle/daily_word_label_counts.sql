-- daily_word_label_counts
SELECT CAST(s.ts AS DATE) AS day, w.word,
  count(*) FILTER (WHERE w.label = 'negative')::BIGINT AS negative,
  count(*) FILTER (WHERE w.label = 'positive')::BIGINT AS positive
FROM words w JOIN sent s USING (object_key) WHERE s.ts IS NOT NULL AND w.word <> '' GROUP BY ALL
