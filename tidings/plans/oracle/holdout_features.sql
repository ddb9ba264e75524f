-- holdout_features
, train_freq AS (
  SELECT w.word, count(*) FILTER (WHERE w.label = 'negative')::BIGINT AS negative, count(*) FILTER (WHERE w.label = 'positive')::BIGINT AS positive
  FROM words w JOIN sent s USING (object_key) WHERE s.ts < TIMESTAMPTZ '2024-08-01 00:00:00+00' GROUP BY w.word),
hgrp AS (
  SELECT s.title, s.description, s.snippet, s.language, s.ts, s.source, s.categories, s.label,
    list(w.word ORDER BY w.object_key, w.tpos) AS words,
    coalesce(sum(f.positive), 0)::BIGINT AS positive_freq, coalesce(sum(f.negative), 0)::BIGINT AS negative_freq
  FROM words w JOIN sent s USING (object_key) LEFT JOIN train_freq f ON f.word = w.word
  WHERE s.ts >= TIMESTAMPTZ '2024-08-01 00:00:00+00'
  GROUP BY s.title, s.description, s.snippet, s.language, s.ts, s.source, s.categories, s.label)
SELECT title, description, snippet, language, ts AS timestamp, source, unnest(categories) AS categories, words,
  [1, positive_freq, negative_freq]::BIGINT[] AS feature, CASE WHEN label = 'positive' THEN 1 ELSE 0 END AS actual_label FROM hgrp
