-- point_in_time_features
, dated AS (SELECT w.*, CAST(a.stored_at AT TIME ZONE 'UTC' AS DATE) AS day FROM words w JOIN articles a USING (object_key)),
per_day AS (
  SELECT word, day, count(*) FILTER (WHERE label = 'positive') AS positive, count(*) FILTER (WHERE label = 'negative') AS negative
  FROM dated GROUP BY word, day)
SELECT d.object_key, d.day,
  [1, sum(coalesce((SELECT sum(positive) FROM per_day p WHERE p.word = d.word AND p.day < d.day), 0)),
      sum(coalesce((SELECT sum(negative) FROM per_day p WHERE p.word = d.word AND p.day < d.day), 0))]::BIGINT[] AS feature,
  CASE WHEN label = 'positive' THEN 1 ELSE 0 END AS actual_label
FROM dated d GROUP BY d.object_key, d.day, d.label
