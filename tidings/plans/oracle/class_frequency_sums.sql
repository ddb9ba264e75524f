-- class_frequency_sums
, grp AS (
  SELECT s.title, s.description, s.snippet, s.language, s.ts, s.source, s.categories, s.label,
    list(w.word ORDER BY w.object_key, w.tpos) AS words, count(DISTINCT w.object_key)::BIGINT AS n_articles,
    sum(f.positive)::BIGINT AS positive_freq, sum(f.negative)::BIGINT AS negative_freq
  FROM words w JOIN sent s USING (object_key) JOIN freq f ON f.word = w.word
  GROUP BY s.title, s.description, s.snippet, s.language, s.ts, s.source, s.categories, s.label)
SELECT title, description, snippet, language, ts, source, categories, label, positive_freq, negative_freq FROM grp
