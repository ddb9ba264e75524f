-- tfidf_top_terms
, cats AS (SELECT DISTINCT object_key, unnest(categories) AS category FROM sent),
tf AS (SELECT c.category, w.word, count(*)::BIGINT AS tf FROM words w JOIN cats c USING (object_key)
       WHERE w.word <> '' AND c.category IS NOT NULL GROUP BY ALL),
dfw AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
cc AS (SELECT count(DISTINCT category) AS c FROM tf),
sc AS (SELECT tf.category, tf.word, tf.tf, tf.tf * ln(cc.c / dfw.df) AS score FROM tf JOIN dfw USING (word), cc)
SELECT category, rank, word, tf, score FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, word)::INTEGER AS rank FROM sc) WHERE rank <= 10
