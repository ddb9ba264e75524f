-- approx_top_words (exact counts satisfy the error bound)
SELECT word, n::DOUBLE AS est_count FROM (
  SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 50)
