-- vocabulary_growth
, o AS (SELECT DISTINCT w.word, CAST(s.ts AS DATE) AS day FROM words w JOIN sent s USING (object_key)
           WHERE s.ts IS NOT NULL AND w.word <> ''),
f AS (SELECT word, min(day) AS day FROM o GROUP BY word),
d AS (SELECT DISTINCT day FROM o)
SELECT d.day, count(f.word)::BIGINT AS new_words,
  (sum(count(f.word)) OVER (ORDER BY d.day))::BIGINT AS vocabulary
FROM d LEFT JOIN f USING (day) GROUP BY d.day
