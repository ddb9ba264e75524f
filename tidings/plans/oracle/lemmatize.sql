-- lemmatize
SELECT t.object_key, coalesce(k.words, []::VARCHAR[]) AS words FROM toks t
LEFT JOIN (SELECT object_key, list(word ORDER BY tpos) AS words FROM words GROUP BY object_key) k USING (object_key)
