-- remove_stopwords
SELECT t.object_key, coalesce(k.kept, []::VARCHAR[]) AS kept FROM toks t
LEFT JOIN (SELECT object_key, list(token ORDER BY tpos) AS kept FROM kept GROUP BY object_key) k USING (object_key)
