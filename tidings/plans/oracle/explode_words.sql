-- explode_words
SELECT object_key, (row_number() OVER (PARTITION BY object_key ORDER BY tpos) - 1)::INTEGER AS pos, word, label FROM words
