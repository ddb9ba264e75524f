-- bigram_counts_per_label
, w2 AS (SELECT object_key, label, word, row_number() OVER (PARTITION BY object_key ORDER BY tpos) AS pos FROM words)
SELECT a.word AS first, b.word AS second, a.label, count(*)::BIGINT AS n
FROM w2 a JOIN w2 b ON a.object_key = b.object_key AND b.pos = a.pos + 1
WHERE a.word <> '' AND b.word <> '' GROUP BY ALL HAVING count(*) >= 5
