-- emerging_terms
, o AS (SELECT w.word, CAST(s.ts AS DATE) AS day, count(*)::BIGINT AS n_day FROM words w JOIN sent s USING (object_key)
           WHERE s.ts IS NOT NULL AND w.word <> '' GROUP BY ALL),
m AS (SELECT a.day, a.word, a.n_day, coalesce(sum(b.n_day), 0) / 7.0 AS mean_prev7
      FROM o a LEFT JOIN o b ON a.word = b.word AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL)
SELECT day, word, n_day, mean_prev7, CASE WHEN mean_prev7 > 0 THEN n_day / mean_prev7 END AS ratio
FROM m WHERE day >= (SELECT min(day) FROM o) + 7 AND n_day >= 20 AND n_day >= 5 * mean_prev7
