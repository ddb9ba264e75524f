-- category_cooccurrence
, c AS (SELECT DISTINCT object_key, unnest(categories) AS category FROM articles)
SELECT a.category AS category_a, b.category AS category_b, count(*)::BIGINT AS articles
FROM c a JOIN c b ON a.object_key = b.object_key AND a.category < b.category
WHERE a.category IS NOT NULL AND b.category IS NOT NULL GROUP BY ALL
