-- standalone
SELECT object_key, (i - 1)::INTEGER AS idx, categories[i] AS category
FROM (SELECT object_key, categories, generate_subscripts(categories, 1) AS i FROM articles)
