-- source_category_mix
, dated AS (SELECT object_key, source, categories, date_trunc('month', CAST(ts AS DATE))::DATE AS month FROM art
            WHERE source IS NOT NULL AND ts IS NOT NULL),
totals AS (SELECT source, month, count(*) AS total FROM dated GROUP BY ALL),
cats AS (SELECT DISTINCT object_key, source, month, unnest(categories) AS category FROM dated)
SELECT c.source, c.month, c.category, count(*)::BIGINT AS articles, count(*) / any_value(t.total) AS share
FROM cats c JOIN totals t USING (source, month) WHERE c.category IS NOT NULL GROUP BY c.source, c.month, c.category
