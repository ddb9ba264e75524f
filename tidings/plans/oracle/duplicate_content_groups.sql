-- duplicate_content_groups
-- standalone
SELECT min(object_key) AS first_object_key, count(*)::BIGINT AS n_objects, count(DISTINCT source)::BIGINT AS n_sources,
  min(stored_at) AS first_stored, max(stored_at) AS last_stored
FROM articles WHERE title IS NOT NULL AND description IS NOT NULL AND snippet IS NOT NULL
GROUP BY title, description, snippet HAVING count(*) >= 2
