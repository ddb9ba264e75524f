-- field_quality_report
-- standalone
SELECT column_name, rows, nulls, empties, invalid FROM (
  SELECT 'uuid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE uuid IS NULL) AS nulls, count(*) FILTER (WHERE uuid = '') AS empties, 0 AS invalid FROM articles
  UNION ALL SELECT 'title', count(*), count(*) FILTER (WHERE title IS NULL), count(*) FILTER (WHERE title = ''), 0 FROM articles
  UNION ALL SELECT 'description', count(*), count(*) FILTER (WHERE description IS NULL), count(*) FILTER (WHERE description = ''), 0 FROM articles
  UNION ALL SELECT 'keywords', count(*), count(*) FILTER (WHERE keywords IS NULL), count(*) FILTER (WHERE keywords = ''), 0 FROM articles
  UNION ALL SELECT 'snippet', count(*), count(*) FILTER (WHERE snippet IS NULL), count(*) FILTER (WHERE snippet = ''), 0 FROM articles
  UNION ALL SELECT 'url', count(*), count(*) FILTER (WHERE url IS NULL), count(*) FILTER (WHERE url = ''), 0 FROM articles
  UNION ALL SELECT 'image_url', count(*), count(*) FILTER (WHERE image_url IS NULL), count(*) FILTER (WHERE image_url = ''), 0 FROM articles
  UNION ALL SELECT 'language', count(*), count(*) FILTER (WHERE language IS NULL), count(*) FILTER (WHERE language = ''), 0 FROM articles
  UNION ALL SELECT 'published_at', count(*), count(*) FILTER (WHERE published_at IS NULL), count(*) FILTER (WHERE published_at = ''),
    count(*) FILTER (WHERE published_at IS NOT NULL AND NOT (regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
      AND strftime(try_strptime(substr(published_at, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(published_at, 1, 10)
      AND try_strptime(regexp_replace(published_at, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) IS NOT NULL)) FROM articles
  UNION ALL SELECT 'source', count(*), count(*) FILTER (WHERE source IS NULL), count(*) FILTER (WHERE source = ''), 0 FROM articles
  UNION ALL SELECT 'categories', count(*), count(*) FILTER (WHERE categories IS NULL), count(*) FILTER (WHERE len(categories) = 0), 0 FROM articles
  UNION ALL SELECT 'locale', count(*), count(*) FILTER (WHERE locale IS NULL), count(*) FILTER (WHERE locale = ''), 0 FROM articles)
