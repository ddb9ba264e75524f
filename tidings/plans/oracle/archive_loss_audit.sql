-- archive_loss_audit
-- uses: _messages _topic_articles
, compared AS (
  SELECT t.object_key, a.object_key IS NULL AS missing, t.stored_at AS topic_time,
    list_filter([
      CASE WHEN t.title IS DISTINCT FROM a.title THEN 'title' END,
      CASE WHEN t.description IS DISTINCT FROM a.description THEN 'description' END,
      CASE WHEN t.snippet IS DISTINCT FROM a.snippet THEN 'snippet' END,
      CASE WHEN t.language IS DISTINCT FROM a.language THEN 'language' END,
      CASE WHEN t.source IS DISTINCT FROM a.source THEN 'source' END,
      CASE WHEN t.categories IS DISTINCT FROM a.categories THEN 'categories' END
    ], lambda f: f IS NOT NULL) AS fields
  FROM topic_articles t LEFT JOIN articles a USING (object_key)
)
SELECT object_key, CASE WHEN missing THEN 'missing' ELSE 'different' END, CASE WHEN missing THEN [] ELSE fields END, topic_time
FROM compared WHERE missing OR len(fields) > 0
