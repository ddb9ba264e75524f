-- Stored articles merged with the latest topic stories, the later version winning (after _topic_articles).
articles AS (
  SELECT * EXCLUDE (prio, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY stored_at DESC, prio DESC) AS rn FROM (
      SELECT *, 1 AS prio FROM stored_articles UNION ALL BY NAME SELECT *, 0 AS prio FROM topic_articles)) WHERE rn = 1)
