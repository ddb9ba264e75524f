-- Stored articles plus the latest topic stories they lack (after _messages and _latest_articles).
batch AS (SELECT * FROM topic_articles WHERE object_key NOT IN (SELECT object_key FROM stored_articles)),
articles AS (SELECT * FROM stored_articles UNION ALL SELECT * FROM batch)
