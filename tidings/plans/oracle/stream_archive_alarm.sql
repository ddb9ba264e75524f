-- stream_archive_alarm
-- uses: _messages
, seen AS (SELECT object_key, min("timestamp") AS first_seen FROM arch WHERE status = 'accepted' GROUP BY object_key)
SELECT object_key, first_seen, first_seen + INTERVAL 1 HOUR AS deadline FROM seen s
WHERE first_seen + INTERVAL 1 HOUR < (SELECT max("timestamp") FROM topic_messages)
  AND NOT EXISTS (SELECT 1 FROM articles a WHERE a.object_key = s.object_key AND a.stored_at <= s.first_seen + INTERVAL 1 HOUR)
