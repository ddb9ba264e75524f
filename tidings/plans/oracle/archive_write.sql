-- archive_write
-- uses: _messages
SELECT object_key, payload, "timestamp", "partition", "offset", reject_reason, status, publish_date FROM arch
