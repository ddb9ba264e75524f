-- archive_compaction
-- uses: _messages
SELECT * FROM latest
