-- latest_per_key
-- uses: _messages
SELECT * FROM latest
