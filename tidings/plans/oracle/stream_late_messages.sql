-- stream_late_messages
-- uses: _messages
SELECT "partition", "offset", object_key, pts AS published_ts, (epoch_us("timestamp") - epoch_us(pts)) / 3600000000.0 AS lag_hours
FROM arch WHERE status = 'accepted' AND pts IS NOT NULL AND epoch_us("timestamp") - epoch_us(pts) > 86400000000
