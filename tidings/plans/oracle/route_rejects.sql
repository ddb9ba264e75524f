-- route_rejects
-- uses: _messages
SELECT "partition", "offset", CASE WHEN reject_reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reject_reason FROM routed
