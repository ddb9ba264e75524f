-- stream_source_bursts
-- uses: _messages
, ev AS (SELECT json_extract_string(oj, '$.source') AS source, "timestamp" FROM routed WHERE reject_reason IS NULL),
marked AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
           FROM ev WHERE source IS NOT NULL WINDOW w AS (PARTITION BY source ORDER BY "timestamp")),
numbered AS (SELECT *, sum(brk) OVER (PARTITION BY source ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM marked)
SELECT source, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end, count(*)::BIGINT AS messages
FROM numbered GROUP BY source, sid
