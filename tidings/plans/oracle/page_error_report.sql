-- page_error_report
-- uses: _pages
SELECT http_status, outcome, count(*)::BIGINT AS pages, sum(n)::BIGINT AS articles FROM (
  SELECT http_status,
    CASE WHEN oj IS NULL THEN 'malformed'
         WHEN list_contains(json_keys(oj), 'error') THEN 'error'
         WHEN data IS NULL THEN 'no_data'
         WHEN json_array_length(data) = 0 THEN 'empty'
         ELSE 'ok' END AS outcome,
    coalesce(json_array_length(data), 0) AS n
  FROM pd)
GROUP BY ALL
