-- publication_delay_by_source
SELECT source, count(*)::BIGINT AS articles, avg(d) AS mean_delay_s, max(d)::BIGINT AS max_delay_s,
  count(*) FILTER (WHERE d > 86400) / count(*) AS late_share
FROM (SELECT source, floor((epoch_us(stored_at) - epoch_us(ts)) / 1e6)::BIGINT AS d FROM art WHERE source IS NOT NULL AND ts IS NOT NULL)
GROUP BY source
