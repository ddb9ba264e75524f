-- uuid_conflicts
SELECT uuid, count(*)::BIGINT AS n_objects, count(DISTINCT published_at)::BIGINT AS n_published_at,
  min(ts) AS first_ts, max(ts) AS last_ts, coalesce(count(DISTINCT title) > 1, false) AS titles_differ
FROM art WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) >= 2
