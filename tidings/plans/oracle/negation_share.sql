-- negation_share
SELECT s.label, count(*)::BIGINT AS scored_tokens, count(*) FILTER (WHERE negated)::BIGINT AS negated_tokens,
  count(*) FILTER (WHERE intensified)::BIGINT AS intensified_tokens,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE negated) / count(*) END AS negated_share
FROM scored_tok t JOIN sent s USING (object_key) GROUP BY s.label
