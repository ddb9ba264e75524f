-- One human label per reviewed object.
last_review AS (
  SELECT object_key, reviewer, first(label ORDER BY reviewed_at DESC, review_id DESC) AS label
  FROM article_reviews GROUP BY object_key, reviewer
),
consensus AS (
  SELECT object_key, positive, negative, n - positive - negative AS undecided,
    CASE WHEN positive > negative THEN 'positive' WHEN negative > positive THEN 'negative' END AS human_label
  FROM (
    SELECT object_key, count(*) AS n, count(*) FILTER (label = 'positive') AS positive,
      count(*) FILTER (label = 'negative') AS negative
    FROM last_review GROUP BY object_key
  )
)
