-- feed_poll_yield
-- uses: _pages
, seen AS (
  SELECT p.fetched_at::DATE AS day,
    row_number() OVER (PARTITION BY f.uuid, f.published_at ORDER BY p.fetched_at, f.page_id, f.pos) = 1 AS fresh
  FROM fa f JOIN feed_pages p USING (page_id) WHERE f.uuid IS NOT NULL AND f.published_at IS NOT NULL
),
per AS (SELECT day, count(*) AS articles, count(*) FILTER (fresh) AS new_stories FROM seen GROUP BY day),
polls AS (SELECT fetched_at::DATE AS day, count(*) AS polls FROM feed_pages GROUP BY 1)
SELECT day, polls, coalesce(articles, 0), coalesce(new_stories, 0), coalesce(articles - new_stories, 0), new_stories / articles
FROM polls LEFT JOIN per USING (day)
