-- feed_select
-- uses: _pages
SELECT page_id, pos, uuid, title, language, published_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY pos) AS k FROM fa WHERE language = 'en') WHERE k <= 3
