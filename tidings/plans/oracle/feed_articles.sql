-- feed_articles
-- uses: _pages
SELECT * FROM fa
