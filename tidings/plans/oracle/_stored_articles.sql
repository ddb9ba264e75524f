-- The stored article table under another name.
stored_articles AS (SELECT * FROM articles)
