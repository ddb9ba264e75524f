-- stream_article_sentiment
-- uses: _messages _latest_articles _chain
SELECT object_key, source, ts, polarity, label FROM sent
