-- article_sentiment
SELECT object_key, uuid, source, language, ts, polarity, label FROM sent
