-- sentiment_label
SELECT object_key, label FROM sent
