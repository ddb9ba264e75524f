-- sentiment_polarity
SELECT object_key, scored, polarity_sum, polarity FROM sent
