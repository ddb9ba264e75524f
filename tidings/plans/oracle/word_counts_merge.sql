-- word_counts_merge: counts over stored articles plus the topic stories they lack
-- uses: _stored_articles _messages _topic_articles _merged_articles _chain
SELECT * FROM freq
