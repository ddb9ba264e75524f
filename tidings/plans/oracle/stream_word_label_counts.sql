-- stream_word_label_counts
-- uses: _messages _latest_articles _chain
SELECT * FROM freq
