-- top_words_per_label
SELECT label, rank, word, n FROM (
  SELECT label, word, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, word)::INTEGER AS rank FROM wlc WHERE word <> '')
WHERE rank <= 20
