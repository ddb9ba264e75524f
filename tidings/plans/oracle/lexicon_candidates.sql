-- lexicon_candidates
-- uses: _chain _consensus
, judged AS (
  SELECT k.text, c.human_label = 'positive' AS pos FROM kept_art k JOIN consensus c USING (object_key)
  WHERE c.human_label IS NOT NULL
),
totals AS (SELECT count(*) FILTER (pos) AS p, count(*) FILTER (NOT pos) AS n FROM judged),
w AS (SELECT pos, unnest(list_distinct(regexp_extract_all(lower(text), '[a-z]+(?:''[a-z]+)?'))) AS word FROM judged),
counted AS (
  SELECT word, count(*) FILTER (pos) AS positive, count(*) FILTER (NOT pos) AS negative FROM w
  WHERE word NOT IN (SELECT word FROM lexicon) GROUP BY word HAVING count(*) >= 10
)
SELECT word, positive, negative, ln((positive + 1) / (p + 2)) - ln((negative + 1) / (n + 2)) FROM counted, totals
