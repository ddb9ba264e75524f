-- polarity_histogram
, b AS (SELECT CASE WHEN scored > 0 THEN least(greatest(floor(polarity_sum * 10 / scored), -10), 9) ELSE 0 END AS bin FROM sent)
SELECT bin / 10.0 AS bin_low, count(*)::BIGINT AS articles, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY bin
