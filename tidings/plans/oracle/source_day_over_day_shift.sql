-- source_day_over_day_shift
, daily AS (SELECT CAST(ts AS DATE) AS day, source, avg(polarity) AS mean_polarity
  FROM sent WHERE ts IS NOT NULL AND source IS NOT NULL GROUP BY ALL)
SELECT source, day, mean_polarity, lag(day) OVER w AS prev_day, mean_polarity - lag(mean_polarity) OVER w AS delta
FROM daily WINDOW w AS (PARTITION BY source ORDER BY day)
