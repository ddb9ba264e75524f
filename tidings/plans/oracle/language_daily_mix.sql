-- language_daily_mix
SELECT day, language, articles, articles / sum(articles) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(ts AS DATE) AS day, language, count(*)::BIGINT AS articles FROM art WHERE ts IS NOT NULL GROUP BY ALL)
