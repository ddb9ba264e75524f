-- keyword_sentiment
SELECT keyword, count(*)::BIGINT AS articles, count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive,
  count(*) FILTER (WHERE label = 'positive') / count(*) AS positive_share
FROM (SELECT DISTINCT a.object_key, s.label, regexp_replace(lower(unnest(string_split(a.keywords, ','))), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS keyword
      FROM articles a JOIN sent s USING (object_key))
WHERE keyword <> '' GROUP BY keyword HAVING count(*) >= 10
