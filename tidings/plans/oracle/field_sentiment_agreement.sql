-- field_sentiment_agreement
-- standalone
WITH toks AS (
  SELECT object_key, f, regexp_extract_all(lower(txt), '[a-z]+(?:''[a-z]+)?') AS t
  FROM (SELECT object_key, 't' AS f, title AS txt FROM articles WHERE title IS NOT NULL AND snippet IS NOT NULL
        UNION ALL SELECT object_key, 's', snippet FROM articles WHERE title IS NOT NULL AND snippet IS NOT NULL)),
ctx AS (SELECT object_key, f, t[i] AS tok, CASE WHEN i > 1 THEN t[i-1] END AS prev, CASE WHEN i > 2 THEN t[i-2] END AS prev2
        FROM (SELECT *, generate_subscripts(t, 1) AS i FROM toks)),
hit AS (SELECT c.object_key, c.f, lp.polarity AS p, li.intensity AS m,
          CASE WHEN li.intensity IS NOT NULL THEN c.prev2 ELSE c.prev END AS negtok
        FROM ctx c JOIN lexicon lp ON lp.word = c.tok AND lp.polarity IS NOT NULL
        LEFT JOIN lexicon li ON li.word = c.prev AND li.intensity IS NOT NULL),
sc AS (SELECT h.object_key, h.f,
         CASE WHEN coalesce(ln.negator, false) OR coalesce(suffix(h.negtok, 'n''t'), false)
              THEN -0.5 ELSE 1 END * CASE WHEN h.m IS NOT NULL THEN greatest(least(h.p * h.m, 1), -1) ELSE h.p END AS s
       FROM hit h LEFT JOIN lexicon ln ON ln.word = h.negtok AND ln.negator),
sums AS (SELECT object_key, f, sum(s) AS total FROM sc GROUP BY ALL),
lab AS (SELECT a.object_key,
          CASE WHEN coalesce(t.total, 0) >= 0 THEN 'positive' ELSE 'negative' END AS title_label,
          CASE WHEN coalesce(s.total, 0) >= 0 THEN 'positive' ELSE 'negative' END AS snippet_label
        FROM articles a LEFT JOIN sums t ON t.object_key = a.object_key AND t.f = 't'
        LEFT JOIN sums s ON s.object_key = a.object_key AND s.f = 's'
        WHERE a.title IS NOT NULL AND a.snippet IS NOT NULL)
SELECT title_label, snippet_label, count(*)::BIGINT AS articles FROM lab GROUP BY ALL
