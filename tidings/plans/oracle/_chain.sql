-- Shared steps of the article chain, stated in DuckDB SQL.
art AS (
  SELECT *, title || ' ' || description || ' ' || snippet AS text,
    CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
          AND strftime(try_strptime(substr(published_at, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(published_at, 1, 10)
      THEN try_strptime(regexp_replace(published_at, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])
    END AS ts
  FROM articles
),
kept_art AS (SELECT * FROM art WHERE text IS NOT NULL AND text <> ''),
stoks AS (
  SELECT object_key, regexp_extract_all(lower(text), '[a-z]+(?:''[a-z]+)?') AS t FROM kept_art
),
sctx AS (
  SELECT object_key, t[i] AS tok,
    CASE WHEN i > 1 THEN t[i - 1] END AS prev,
    CASE WHEN i > 2 THEN t[i - 2] END AS prev2
  FROM (SELECT object_key, t, generate_subscripts(t, 1) AS i FROM stoks)
),
hit AS (
  SELECT c.object_key, lp.polarity AS p, li.intensity AS m,
    CASE WHEN li.intensity IS NOT NULL THEN c.prev2 ELSE c.prev END AS negtok
  FROM sctx c
  JOIN lexicon lp ON lp.word = c.tok AND lp.polarity IS NOT NULL
  LEFT JOIN lexicon li ON li.word = c.prev AND li.intensity IS NOT NULL
),
scored_tok AS (
  SELECT h.object_key,
    CASE WHEN h.m IS NOT NULL THEN greatest(least(h.p * h.m, 1), -1) ELSE h.p END AS base,
    h.m IS NOT NULL AS intensified,
    coalesce(ln.negator, false) OR coalesce(suffix(h.negtok, 'n''t'), false) AS negated
  FROM hit h LEFT JOIN lexicon ln ON ln.word = h.negtok AND ln.negator
),
pol AS (
  SELECT object_key, count(*)::INTEGER AS scored,
    sum(CASE WHEN negated THEN base * -0.5 ELSE base END)::DECIMAL(38, 6) AS polarity_sum
  FROM scored_tok GROUP BY object_key
),
sent AS (
  SELECT k.*, coalesce(p.scored, 0)::INTEGER AS scored,
    coalesce(p.polarity_sum, 0)::DECIMAL(38, 6) AS polarity_sum,
    CASE WHEN coalesce(p.scored, 0) > 0 THEN p.polarity_sum::DOUBLE / p.scored ELSE 0.0 END AS polarity,
    CASE WHEN coalesce(p.polarity_sum, 0) >= 0 THEN 'positive' ELSE 'negative' END AS label
  FROM kept_art k LEFT JOIN pol p USING (object_key)
),
clean AS (
  SELECT object_key, label, regexp_replace(lower(text), '[^a-z \t\n\x0B\f\r]', '', 'g') AS c FROM sent
),
toks AS (
  SELECT object_key, label,
    CASE WHEN c = '' THEN ['']
         WHEN regexp_full_match(c, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(c, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens
  FROM clean
),
trow AS (
  SELECT object_key, label, tokens[i] AS token, i AS tpos
  FROM (SELECT object_key, label, tokens, generate_subscripts(tokens, 1) AS i FROM toks)
),
kept AS (
  SELECT * FROM trow WHERE token NOT IN (SELECT word FROM stop_words WHERE word <> 'not')
),
vocab AS (SELECT DISTINCT token FROM kept),
rules(ord, suf, rep) AS (
  VALUES (1, 's', ''), (2, 'ses', 's'), (3, 'ves', 'f'), (4, 'xes', 'x'), (5, 'zes', 'z'),
         (6, 'ches', 'ch'), (7, 'shes', 'sh'), (8, 'men', 'man'), (9, 'ies', 'y')
),
cands AS (
  SELECT token, 0 AS ord, token AS cand FROM vocab
  UNION ALL
  SELECT v.token, 1, e.lemma FROM vocab v JOIN noun_exceptions e ON e.form = v.token
  UNION ALL
  SELECT v.token, r.ord, left(v.token, length(v.token) - length(r.suf)) || r.rep
  FROM vocab v JOIN rules r ON suffix(v.token, r.suf)
  WHERE v.token NOT IN (SELECT form FROM noun_exceptions)
),
lem AS (
  SELECT token,
    first(cand ORDER BY (CASE WHEN is_noun THEN 0 ELSE 1 END), (CASE WHEN is_noun THEN length(cand) ELSE 0 END), ord, cand) AS lemma
  FROM (SELECT c.*, n.lemma IS NOT NULL AS is_noun FROM cands c LEFT JOIN nouns n ON n.lemma = c.cand)
  WHERE is_noun OR ord = 0
  GROUP BY token
),
words AS (
  SELECT k.object_key, k.label, k.tpos, l.lemma AS word FROM kept k JOIN lem l USING (token)
),
wlc AS (SELECT word, label, count(*)::BIGINT AS n FROM words GROUP BY word, label),
freq AS (
  SELECT word,
    coalesce(sum(CASE WHEN label = 'negative' THEN n END), 0)::BIGINT AS negative,
    coalesce(sum(CASE WHEN label = 'positive' THEN n END), 0)::BIGINT AS positive
  FROM wlc GROUP BY word
)
