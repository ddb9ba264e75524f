-- lemma_vocabulary
SELECT k.token, l.lemma, count(*)::BIGINT AS occurrences FROM kept k JOIN lem l USING (token) GROUP BY k.token, l.lemma
