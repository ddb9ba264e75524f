-- tokenize
SELECT object_key, tokens FROM toks
