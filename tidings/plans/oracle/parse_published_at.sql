-- parse_published_at
SELECT object_key, published_at, ts FROM art
