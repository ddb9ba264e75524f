-- url_domain_mismatch
-- standalone
SELECT object_key, source, url_host, CASE WHEN url_host IS NULL THEN 'no_url' WHEN source IS NULL THEN 'no_source' ELSE 'host_mismatch' END AS reason
FROM (SELECT object_key, source, CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/:]*)', 1)) END AS url_host FROM articles)
WHERE url_host IS NULL OR source IS NULL OR url_host <> lower(source)
