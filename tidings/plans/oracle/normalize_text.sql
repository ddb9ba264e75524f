-- normalize_text
SELECT object_key, regexp_replace(lower(text), '[^a-z \t\n\x0B\f\r]', '', 'g') AS clean FROM kept_art
