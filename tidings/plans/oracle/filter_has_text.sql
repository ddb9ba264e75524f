-- filter_has_text
SELECT object_key, text FROM kept_art
