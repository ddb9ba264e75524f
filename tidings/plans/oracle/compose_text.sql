-- compose_text
SELECT object_key, text FROM art
