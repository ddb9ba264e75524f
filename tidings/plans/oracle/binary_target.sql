-- binary_target
SELECT object_key, CASE WHEN label = 'positive' THEN 1 ELSE 0 END AS actual_label FROM sent
