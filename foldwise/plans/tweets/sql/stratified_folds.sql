SELECT id, target, (ntile(3) OVER (PARTITION BY target ORDER BY id) - 1)::INT AS fold
FROM (SELECT DISTINCT id, target FROM tweets WHERE target IN (0, 1))
