SELECT false AS is_new, * FROM houses
UNION ALL BY NAME
SELECT true AS is_new, * FROM houses_new
