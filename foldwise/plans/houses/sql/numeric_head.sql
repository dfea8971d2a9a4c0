SELECT id, column_name, CASE WHEN NOT isnan(cell) THEN cell END AS value
FROM (${number_cells})
WHERE NOT is_new AND id IN (SELECT id FROM houses ORDER BY id LIMIT 5)
