WITH sales AS (SELECT false AS is_new, * FROM houses)
SELECT id, column_name, (list_position(levels, value) - 1)::INT AS code
FROM (${filled_text}) JOIN (${levels}) USING (column_name)
