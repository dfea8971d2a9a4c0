WITH sales AS (${all_sales})
SELECT id, column_name, width, slot FROM (${indicator_slots})
