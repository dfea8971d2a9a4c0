WITH sales AS (${all_sales})
SELECT id, column_name, value, was_missing FROM (${filled_text}) WHERE is_new
