SELECT id, column_name,
       coalesce(finite, median(finite) FILTER (NOT is_new) OVER (PARTITION BY column_name)) AS value,
       finite IS NULL AS was_missing
FROM (${number_cells})
WHERE column_name NOT IN ('ms_sub_class', 'sale_price')
QUALIFY is_new
