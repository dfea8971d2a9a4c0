-- Every numeric cell of both tables but the id, as it stands and with null for what is not finite.
SELECT is_new, id, column_name, cell, CASE WHEN isfinite(cell) THEN cell END AS finite
FROM (
    SELECT is_new, id, column_name, try_cast(text AS DOUBLE) AS cell
    FROM (SELECT is_new, id, COLUMNS(* EXCLUDE (is_new, id))::TEXT FROM (${all_sales}))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (is_new, id))))
)
WHERE column_name IN (SELECT column_name FROM (DESCRIBE houses) WHERE column_type != 'VARCHAR')
