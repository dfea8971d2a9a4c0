-- Every answer of every student, as text and, in a numeric column, as a number.
SELECT id, column_name, kind, text, CASE WHEN kind = 'numeric' THEN text::DOUBLE END AS number
FROM (SELECT id, COLUMNS(* EXCLUDE (id))::TEXT FROM students)
     UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id))))
JOIN (SELECT column_name, if(column_type = 'VARCHAR', 'text', 'numeric') AS kind FROM (DESCRIBE students))
USING (column_name)
